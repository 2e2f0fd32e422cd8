"""The Spark analyses against the plain DuckDB formulation of what they return."""

import pytest
from compare import duckdb_rows, rows_equal

from revline.operators import reference_sql as R
from revline.plans import jobs

PAIRS = sorted(n[: -len("_SQL")].lower() for n in dir(R) if n.endswith("_SQL"))


@pytest.mark.parametrize("name", PAIRS)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    cols, rows = duckdb_rows(sf001, getattr(R, f"{name.upper()}_SQL"))
    ok, msg = rows_equal(df.columns, [tuple(r) for r in df.collect()], cols, rows)
    assert ok, msg
