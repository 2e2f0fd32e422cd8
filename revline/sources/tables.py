"""Table readers with declared schemas (no inference, pushdown-friendly)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from revline.schema import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (a ``<name>.parquet`` folder or file)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one of the four statement tables with its declared schema.

    Parquet is the default; ``fmt="csv"`` reads a headered CSV folder named
    ``<name>.csv`` with the same schema.
    """
    schema = TABLES[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(table_path(data_dir, name))
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", "true")
            .csv(os.path.join(data_dir, f"{name}.csv"))
        )
    raise ValueError(f"unsupported format: {fmt}")
