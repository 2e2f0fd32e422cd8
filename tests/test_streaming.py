"""Streaming jobs on small hand-made statement lines (made up for the test)."""

import datetime as dt
import os
import tempfile

from golden import accounts
from revline.operators.daily import daily_closing
from revline.operators.ledger import build_ledger
from revline.operators.movements import normalize_movements
from revline.schema import STATEMENT_LINES
from revline.streaming import late_lines

D, T = dt.date, dt.datetime
PAY, TOP = "Pagamenti diversi", "Bonifico a Vs Favore"


def _lines(spark, rows):
    """rows: (seq, booking text, type, amount, file, loaded_at) of account 1."""
    data = [(1, f, seq, op, op, desc, amt, "EUR", at) for seq, op, desc, amt, f, at in rows]
    return spark.createDataFrame(data, STATEMENT_LINES)


def _root():
    return tempfile.mkdtemp(prefix="revline-stream-test-")


JAN, FEB, MAR = T(2024, 2, 1, 8), T(2024, 3, 1, 8), T(2024, 4, 1, 8)
BATCHES = [
    # Monday closes at +50, so Tuesday's top-up is made in credit
    [(10, "15/01/2024", PAY, -50.0, "EC_1_202401.xlsx", JAN), (11, "16/01/2024", TOP, 200.0, "EC_1_202401.xlsx", JAN)],
    # a backdated invoice (lower seq) turns Monday negative; seq 11 is exported again
    [(9, "15/01/2024", PAY, -300.0, "EC_1_202402.xlsx", FEB), (11, "16/01/2024", TOP, 200.0, "EC_1_202402.xlsx", FEB)],
    # a Friday top-up and a late-booked Thursday credit
    [(12, "19/01/2024", TOP, 100.0, "EC_1_202403.xlsx", MAR), (13, "18/01/2024", PAY, 500.0, "EC_1_202403.xlsx", MAR)],
]


# lines of three accounts (made up): (account, seq, file, booking text, loaded_at)
LATE_ROWS = [
    (1, 1, "a", "10/01/2024", T(2024, 2, 1, 8)),
    (2, 1, "b", "31/01/2024", T(2024, 2, 1, 8)),
    (1, 2, "c", "20/01/2024", T(2024, 2, 1, 9)),
    (1, 2, "c", "20/01/2024", T(2024, 2, 1, 9)),  # exact copy
    (3, 7, "d", "junk", T(2024, 2, 1, 10)),
    (3, 8, "d", "05/02/2024", T(2024, 2, 1, 10)),
    (2, 2, "e", "23/01/2024", T(2024, 2, 2, 8)),
    (2, 3, "e", "24/01/2024", T(2024, 2, 2, 8)),
    (1, 3, "f", None, T(2024, 2, 3, 8)),
    (1, 4, "f", "01.02.2024", T(2024, 2, 3, 8)),
    (3, 9, "g", "29012024", T(2024, 2, 9, 8)),
]


def _late_brute_force():
    def parse(text):
        if text is None:
            return None
        for sep in "/.":
            parts = text.split(sep)
            if len(parts) == 3:
                return D(int(parts[2]), int(parts[1]), int(parts[0]))
        if text.isdigit() and len(text) == 8:
            return D(int(text[4:]), int(text[2:4]), int(text[:2]))
        return None

    dated = {(a, s, f, at): parse(t) for a, s, f, t, at in LATE_ROWS if parse(t) is not None}
    out = set()
    for (a, s, f, at), op in dated.items():
        earlier = [d for (_, _, _, at2), d in dated.items() if at2 < at]
        if earlier and op < max(earlier) - dt.timedelta(days=7):
            out.add((a, s, f, at, op, max(earlier)))
    return out


def _late_df(spark, rows):
    data = [(a, f, s, t, t, PAY, -1.0, "EUR", at) for a, s, f, t, at in rows]
    return spark.createDataFrame(data, STATEMENT_LINES)


def test_late_lines_match_brute_force(spark):
    got = {tuple(r) for r in late_lines.late_lines(_late_df(spark, LATE_ROWS)).collect()}
    assert got == _late_brute_force()
    assert got  # the rows do hold late lines


def test_late_lines_streamed_in_batches(spark):
    root = _root()
    sink = late_lines.LateLineSink(spark, root)
    # the split cuts through one load time, and the last batch is replayed
    sink(_late_df(spark, LATE_ROWS[:5]), 0)
    sink(_late_df(spark, LATE_ROWS[5:9]), 1)
    sink(_late_df(spark, LATE_ROWS[9:]), 2)
    sink(_late_df(spark, LATE_ROWS[9:]), 2)
    assert {tuple(r) for r in sink.late().collect()} == _late_brute_force()
