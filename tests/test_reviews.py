"""Invoice coverage, restated reviews, breach forecasts and stored ledgers that follow their inputs.

All statements here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from golden import P, T, accounts

from revline import schema
from revline.operators import coverage
from revline.operators.forecast import limit_breach_forecast
from revline.operators.ledger import build_ledger
from revline.operators.movements import movement_versions, normalize_movements
from revline.operators.reconcile import restated_reviews

D = dt.date


def lines(spark, rows):
    """``account, seq, day of January 2024, type, amount, day of February it was loaded``."""
    made = [
        (a, f"f{loaded}.xlsx", seq, f"{day:02}/01/2024", f"{day:02}/01/2024", kind, amount, "EUR", dt.datetime(2024, 2, loaded))
        for a, seq, day, kind, amount, loaded in rows
    ]
    return spark.createDataFrame(made, schema.STATEMENT_LINES)


def test_topups_repay_the_oldest_invoices(spark):
    rows = [
        (1, 1, 1, T, 70.0, 1), (1, 2, 2, P, -100.0, 1), (1, 3, 3, T, 30.0, 1), (1, 4, 4, P, -50.0, 1), (1, 5, 9, T, 70.0, 1),
        (1, 6, 10, T, 900.0, 1), (1, 7, 11, P, -10.0, 1), (1, 8, 12, T, 4.0, 1),
        (2, 1, 5, P, -5.0, 1), (2, 2, 3, T, 5.0, 1), (2, 3, 6, P, -7.0, 1), (2, 4, 7, T, None, 1), (2, 5, 8, P, -1.0, 1),
    ]
    for shift in (1, 21):
        found = coverage.invoices_and_topups(normalize_movements(lines(spark, rows)), shift)
        out = coverage.invoice_topup_coverage(found, coverage.topups_used(found, shift), shift).collect()
        assert {(r.account_id, r.seq): (r.open_amount, r.covered_seq, r.days_to_cover) for r in out} == {
            (1, 2): (0, 5, 7), (1, 4): (0, 6, 6), (1, 7): (6, None, None),
            (2, 1): (0, 2, -2), (2, 3): (None, None, None), (2, 5): (None, None, None),
        }


def test_reviews_restated_by_later_loads(spark):
    moves = lines(spark, [(1, 1, 5, P, -100.0, 1), (1, 1, 5, P, -80.0, 9), (1, 2, 6, T, 30.0, 1), (2, 1, 5, T, 1.0, 9), (3, 1, 5, T, 1.0, 1)])
    period = (D(2024, 1, 1), D(2024, 1, 31))
    asked = [(1, 1, 2), (2, 1, 9), (3, 2, 2), (4, 3, 2)]
    reviews = spark.createDataFrame(
        [(i, a, *period, dt.datetime(2024, 2, day), "a", None) for i, a, day in asked], schema.REVIEW_PERIODS
    )
    out = {r.review_id: tuple(r)[3:] for r in restated_reviews(movement_versions(moves), reviews).collect()}
    assert out == {1: (-100, 30, True, -80, 30, True), 3: (None, None, None, 0, 1, False)}


def test_forecast_ranks_accounts_that_often_exceed_their_limit_higher(spark):
    days = [D(2024, 1, 15) + dt.timedelta(30 * k) for k in range(23)]
    rows = [(a, day, Decimal(-1), Decimal(1), 1.2 if a % 2 else 0.3 + a / 100) for a in range(20) for day in days]
    closing = spark.createDataFrame(
        rows, "account_id bigint, op_date date, balance decimal(18,2), credit_limit decimal(18,2), utilization double"
    )
    out = limit_breach_forecast(closing, D(2025, 10, 1)).collect()
    assert len(out) == 20 and all(r.breached == bool(r.account_id % 2) for r in out)
    often, never = ([r.breach_probability for r in out if r.breached is side] for side in (True, False))
    assert 0 <= max(never) < min(often) <= 1
    first = limit_breach_forecast(closing, D(2024, 2, 1)).collect()
    assert {r.breach_probability for r in first} == {0.5}
