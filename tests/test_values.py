"""Jobs over a folder of small hand-made tables, against rows worked out by hand.

Account 1 is the statement in ``golden`` with one copy and one unreadable line
more; 2 has no credit line; 3 has no lines; 4 starts with a transfer that is valued
the day before it is booked.
"""

import datetime as dt
from decimal import Decimal

import pytest
from golden import BALANCES, P, T, accounts, raw_lines

from revline import schema
from revline.plans import jobs
from revline.session import run_dir

JAN, FEB, D = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date
LATE = dt.datetime(2024, 3, 20, 8, 0)


@pytest.fixture(scope="module")
def folder(spark):
    root = run_dir(spark, "test-values")
    more = [
        (1, "copy.xlsx", 15, "18/01/2024", "18/01/2024", T, 80.0, "EUR", LATE),
        (1, "odd.xlsx", 16, "31/02/2024", None, "Strano", None, "CHF", LATE),
        (2, "EC_2.xlsx", 1, "02/02/2024", "05/02/2024", T, 5.0, "EUR", LATE),
        (4, "EC_4.xlsx", 1, "02/02/2024", "01/02/2024", T, 700.0, "EUR", LATE),
        (4, "EC_4.xlsx", 2, "05/02/2024", "05/02/2024", P, -100.0, None, LATE),
    ]
    reviews = [(1, 1, JAN, D(2024, 1, 8), None, "a", None), (2, 1, FEB, JAN, None, "a", None), (3, 4, JAN, None, None, "a", None)]
    tables = {
        "statement_lines": raw_lines(spark).unionByName(spark.createDataFrame(more, schema.STATEMENT_LINES)),
        "credit_lines": accounts(spark, (1, 3, 4)),
        "statement_files": spark.createDataFrame([("EC_2.xlsx", 2, FEB, LATE, 1, 1, "s", "m")], schema.STATEMENT_FILES),
        "review_periods": spark.createDataFrame(reviews, schema.REVIEW_PERIODS),
    }
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return root


EXPECTED = {
    "monthly_reconciliation": [
        (1, JAN, -850, 3060, 2210, False, 2210), (2, FEB, 0, 5, 5, False, 5), (4, FEB, -100, 700, 600, False, 600),
    ],
    "review_dossier": [(1, 1, JAN, D(2024, 1, 8), -750, 860, 110, False, 5, 0.75, 260, 1, 1, 1, 0, 2)],
    "reconciliation_summary_by_area": [("Centro", JAN, 0, 1, 0, 2210), ("Centro", FEB, 0, 1, 0, 600), (None, FEB, 0, 1, 0, 5)],
    "excess_transfer_top_accounts": [(1, 1, -850, 3060, 2210), (2, 4, -100, 700, 600), (3, 2, 0, 5, 5)],
    "latest_position": [(1, D(2024, 1, 18), 80, 1000, 0.0), (2, D(2024, 2, 2), None, None, None), (4, D(2024, 2, 5), 700, 1000, 0.0)],
    "over_limit_days": [(1, D(2024, 1, 11), -1100, 1000, 1.1)],
    "category_counts_portfolio": [("B < 75%", 2), ("BSA", 1), ("C", 4), ("SA", 2)],
    "unknown_movement_types": [("Commissioni", 1, 1), ("Strano", 1, 1)],
    "non_euro_movements": [(1, "CHF", 1, None), (4, None, 1, -100)],
    "orphan_accounts": [(2, 1, 1, D(2024, 2, 2), D(2024, 2, 2))],
    "idle_credit_lines": [(3, "DLR000001", "Centro", 1000, 100)],
    "ledger_balance_check": [(1, 100, None, None, None, None), (4, 100, 600, 700, 700, True)],
    "unparseable_dates_quarantine": [(1, 16, "odd.xlsx", LATE, "31/02/2024", None, "both")],
}


def plain(rows):
    return sorted((tuple(float(v) if isinstance(v, (int, Decimal)) else v for v in r) for r in rows), key=str)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_the_rows_worked_out_by_hand(spark, folder, name):
    assert plain(getattr(jobs, name)(spark, folder).collect()) == plain(EXPECTED[name])


def test_totals_per_period_and_day(spark, folder):
    totals = {(r.account_id, r.description): r.total for r in jobs.period_totals(spark, folder, (JAN, D(2024, 1, 31))).collect()}
    assert totals[1, T] == 3060 and totals[1, P] == -850 and len(totals) == 6
    days = {(r.account_id, r.op_date, r.description): r.total for r in jobs.daily_totals(spark, folder).collect()}
    assert days[1, D(2024, 1, 4), T] == 700 and days[1, None, "Strano"] is None and len(days) == 18


def test_limit_in_force(spark, folder):
    limits = {(r.account_id, r.seq): r.credit_limit for r in jobs.effective_limit(spark, folder).collect()}
    assert [limits[1, s] for s in (1, 8, 9, 16)] == [800, 800, 1000, None] and limits[2, 1] is None


def test_steps_of_the_ledger(spark, folder):
    limits = {(r.account_id, r.seq): r.credit_limit for r in jobs.attach_credit_limit(spark, folder).collect()}
    assert limits == {**{(1, s): 1000 for s in range(1, 17)}, (2, 1): None, (4, 1): 1000, (4, 2): 1000}
    opened = jobs.add_opening_balance(spark, folder).collect()
    assert sorted((r.account_id, r.amount, r.op_date, r.description) for r in opened if r.is_opening) == [
        (a, 100, None, None) for a in (1, 3, 4)
    ]
    assert all(r.is_opening == (r.seq is None) for r in opened) and len(opened) == 19 + 3
    balances = {(r.account_id, r.seq): r.balance for r in jobs.running_balance(spark, folder).collect()}
    assert balances == {
        **{(1, s): b for s, b in BALANCES.items()}, (1, 16): None, (2, 1): None, (4, 1): 800, (4, 2): 700,
        (1, None): 100, (3, None): 100, (4, None): 100,
    }


@pytest.mark.parametrize("name", ["monthly_reconciliation", "daily_flows", "lookback_date", "daily_totals", "reconcile_payments"])
def test_jobs_without_balances_read_the_lines_once(spark, folder, name):
    plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().optimizedPlan().collectLeaves().mkString()
    assert plan.count("descrizione") == 1
