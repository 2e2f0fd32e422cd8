"""Least top-ups, regimes of utilisation and idle accounts against plain restatements.

All statements here are made up for the tests.
"""

import datetime as dt
import random
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from golden import E, G, P, T, accounts
from pyspark.sql import functions as F

from revline import schema
from revline.operators.coverage import invoices_and_topups
from revline.operators.ledger import build_ledger
from revline.operators.least_topups import smallest_topups_needed
from revline.operators.misspelt import meant_movements, misspelt_type_impact, misspelt_types
from revline.operators.movements import normalize_movements
from revline.operators.regimes import best_regimes, utilization_regimes

D = dt.date


def lines(spark, rows):
    """``account, seq, booking date, type, amount, day of February 2026 it was loaded``."""
    made = [
        (a, f"f{loaded}.xlsx", seq, day and day.strftime("%d/%m/%Y"), None, kind, amount, "EUR", dt.datetime(2026, 2, loaded))
        for a, seq, day, kind, amount, loaded in rows
    ]
    return spark.createDataFrame(made, schema.STATEMENT_LINES)


def replayed(rows, opening, limit_on):
    """One account's plan, movement by movement."""
    balance, out = opening, {}
    for _, seq, day, kind, amount, _ in sorted(rows, key=lambda r: r[1]):
        made = (None if amount is None else Decimal(str(amount))) if kind == T else Decimal(0)
        step = Decimal(0) if kind == T else None if amount is None else Decimal(str(amount))
        needed = surplus = None
        balance = None if balance is None or step is None else balance + step
        if balance is not None:
            limit = limit_on(day)
            if limit is not None:
                needed = max(Decimal(0), -max(limit, 0) - balance)
                balance += needed
            surplus = max(Decimal(0), balance)
            balance -= surplus
        out[seq] = (made, needed, surplus, balance)
    return out


def test_least_topups_equal_a_plain_replay(spark):
    draw = random.Random(4)
    rows = []
    for account in (1, 2, 3, 4):
        for seq in range(1, 120, 2):
            kind = draw.choice([T, T.upper(), P, P, G, E])
            amount = round(draw.uniform(0, 900) if kind in (T, T.upper()) else draw.uniform(-700, 300), 2)
            day = None if draw.random() < 0.1 else D(2024, 1, 1) + dt.timedelta(seq // 6)
            rows.append((account, seq, day, kind, amount, 1))
    rows += [(2, 60, D(2024, 1, 9), P, None, 1), (1, 62, D(2024, 1, 9), T, None, 1), (3, 130, D(2024, 3, 1), P, 10.0**12, 1)]
    terms = accounts(spark, (1, 2)).unionByName(accounts(spark, (3,), opening=None)).unionByName(accounts(spark, (5,)))
    terms = terms.unionByName(accounts(spark, (6,), limit="-5", previous=None))
    rows += [(6, seq, D(2024, 1, 8 + seq), P, -30.0, 1) for seq in range(1, 5)]

    def limit_of(limit, previous):
        return lambda day: None if day is None else limit if day >= D(2024, 1, 10) else previous

    ledger = build_ledger(normalize_movements(lines(spark, rows)), terms)
    want = {}
    for a, opening, limits in (
        (1, Decimal(100), (Decimal(1000), Decimal(800))), (2, Decimal(100), (Decimal(1000), Decimal(800))),
        (3, None, (Decimal(1000), Decimal(800))), (6, Decimal(100), (Decimal(-5), None)),
    ):
        plan = replayed([r for r in rows if r[0] == a], opening, limit_of(*limits))
        want.update({(a, seq): values for seq, values in plan.items()})
    for shift in (1, 3, 16):  # small blocks chain many summaries
        got = {(r.account_id, r.seq): tuple(r)[3:] for r in smallest_topups_needed(ledger, terms, shift).collect()}
        assert got == want
    assert smallest_topups_needed(ledger.limit(0), terms).count() == 0


def sets_by_trying_all(rows, window):
    """Every subset of the open invoices before each top-up; invoices are repaid oldest first."""
    out, open_, seen = {}, {}, []
    for account, seq, _, kind, amount, _ in sorted(rows, key=lambda r: r[1]):
        cents = round(amount * 100)
        if kind == P:
            open_[seq] = -cents
            seen.append(seq)
            continue
        tried = [s for s in seen[-window:] if open_.get(s)]
        full = {r[1]: round(-r[4] * 100) for r in rows if r[3] == P}
        fits = [c for k in range(1, len(tried) + 1) for c in combinations(tried, k) if sum(full[s] for s in c) == cents]
        if fits:
            out[account, seq] = (list(min(fits, key=lambda c: (len(c), c))), len(fits))
        for s in list(open_):
            paid = min(open_[s], cents)
            open_[s], cents = open_[s] - paid, cents - paid
            if not open_[s]:
                del open_[s]
    return out


def cost_of(values, begins):
    parts = np.split(values, begins[1:])
    return sum(((p - p.mean()) ** 2).sum() + 2 for p in parts)


@pytest.mark.parametrize("seed", range(6))
def test_regimes_cost_no_more_than_any_other_cut(seed):
    draw = np.random.default_rng(seed)
    levels, days = draw.choice([0, 0.4, 1, 3, 3.2], 9), draw.integers(1, 4, 9)
    daily = np.repeat(levels, days)
    begins = best_regimes(levels, days.astype(float))
    found = cost_of(daily, [int(days[:b].sum()) for b in begins])
    cuts = (c for k in range(5) for c in combinations(range(1, len(daily)), k))
    assert found <= min(cost_of(daily, [0, *c]) for c in cuts) + 1e-9


def test_regimes_skip_unknown_days(spark):
    rows = [
        (1, D(2024, 1, 1), 0.0), (1, D(2024, 1, 11), None), (1, D(2024, 1, 13), 0.0), (1, D(2024, 1, 21), 1.0), (1, D(2024, 1, 31), 1.0),
        (2, D(2024, 1, 30), 0.5), (3, D(2024, 1, 1), float("inf")), (1, D(2024, 3, 1), 9.0), (2, None, 7.0),
    ]
    closing = spark.createDataFrame(rows, "account_id bigint, op_date date, utilization double")
    out = sorted(map(tuple, utilization_regimes(closing, D(2024, 2, 9)).collect()))
    assert out == [
        (1, 1, D(2024, 1, 1), D(2024, 1, 20), 18, 0.0, None), (1, 2, D(2024, 1, 21), D(2024, 2, 9), 20, 1.0, 1.0),
        (2, 1, D(2024, 1, 30), D(2024, 2, 9), 11, 0.5, None),
    ]


def test_misspelt_types_change_reconciliations(spark):
    day = D(2024, 1, 5)
    kinds = ["  pagamenti\u00a0 DIVERSI", "Pagamenti diversi: rif. 7", "Pagamenti diversi7", "Pagamenti diversié", "xPagamenti diversi", None]
    rows = [(1, i, day, k, -10.0, 1) for i, k in enumerate(kinds)] + [(1, 9, day, T, 15.0, 1)]
    rows += [(2, 1, day, T.upper(), 5.0, 1), (3, 1, day, P, -5.0, 1), (3, 2, day, T + " ", None, 1), (4, 1, day, T, 5.0, 1)]
    moves = normalize_movements(lines(spark, rows)).withColumn("value_date", F.col("op_date"))
    month = D(2024, 1, 1)
    assert sorted(map(tuple, misspelt_type_impact(moves).collect())) == [
        (1, month, 0, 15, False, -20, 15, True, True), (2, month, None, None, None, 0, 5, False, True),
        (3, month, -5, 0, True, -5, None, None, True),
    ]
    assert {(r.description, r.counts_as, r.movements) for r in misspelt_types(moves).collect()} == {
        (kinds[0], P, 1), (kinds[1], P, 1), (T.upper(), T, 1), (T + " ", T, 1),
    }


def test_misspelt_types_need_only_invoices_and_topups(spark):
    day = D(2024, 1, 5)
    rows = [(1, 1, day, P.upper(), -10.0, 1), (1, 2, day, T, 15.0, 1), (1, 3, day, "Interessi passivi", -1.0, 1), (1, 4, day, None, -1.0, 1)]
    moves = normalize_movements(lines(spark, rows)).withColumn("value_date", F.col("op_date"))
    meant = meant_movements(moves)
    assert meant.count() == 2
    for analysis in (misspelt_types, misspelt_type_impact):
        assert analysis(meant).collect() == analysis(moves).collect() != []
