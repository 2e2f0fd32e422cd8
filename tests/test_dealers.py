"""Dealer groups, interest checks and anonymised exports against plain restatements.

All dealers and statements here are made up for the tests.
"""

import datetime as dt
import hashlib
import hmac
import random
from decimal import Decimal

from golden import P, T, accounts, raw_lines
from pyspark.sql import functions as F

from revline import schema
from revline.config import INTEREST
from revline.operators.anonymize import anonymized_movements, anonymized_register, keyed_reference
from revline.operators.classify import classify_transfers
from revline.operators.dealer_groups import dealer_name_groups
from revline.operators.interest import interest_charge_check
from revline.operators.ledger import build_ledger
from revline.operators.movements import normalize_movements
from revline.operators.reconcile import monthly_reconciliation

D = dt.date


def register(spark, rows):
    """``account, code, name, opening balance``; every limit is 100."""
    made = [(a, code, name, "Sud", Decimal(100), None if o is None else Decimal(o), None, None, "EUR", D(2020, 1, 1)) for a, code, name, o in rows]
    return spark.createDataFrame(made, schema.CREDIT_LINES)


def test_dealer_groups_follow_chains_of_codes_and_names(spark):
    chain = [(100 + i, f"C{(i + 1) // 2}", f"Name {i // 2}", "-1") for i in range(40)]
    rows = [
        (1, "A", " Autó  S.p.A.", "-10"), (2, "B", "AUTO SPA", "5"), (3, "B", "Other", "-2"), (4, "b", "Auto srl", "-3"),
        (5, "D", "Same", "-3"), (6, "D", "same", "-3"),  # one code only
        (7, "E", "--", "-3"), (8, "F", "..", "-3"), (9, "G", None, "-3"), (10, "H", None, "-3"),  # no names
        (11, "I", "Ⅷ ﬁn", None), (12, "J", "viii-FIN", "1"), *chain,
    ]
    lines = raw_lines(spark, [(1, None, None, P, -4.0), (2, None, None, T, 1.5)], 2).unionByName(raw_lines(spark, account_id=77))
    out = {r.account_id: tuple(r)[1:] for r in dealer_name_groups(register(spark, rows), lines.unionByName(lines)).collect()}
    # account 2 is at 5 - 4 + 1.5, so only 1 and 3 are drawn
    assert {a: v[2:] for a, v in out.items() if a < 100} == {a: (1, 2, 3, 300, 12) for a in (1, 2, 3)} | {a: (11, 2, 2, 200, None) for a in (11, 12)}
    assert out[1][:2] == ("A", " Autó  S.p.A.")
    assert {a: v[2:] for a, v in out.items() if a >= 100} == {a: (100, 21, 40, 4000, 40) for a, *_ in chain}
    gone = raw_lines(spark, [(1, None, None, P, None)], 3)
    assert {r.group_drawn for r in dealer_name_groups(register(spark, rows[:3]), gone).collect()} == {None}
    assert dealer_name_groups(register(spark, []), lines).count() == 0


def quarters_day_by_day(opening, moves):
    """Each calendar day of 2024 and 2025 in turn, for one account; ``moves`` are day, type and amount."""
    days = [d for d, _, _ in moves if d]
    out = {}
    for q in (D(y, m, 1) for y in (2024, 2025) for m in (1, 4, 7, 10)):
        end = (q + dt.timedelta(95)).replace(day=1) - dt.timedelta(1)
        if not days or min(days) > end:
            continue
        span = [q + dt.timedelta(i) for i in range((end - q).days + 1) if q + dt.timedelta(i) >= min(days)]
        known = opening is not None and len(days) == len(moves) and all(a is not None for d, _, a in moves if d <= end)
        drawn = sum(max(Decimal(0), -opening - sum(a for d, _, a in moves if d <= day)) for day in span) if known else None
        charges = [a for d, kind, a in moves if d and q <= d <= end and kind == INTEREST]
        paid = None if None in charges else -sum(charges, Decimal(0))
        out[q] = (len(span), drawn, paid, float(365 * paid / drawn) if drawn and paid is not None else None)
    return out


def test_interest_checks_equal_a_day_by_day_count(spark):
    draw = random.Random(3)
    wanted, rows, terms = {}, [], []
    for account in range(1, 9):
        opening = None if account == 7 else Decimal(draw.randint(-50, 50))
        first = D(2023, 12, 20) if account < 3 else D(2024, 5, 20)
        moves = [
            (first + dt.timedelta(draw.randint(0, 640)), draw.choice([INTEREST, P, T, None]), Decimal(draw.randint(-9000, 8000)) / 100)
            for _ in range(40)
        ]
        moves += {4: [(D(2025, 2, 3), P, None)], 5: [(None, P, Decimal(1))], 6: [(D(2024, 11, 3), INTEREST, None)], 8: [(D(2026, 1, 4), P, None)]}.get(account, [])
        wanted.update({(account, q): v for q, v in quarters_day_by_day(opening, moves).items()})
        rows += [(account, i, day and D(2025, 7, 7) if i % 3 else day, day if i % 3 else None, kind, amount) for i, (day, kind, amount) in enumerate(moves)]
        terms.append((account, "A", "A", opening))
    rows.append((99, 1, D(2024, 1, 1), None, P, Decimal(-5)))  # no credit line
    moves = spark.createDataFrame(rows, schema.MOVEMENTS)
    out = {tuple(r)[:2]: tuple(r)[2:] for r in interest_charge_check(moves, register(spark, terms)).collect()}
    assert {k: v[:3] for k, v in out.items()} == {k: v[:3] for k, v in wanted.items()}
    assert all(v[3] == w[3] or abs(v[3] - w[3]) < 1e-9 for v, w in ((out[k], wanted[k]) for k in wanted))
    assert interest_charge_check(moves.limit(0), register(spark, terms)).count() == 0


def test_references_are_keyed_digests(spark):
    for key in ("share-key", "k" * 80):
        got = spark.range(3).select(keyed_reference(F.col("id"), key)).collect()
        assert [r[0] for r in got] == [hmac.new(key.encode(), str(i).encode(), hashlib.sha256).hexdigest() for i in range(3)]


def test_anonymised_statements_give_the_same_results(spark):
    moves = normalize_movements(raw_lines(spark).unionByName(raw_lines(spark, [(40, "05/01/2024", None, P + " Rossi", -3.0)], 2)))
    terms = accounts(spark, (1, 2))
    shared, shared_terms = anonymized_movements(moves, "k", 2), anonymized_register(terms, "k")
    assert "dealer_name" not in shared_terms.columns and "dealer_code" not in shared_terms.columns
    assert [r.movement_no for r in shared.filter(F.col("amount") == -3).collect()] == [1]
    assert {r.description for r in shared.collect()} <= {*(r.description for r in moves.filter("account_id = 1").collect()), None}
    again = shared.withColumnsRenamed({"account_ref": "account_id", "movement_no": "seq"})
    terms_again = shared_terms.withColumnRenamed("account_ref", "account_id")

    def rows(df, anonymous):
        ref = F.col("account_id") if anonymous else keyed_reference(F.col("account_id"), "k")
        return sorted(map(str, df.withColumn("account_id", ref).collect()))

    assert rows(classify_transfers(build_ledger(again, terms_again)), True) == rows(classify_transfers(build_ledger(moves, terms)), False)
    assert rows(monthly_reconciliation(again), True) == rows(monthly_reconciliation(moves), False)
