"""Classes, flows and their summaries against a diary of each account, kept day by day in plain Python."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import duckdb
import pytest
from compare import duckdb_rows, rows_equal
from golden import A, E, G, P, T

from revline.operators import reference_sql
from revline.operators.classify import category_labels
from revline.plans import jobs

LABELS = dict(category_labels())


def added(moves, kind):
    """Total of one type; None without any, or if an amount is missing."""
    amounts = [m["amount"] for m in moves if m["description"] == kind]
    return sum(amounts) if amounts and None not in amounts else None


def judge(before, allowed, total, limit):
    """Why a top-up was made, given the balance and limit it found."""
    if before is None or before > 0:
        return before and "SA"
    if allowed is None or -before < allowed * Decimal("0.75"):
        return allowed and "B < 75%"
    if total is None or limit is None:
        return None
    return "BSA" if total > limit else "C"


@pytest.fixture(scope="module")
def diary(sf001):
    """``(account, day, its movements, last of them, balance and limit of the active day before)``, oldest first."""
    names, rows = duckdb_rows(sf001, reference_sql.BUILD_LEDGER_SQL)
    days = defaultdict(list)
    for row in rows:
        move = dict(zip(names, row))
        if not move["is_opening"]:
            days[move["account_id"], move["op_date"]].append(move)
    out, before = [], {}
    for (account, day), moves in sorted(days.items(), key=lambda d: (d[0][0], d[0][1] or dt.date.max)):
        last = max(moves, key=lambda m: m["seq"])
        out.append((account, day, moves, last, before.get(account, (Decimal(0), Decimal(0)))))
        before[account] = last["balance"], last["credit_limit"]
    return out


@pytest.fixture(scope="module")
def topup_days(diary):
    """``(account, day, total, last movement, balance before, class)`` of dated days with top-ups."""
    out = []
    for account, day, moves, last, (balance, limit) in diary:
        if day and any(m["description"] == T for m in moves):
            total = added(moves, T)
            out.append((account, day, total, last, balance, judge(balance, limit, total, last["credit_limit"])))
    return out


def check(spark, sf001, name, want):
    df = getattr(jobs, name)(spark, sf001)
    ok, message = rows_equal(df.columns, [tuple(r) for r in df.collect()], df.columns, want)
    assert want and ok, message


def classified(day):
    account, date, total, last, before, code = day
    return (account, date, T, total, last["balance"], last["utilization"], last["credit_limit"], before, LABELS.get(code), code)


def test_previous_closing(spark, sf001, diary):
    want = []
    for account, day, moves, last, before in diary:
        if day:
            kind = T if any(m["description"] == T for m in moves) else None
            want.append((account, day, kind, added(moves, T), last["balance"], last["utilization"], last["credit_limit"], *before))
    check(spark, sf001, "previous_closing", want)


def test_classes(spark, sf001, topup_days):
    assert {d[5] for d in topup_days} >= {"SA", "B < 75%", "C"}
    check(spark, sf001, "classify_transfers", [classified(d) for d in topup_days])


def test_flows_beside_classes(spark, sf001, diary, topup_days):
    kinds = (P, G, E, A)
    flows = {(a, d): tuple(added(moves, k) for k in kinds) for a, d, moves, *_ in diary if any(m["description"] in kinds for m in moves)}
    check(spark, sf001, "daily_flows", [(*day, *totals) for day, totals in flows.items()])
    classes = {(d[0], d[1]): classified(d)[2:] for d in topup_days}
    want = [(*day, *classes.get(day, (None,) * 8), *flows.get(day, (None,) * 4)) for day in classes.keys() | flows.keys()]
    check(spark, sf001, "classification_with_flows", want)


def test_summaries_of_classes(spark, sf001, topup_days):
    codes, follows = defaultdict(Counter), Counter()
    months, areas = defaultdict(list), defaultdict(list)
    area_of = dict(duckdb.sql(f"SELECT account_id, area FROM '{sf001}/credit_lines.parquet'").fetchall())
    for day, later in zip(topup_days, [*topup_days[1:], (None,) * 6]):
        if day[0] == later[0]:
            follows[day[0], day[5], later[5]] += 1
        if day[5]:
            codes[day[0]][day[5]] += 1
            months[day[1].replace(day=1), day[5]].append(day)
            areas[area_of.get(day[0]), day[5]].append(day)
    total = lambda days: sum(d[2] for d in days if d[2] is not None)
    check(spark, sf001, "transfer_class_transitions", [(*k, n) for k, n in follows.items()])
    check(spark, sf001, "classified_transfers_by_month", [(*k, len(d), len({x[0] for x in d}), total(d)) for k, d in months.items()])
    check(spark, sf001, "category_counts_by_area", [(*k, len(d), total(d)) for k, d in areas.items()])
    order = ["SA", "B < 75%", "BSA", "C"]
    cards = [(a, sum(c.values()), *(c[k] for k in order), (c["SA"] + c["B < 75%"]) / sum(c.values())) for a, c in codes.items()]
    check(spark, sf001, "dealer_transfer_scorecard", cards)
