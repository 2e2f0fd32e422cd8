import datetime as dt
from decimal import Decimal

import pytest
from golden import BALANCES, CLASSES, UTILIZATION, accounts, raw_lines

from revline.operators import classify, daily, ledger, reconcile
from revline.operators.movements import normalize_movements

D = dt.date


@pytest.fixture(scope="module")
def book(spark):
    moves = normalize_movements(raw_lines(spark))
    acc = accounts(spark)
    led = ledger.build_ledger(moves, acc, shift=2).cache()
    return {"moves": moves, "accounts": acc, "ledger": led, "closing": daily.daily_closing(led).cache()}


def test_ledger_balances_limits_and_utilization(book):
    rows = {r.seq: r for r in book["ledger"].collect()}
    opening = rows.pop(None)
    assert opening.is_opening and opening.balance == Decimal("100.00") and opening.utilization == 0.0
    assert opening.credit_limit is None
    assert {s: int(r.balance) for s, r in rows.items()} == BALANCES
    for s, r in rows.items():
        assert r.credit_limit == (Decimal("1000.00") if s >= 9 else Decimal("800.00"))
        assert r.utilization == pytest.approx(UTILIZATION.get(s, 0.0))


def test_shift_does_not_change_balances(spark, book):
    wide = ledger.build_ledger(book["moves"], book["accounts"]).collect()
    narrow = book["ledger"].collect()
    assert sorted(map(tuple, wide), key=str) == sorted(map(tuple, narrow), key=str)


def test_daily_closing_rows_and_gaps(book):
    rows = sorted(book["closing"].collect(), key=lambda r: r.op_date, reverse=True)
    assert [r.seq for r in rows] == [15, 14, 12, 11, 10, 9, 8, 7, 6, 5, 3, 2]
    assert [r.day_gap for r in rows] == [None, -1, -2, -2, -2, -1, -1, -1, -3, -1, -1, -1]


def test_classification(book):
    rows = classify.classify_transfers(book["ledger"]).collect()
    got = {r.op_date: (str(r.transfer_total), str(r.prev_balance), r.category_code) for r in rows}
    assert got == CLASSES
    labels = {r.category_code: r.category for r in rows}
    assert labels["B < 75%"] == "bonifici non necessari (utilizzo < 75% dell'accordato)"
    assert labels["SA"] == "bonifici effettuati in presenza di saldo attivo"


def test_category_counts(book):
    counts = classify.category_counts(classify.classify_transfers(book["ledger"])).collect()
    assert {r.category_code: r.transfer_days for r in counts} == {"B < 75%": 2, "BSA": 1, "C": 3, "SA": 2}


@pytest.mark.parametrize(
    "start,end,invoices,transfers,difference,correct",
    [
        (D(2024, 1, 2), D(2024, 1, 3), "-750.00", "150.00", "-600.00", True),
        (D(2024, 1, 1), D(2024, 1, 31), "-850.00", "3060.00", "2210.00", False),
        (D(2024, 1, 17), D(2024, 1, 18), "-100.00", "100.00", "0.00", False),
        (D(2024, 1, 4), D(2024, 1, 8), "0.00", "710.00", "710.00", False),
    ],
)
def test_reconciliation_periods(book, start, end, invoices, transfers, difference, correct):
    (r,) = reconcile.reconcile_payments(book["ledger"], start, end).collect()
    assert (str(r.invoices_paid), str(r.transfer_total), str(r.difference), r.is_correct) == (
        invoices, transfers, difference, correct)
    assert r.excess == (None if correct else abs(Decimal(difference)))


def test_commentary_wording(book):
    rec = reconcile.reconcile_payments(book["ledger"], D(2024, 1, 1), D(2024, 1, 31))
    (r,) = reconcile.reconciliation_commentary(rec, D(2024, 1, 1), D(2024, 1, 31)).collect()
    assert r.verdict == (
        "i bonifici sono superiori di 2210.00 rispetto all'importo necessario per coprire le fatture pagate")
    assert r.summary == (
        "Nel periodo dal 2024-01-01 al 2024-01-31 sono stati pagati 850.00 € di fatture su nuovo e sono stati "
        "effettuati bonifici di reintegro per 3060.00 €")
    rec = reconcile.reconcile_payments(book["ledger"], D(2024, 1, 2), D(2024, 1, 3))
    (r,) = reconcile.reconciliation_commentary(rec, D(2024, 1, 2), D(2024, 1, 3)).collect()
    assert r.verdict == "gestione corretta"


def test_start_after_end_is_rejected(book):
    with pytest.raises(ValueError):
        reconcile.reconcile_payments(book["ledger"], D(2024, 2, 1), D(2024, 1, 1))


def test_balance_series_filters_on_value_date_after_closing(book):
    rows = daily.balance_series(book["closing"], D(2024, 1, 10), D(2024, 1, 13)).collect()
    assert sorted((str(r.op_date), r.balance_label) for r in rows) == [
        ("2024-01-09", "€-700"), ("2024-01-10", "€200"), ("2024-01-11", "€-1.100")]


def test_classification_with_flows(book):
    rows = classify.classification_with_flows(book["ledger"]).collect()
    assert len(rows) == 11
    by_day = {r.op_date: r for r in rows}
    assert D(2024, 1, 15) not in by_day
    assert str(by_day[D(2024, 1, 2)].invoices_paid) == "-750.00"
    assert str(by_day[D(2024, 1, 17)].invoices_paid) == "-100.00"
    for day, col, value in [(D(2024, 1, 5), "loan_disbursements", "50.00"), (D(2024, 1, 9), "advances", "-960.00"),
                            (D(2024, 1, 11), "loan_payoffs", "-1300.00")]:
        r = by_day[day]
        assert str(r[col]) == value
        assert r.category_code is None and r.balance is None and r.prev_balance is None
