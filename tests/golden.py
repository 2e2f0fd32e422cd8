"""A small hand-made statement that reaches every class and period rule.

Account 1: opening balance 100, limit 1000 from 2024-01-10, 800 before. The
movements are invented for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from revline.schema import CREDIT_LINES, STATEMENT_LINES

T, P, G, E, A, F_ = (
    "Bonifico a Vs Favore",
    "Pagamenti diversi",
    "Giroconto Anticipazioni TMI",
    "Addebito Estinz. Finanziamento",
    "Accredito per liq.ne finan.to",
    "Commissioni",
)

# seq, booking date, value date, type, amount
MOVES = [
    (15, "18/01/2024", "18/01/2024", T, 80.0),
    (14, "17/01/2024", "17/01/2024", P, -100.0),
    (13, "17/01/2024", "17/01/2024", T, 20.0),
    (12, "15/01/2024", "15/01/2024", F_, -20.0),
    (11, "13/01/2024", "15/01/2024", T, 1200.0),
    (10, "11/01/2024", "11/01/2024", E, -1300.0),
    (9, "10/01/2024", "10/01/2024", T, 900.0),
    (8, "09/01/2024", "11/01/2024", G, -960.0),
    (7, "08/01/2024", "08/01/2024", T, 10.0),
    (6, "05/01/2024", "05/01/2024", A, 50.0),
    (5, "04/01/2024", "04/01/2024", T, 400.0),
    (4, "04/01/2024", "04/01/2024", T, 300.0),
    (3, "03/01/2024", "03/01/2024", T, 100.0),
    (2, "02/01/2024", "02/01/2024", P, -750.0),
    (1, "02/01/2024", "02/01/2024", T, 50.0),
]

BALANCES = {15: 80, 14: 0, 13: 100, 12: 80, 11: 100, 10: -1100, 9: 200, 8: -700, 7: 260, 6: 250, 5: 200, 4: -200,
            3: -500, 2: -600, 1: 150}
UTILIZATION = {10: 1.1, 8: 0.875, 4: 0.25, 3: 0.625, 2: 0.75}

CLASSES = {
    dt.date(2024, 1, 18): ("80.00", "0.00", "B < 75%"),
    dt.date(2024, 1, 17): ("20.00", "80.00", "SA"),
    dt.date(2024, 1, 13): ("1200.00", "-1100.00", "BSA"),
    dt.date(2024, 1, 10): ("900.00", "-700.00", "C"),
    dt.date(2024, 1, 8): ("10.00", "250.00", "SA"),
    dt.date(2024, 1, 4): ("700.00", "-500.00", "B < 75%"),
    dt.date(2024, 1, 3): ("100.00", "-600.00", "C"),
    dt.date(2024, 1, 2): ("50.00", "0.00", "C"),
}


def raw_lines(spark: SparkSession, moves=MOVES, account_id: int = 1):
    loaded = dt.datetime(2024, 2, 1, 8, 0)
    rows = [
        (account_id, f"EC_{account_id}_202401.xlsx", seq, op, val, desc, amount, "EUR", loaded)
        for seq, op, val, desc, amount in moves
    ]
    return spark.createDataFrame(rows, STATEMENT_LINES)


def accounts(spark: SparkSession, account_ids=(1,), limit="1000", opening="100", previous="800",
             effective=dt.date(2024, 1, 10)):
    rows = [
        (a, "DLR000001", "Garage Test", "Centro", Decimal(limit), None if opening is None else Decimal(opening),
         effective, None if previous is None else Decimal(previous), "EUR", dt.date(2020, 1, 1))
        for a in account_ids
    ]
    return spark.createDataFrame(rows, CREDIT_LINES)
