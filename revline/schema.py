"""Declared schemas of the input tables and of the typed movements."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY_T = T.DecimalType(18, 2)

STATEMENT_LINES = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("data_operazione", T.StringType()),
        T.StructField("data_valuta", T.StringType()),
        T.StructField("descrizione", T.StringType()),
        T.StructField("importo", T.DoubleType()),
        T.StructField("divisa", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

CREDIT_LINES = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("dealer_code", T.StringType()),
        T.StructField("dealer_name", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("credit_limit", MONEY_T),
        T.StructField("opening_balance", MONEY_T),
        T.StructField("limit_effective_date", T.DateType()),
        T.StructField("previous_limit", MONEY_T),
        T.StructField("currency", T.StringType()),
        T.StructField("line_opened", T.DateType()),
    ]
)

STATEMENT_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("period_month", T.DateType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("declared_rows", T.LongType()),
        T.StructField("file_size", T.LongType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("sender", T.StringType()),
    ]
)

REVIEW_PERIODS = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("period_start", T.DateType()),
        T.StructField("period_end", T.DateType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("analyst", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

MOVEMENTS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("op_date", T.DateType()),
        T.StructField("value_date", T.DateType()),
        T.StructField("description", T.StringType()),
        T.StructField("amount", MONEY_T),
    ]
)

TABLES = {
    "statement_lines": STATEMENT_LINES,
    "credit_lines": CREDIT_LINES,
    "statement_files": STATEMENT_FILES,
    "review_periods": REVIEW_PERIODS,
}

MOVEMENT_COLUMNS = [f.name for f in MOVEMENTS.fields]
LEDGER_COLUMNS = [
    "account_id",
    "seq",
    "is_opening",
    "op_date",
    "value_date",
    "description",
    "amount",
    "credit_limit",
    "balance",
    "utilization",
]
CLOSING_COLUMNS = [c for c in LEDGER_COLUMNS if c != "is_opening"] + ["day_gap"]
