"""Daily transfer positions and the four-way classification of top-up days.

All day-level results come from one conditional aggregate per
``(account_id, op_date)`` (closing row, transfer total and the four flow
totals together) followed by one window over active days: the movements are
shuffled once, and no chain of joins re-shuffles them per total.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revline.config import (
    CLASS_ABOVE_LIMIT,
    CLASS_CORRECT,
    CLASS_IN_CREDIT,
    CLASS_UNNECESSARY,
    DEFAULT_THRESHOLD,
    FLOW_COLUMNS,
    MONEY,
    TRANSFER,
)
from revline.functions.dates import month_start
from revline.functions.money import strict_sum

POSITION_COLUMNS = ["account_id", "op_date", "description", "transfer_total", "balance", "utilization", "credit_limit"]
CLASSIFIED_COLUMNS = POSITION_COLUMNS + ["prev_balance", "category", "category_code"]
FLOW_NAMES = [name for name, _ in FLOW_COLUMNS]


def booked(rows: DataFrame) -> DataFrame:
    """Movements as they are; of a ledger, the rows that are not opening rows."""
    return rows.filter(~F.col("is_opening")) if "is_opening" in rows.columns else rows


def daily_totals(movements: DataFrame, description: str | None = None) -> DataFrame:
    """Signed total per account, booking day and exact type (NULL day or type is a group).

    ``description`` keeps a single type. NULL when an amount of the group is NULL.
    """
    moves = booked(movements)
    if description is not None:
        moves = moves.filter(F.col("description") == F.lit(description))
    return moves.groupBy("account_id", "op_date", "description").agg(strict_sum(F.col("amount")).alias("total"))


def _present(literal: str) -> Column:
    return F.count(F.when(F.col("description") == F.lit(literal), 1))


def _strict_type_sum(literal: str) -> Column:
    """Sum of one type's amounts: NULL when the type is absent or one amount is NULL."""
    is_type = F.col("description") == F.lit(literal)
    return F.when(_present(literal) > 0, strict_sum(F.col("amount"), is_type)).cast(MONEY)


def _day_aggregate(ledger: DataFrame, dated_only: bool, flows: bool) -> DataFrame:
    moves = ledger.filter(~F.col("is_opening"))
    if dated_only:
        moves = moves.filter(F.col("op_date").isNotNull())
    aggs = [
        F.max(F.struct("seq", "balance", "utilization", "credit_limit")).alias("_close"),
        (_present(TRANSFER) > 0).alias("_has_transfer"),
        _strict_type_sum(TRANSFER).alias("transfer_total"),
    ]
    if flows:
        aggs += [_strict_type_sum(literal).alias(name) for name, literal in FLOW_COLUMNS]
        aggs.append(
            (F.count(F.when(F.col("description").isin(*[lit for _, lit in FLOW_COLUMNS]), 1)) > 0).alias("_has_flows")
        )
    days = moves.groupBy("account_id", "op_date").agg(*aggs)
    return days.select(
        "account_id",
        "op_date",
        F.when(F.col("_has_transfer"), F.lit(TRANSFER)).alias("description"),
        "transfer_total",
        F.col("_close.balance").alias("balance"),
        F.col("_close.utilization").alias("utilization"),
        F.col("_close.credit_limit").alias("credit_limit"),
        *(FLOW_NAMES + ["_has_flows"] if flows else []),
    )


def daily_position(ledger: DataFrame) -> DataFrame:
    """Every active day with its closing balance, utilisation and limit, and its transfer total.

    ``description`` is the transfer literal on days with a transfer, else NULL;
    ``transfer_total`` is NULL without transfers or when one amount is NULL.
    """
    return _day_aggregate(ledger, dated_only=True, flows=False)


def with_previous_closing(position: DataFrame) -> DataFrame:
    """Add ``prev_balance`` and ``prev_limit``: the previous active day's close, however
    long ago; 0 and 0 on the account's first day (the opening balance is ignored).

    NULL-dated rows sort last, so they never act as anyone's previous day.
    """
    w = Window.partitionBy("account_id").orderBy(F.col("op_date").asc_nulls_last())
    first = F.lag(F.lit(1)).over(w).isNull()
    zero = F.lit(0).cast(MONEY)
    return position.withColumns(
        {
            "prev_balance": F.when(first, zero).otherwise(F.lag("balance").over(w)),
            "prev_limit": F.when(first, zero).otherwise(F.lag("credit_limit").over(w)),
        }
    )


def previous_closing(ledger: DataFrame) -> DataFrame:
    """``daily_position`` rows with the previous active day's balance and limit."""
    return with_previous_closing(daily_position(ledger))


def category_labels(threshold: Decimal = DEFAULT_THRESHOLD) -> list[tuple[str, str]]:
    """(code, label) of the four classes, in rule order, for a given threshold."""
    pct = format((Decimal(threshold) * 100).normalize(), "f")
    unnecessary = (CLASS_UNNECESSARY[0].format(pct=pct), CLASS_UNNECESSARY[1].format(pct=pct))
    return [CLASS_IN_CREDIT, unnecessary, CLASS_ABOVE_LIMIT, CLASS_CORRECT]


def _classes(threshold: Decimal) -> tuple[Column, Column]:
    """Category label and code by the first matching rule; NULL when a rule's input is NULL."""
    (sa, sa_l), (b, b_l), (bsa, bsa_l), (c, c_l) = category_labels(threshold)
    prev_balance, prev_limit = F.col("prev_balance"), F.col("prev_limit")
    total, limit = F.col("transfer_total"), F.col("credit_limit")
    share = F.lit(Decimal(threshold))

    def rule(pick: int) -> Column:
        none = F.lit(None).cast("string")
        return (
            F.when(prev_balance.isNull(), none)
            .when(prev_balance > 0, F.lit((sa_l, sa)[pick]))
            .when(prev_limit.isNull(), none)
            .when(F.abs(prev_balance) < share * prev_limit, F.lit((b_l, b)[pick]))
            .when(total.isNull() | limit.isNull(), none)
            .when(total > limit, F.lit((bsa_l, bsa)[pick]))
            .otherwise(F.lit((c_l, c)[pick]))
        )

    return rule(0), rule(1)


def _classified(position_with_prev: DataFrame, threshold: Decimal) -> DataFrame:
    label, code = _classes(threshold)
    return position_with_prev.withColumns({"category": label, "category_code": code})


def classify_transfers(ledger: DataFrame, threshold: Decimal = DEFAULT_THRESHOLD) -> DataFrame:
    """One row per day with transfers, labelled by the first rule that holds (strict comparisons):

    1. ``prev_balance > 0``: already in credit (``SA``);
    2. ``|prev_balance| < threshold * prev_limit``: not needed (``B < 75%``);
    3. ``transfer_total > credit_limit``: above the whole limit (``BSA``);
    4. otherwise correct (``C``).

    Rule 2 uses the previous day's limit, rule 3 the same day's.
    """
    rows = _classified(previous_closing(ledger), threshold)
    return rows.filter(F.col("description").isNotNull()).select(*CLASSIFIED_COLUMNS)


def daily_flows(movements: DataFrame) -> DataFrame:
    """Daily invoices paid, advances, loan payoffs and disbursements per account.

    NULL, not 0, for a type absent that day; days with none of the four are absent.
    A NULL booking date forms one group per account.
    """
    moves = booked(movements).filter(F.col("description").isin(*[lit for _, lit in FLOW_COLUMNS]))
    return moves.groupBy("account_id", "op_date").agg(
        *[_strict_type_sum(literal).alias(name) for name, literal in FLOW_COLUMNS]
    )


def classification_with_flows(ledger: DataFrame, threshold: Decimal = DEFAULT_THRESHOLD) -> DataFrame:
    """Classified transfer days widened with the day's four flow totals.

    Same rows as a full outer join of ``classify_transfers`` and
    ``daily_flows`` on ``(account_id, op_date)``: a flows day without transfers
    (the NULL-dated one included) has every classification column NULL; a
    classified day without flows has the flow totals NULL. Built from one
    aggregate that carries both, then masked.
    """
    days = _day_aggregate(ledger, dated_only=False, flows=True)
    dated = F.col("op_date").isNotNull()
    ranked = _classified(with_previous_closing(days), threshold)
    classified = dated & F.col("description").isNotNull()
    kept = ranked.filter(classified | F.col("_has_flows"))
    masked = [
        F.when(classified, F.col(c)).alias(c) for c in CLASSIFIED_COLUMNS if c not in ("account_id", "op_date")
    ]
    return kept.select("account_id", "op_date", *masked, *FLOW_NAMES)


def category_counts(classified: DataFrame, by: tuple[str, ...] = ("account_id",)) -> DataFrame:
    """Bar chart data: transfer days per class code (``by=()`` for the whole portfolio)."""
    return (
        classified.filter(F.col("category_code").isNotNull())
        .groupBy(*by, "category_code")
        .agg(F.count(F.lit(1)).alias("transfer_days"))
    )


def category_counts_by_area(classified: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transfer days and transfer amounts per sales area and class code."""
    rows = classified.filter(F.col("category_code").isNotNull()).join(
        accounts.select("account_id", "area"), "account_id", "left"
    )
    return rows.groupBy("area", "category_code").agg(
        F.count(F.lit(1)).alias("transfer_days"), F.sum("transfer_total").cast(MONEY).alias("transfer_amount")
    )


def classified_transfers_by_month(classified: DataFrame) -> DataFrame:
    """Portfolio trend: transfer days, accounts and amounts per booking month and class code."""
    rows = classified.filter(F.col("category_code").isNotNull())
    return rows.groupBy(month_start(F.col("op_date")).alias("month"), "category_code").agg(
        F.count(F.lit(1)).alias("transfer_days"),
        F.countDistinct("account_id").alias("accounts"),
        F.sum("transfer_total").cast(MONEY).alias("transfer_amount"),
    )


def dealer_transfer_scorecard(classified: DataFrame, threshold: Decimal = DEFAULT_THRESHOLD) -> DataFrame:
    """Per account: transfer days per class and the share judged unjustified (SA or below threshold)."""
    (sa, _), (b, _), (bsa, _), (c, _) = category_labels(threshold)
    code = F.col("category_code")
    rows = classified.filter(code.isNotNull())
    counts = rows.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("transfer_days"),
        F.count(F.when(code == sa, 1)).alias("sa_days"),
        F.count(F.when(code == b, 1)).alias("below_75_days"),
        F.count(F.when(code == bsa, 1)).alias("bsa_days"),
        F.count(F.when(code == c, 1)).alias("correct_days"),
    )
    share = (F.col("sa_days") + F.col("below_75_days")).cast("double") / F.col("transfer_days").cast("double")
    return counts.withColumn("unjustified_share", share)


def transfer_class_transitions(classified: DataFrame) -> DataFrame:
    """Per account, how often a day with top-ups of one class is followed by one of another.

    Consecutive classified days of an account, in booking order, form a pair
    ``(from_code, to_code)``; NULL (unclassified) is a code of its own. Columns
    ``account_id, from_code, to_code, transitions``. The window holds one row
    per transfer day of one account, so it is bounded by the calendar.
    """
    w = Window.partitionBy("account_id").orderBy("op_date")
    pairs = classified.select(
        "account_id",
        F.lag("category_code").over(w).alias("from_code"),
        F.col("category_code").alias("to_code"),
        F.row_number().over(w).alias("_n"),
    )
    return (
        pairs.filter(F.col("_n") > 1)
        .groupBy("account_id", "from_code", "to_code")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )
