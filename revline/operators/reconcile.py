"""Invoices paid against top-up transfers over value-date periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revline.config import INVOICES, MONEY, SUMMARY, TRANSFER, VERDICT_CORRECT, VERDICT_EXCESS
from revline.functions.dates import month_start
from revline.functions.money import plain_amount, strict_sum

RECONCILED = ["invoices_paid", "transfer_total", "difference", "is_correct", "excess"]


def check_period(start: dt.date, end: dt.date) -> None:
    """Reject a period whose start is after its end."""
    if start > end:
        raise ValueError(f"period start {start} is after its end {end}")


def filter_value_period(df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows whose value date lies in ``[start, end]``; NULL value dates (opening rows) drop out."""
    check_period(start, end)
    return df.filter(F.col("value_date").between(F.lit(start), F.lit(end)))


def period_totals(movements: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Signed total per account and exact movement type over a value-date period."""
    return (
        filter_value_period(movements, start, end)
        .groupBy("account_id", "description")
        .agg(strict_sum(F.col("amount")).alias("total"))
    )


def side_aggregates(amount: Column, description: Column, prefix: str = "") -> list[Column]:
    """Count, NULL count and sum of invoices and of transfers, in one pass."""
    out = []
    for name, literal in (("inv", INVOICES), ("trf", TRANSFER)):
        is_type = description == F.lit(literal)
        out += [
            F.count(F.when(is_type, 1)).alias(f"{prefix}{name}_n"),
            F.count(F.when(is_type & amount.isNull(), 1)).alias(f"{prefix}{name}_nulls"),
            F.sum(F.when(is_type, amount)).alias(f"{prefix}{name}_sum"),
        ]
    return out


def _side_total(name: str) -> Column:
    """0 when the type is absent, NULL when one of its amounts is NULL."""
    return (
        F.when(F.col(f"{name}_nulls") > 0, F.lit(None))
        .when(F.col(f"{name}_n") == 0, F.lit(0))
        .otherwise(F.col(f"{name}_sum"))
        .cast(MONEY)
    )


def _verdict_columns(prefix: str = "") -> list[Column]:
    invoices = _side_total(f"{prefix}inv")
    transfers = _side_total(f"{prefix}trf")
    difference = (invoices + transfers).cast(MONEY)
    is_correct = difference < 0
    excess = F.when(~is_correct, F.abs(difference)).cast(MONEY)
    return [
        invoices.alias("invoices_paid"),
        transfers.alias("transfer_total"),
        difference.alias("difference"),
        is_correct.alias("is_correct"),
        excess.alias("excess"),
    ]


def reconciled_columns(prefix: str = "") -> dict[str, Column]:
    """The columns ``RECONCILED`` by name, from the ``side_aggregates`` of this prefix."""
    return dict(zip(RECONCILED, _verdict_columns(prefix)))


def _reconcile_grouped(rows: DataFrame, keys: list[str]) -> DataFrame:
    relevant = rows.filter(F.col("description").isin(INVOICES, TRANSFER))
    grouped = relevant.groupBy(*keys).agg(*side_aggregates(F.col("amount"), F.col("description")))
    return grouped.select(*keys, *_verdict_columns())


def reconcile_payments(movements: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per account: invoices paid vs transfers received in the period.

    ``difference = invoices_paid + transfer_total`` (invoices are negative).
    Correct when the difference is negative; otherwise transfers exceed the
    invoices by ``excess = |difference|`` (an exact match is an excess of 0).
    An absent type counts as 0; accounts with neither type get no row.
    """
    rows = filter_value_period(movements, start, end)
    return _reconcile_grouped(rows, ["account_id"])


def monthly_reconciliation(movements: DataFrame) -> DataFrame:
    """``reconcile_payments`` for every account and calendar month of value dates."""
    rows = movements.filter(F.col("value_date").isNotNull()).withColumn("month", month_start(F.col("value_date")))
    return _reconcile_grouped(rows, ["account_id", "month"])


def quarterly_reconciliation(movements: DataFrame) -> DataFrame:
    """``reconcile_payments`` for every account and calendar quarter of value dates."""
    rows = movements.filter(F.col("value_date").isNotNull())
    rows = rows.withColumn("quarter_start", F.trunc("value_date", "quarter"))
    return _reconcile_grouped(rows, ["account_id", "quarter_start"])


def commentary_columns(start: Column, end: Column) -> list[Column]:
    """The verdict and summary sentences from reconciled columns and period bounds."""
    excess_text = F.lit(VERDICT_EXCESS.split("{excess}")[0])
    verdict = (
        F.when(F.col("is_correct"), F.lit(VERDICT_CORRECT))
        .when(
            ~F.col("is_correct"),
            F.concat(excess_text, plain_amount(F.col("excess")), F.lit(VERDICT_EXCESS.split("{excess}")[1])),
        )
    )
    parts = SUMMARY.replace("{start}", "\0").replace("{end}", "\0").replace("{invoices}", "\0").replace(
        "{transfers}", "\0"
    ).split("\0")
    values = [
        F.date_format(start, "yyyy-MM-dd"),
        F.date_format(end, "yyyy-MM-dd"),
        plain_amount(F.abs(F.col("invoices_paid"))),
        plain_amount(F.col("transfer_total")),
    ]
    pieces: list[Column] = [F.lit(parts[0])]
    for value, text in zip(values, parts[1:]):
        pieces += [value, F.lit(text)]
    summary = F.when(
        F.col("invoices_paid").isNotNull() & F.col("transfer_total").isNotNull(), F.concat(*pieces)
    )
    return [verdict.alias("verdict"), summary.alias("summary")]


def reconciliation_commentary(reconciled: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Two Italian sentences per reconciled account: the verdict and the period's totals."""
    return reconciled.select("account_id", *commentary_columns(F.lit(start), F.lit(end)))


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with a known end and ``period_start <= period_end``."""
    return reviews.filter(F.col("period_end").isNotNull() & (F.col("period_start") <= F.col("period_end")))


def rejected_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews that cannot be reconciled: missing end or reversed period."""
    return reviews.filter(F.col("period_end").isNull() | (F.col("period_start") > F.col("period_end")))


def days_of_reviews(reviews: DataFrame, daily: DataFrame, day: str) -> DataFrame:
    """Every valid review once for each ``day`` of its period within the days its account has in ``daily``."""
    span = daily.groupBy("account_id").agg(F.min(day).alias("_first"), F.max(day).alias("_last"))
    asked = valid_reviews(reviews).select("review_id", "account_id", "period_start", "period_end", "requested_at")
    start, end = F.greatest("period_start", "_first"), F.least("period_end", "_last")
    clipped = asked.join(span, "account_id").filter(start <= end)
    return clipped.withColumn(day, F.explode(F.sequence(start, end, F.expr("interval 1 day")))).drop("_first", "_last")


def payment_reconciliation_report(movements: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reconcile every valid review request over its own account and value-date period.

    Movements are first reduced to one row per account and value date
    (invoice and transfer counts, NULL counts, sums); each review is expanded
    to the value dates of its period that lie within its account's active
    value-date span, and the two are equi-joined on ``(account_id,
    value_date)``. No review is compared with an account's raw movements, so a
    large account with many reviews costs reviews x days, not reviews x movements.
    """
    daily = (
        movements.filter(F.col("value_date").isNotNull() & F.col("description").isin(INVOICES, TRANSFER))
        .groupBy("account_id", "value_date")
        .agg(*side_aggregates(F.col("amount"), F.col("description")))
    )
    review_days = days_of_reviews(reviews, daily, "value_date")
    joined = review_days.join(daily, ["account_id", "value_date"])
    sums = [
        F.sum(c).alias(c)
        for c in ["inv_n", "inv_nulls", "inv_sum", "trf_n", "trf_nulls", "trf_sum"]
    ]
    per_review = joined.groupBy("review_id", "account_id", "period_start", "period_end").agg(*sums)
    per_review = per_review.filter((F.col("inv_n") + F.col("trf_n")) > 0)
    reconciled = per_review.select(
        "review_id", "account_id", "period_start", "period_end", *_verdict_columns()
    )
    return reconciled.select(
        "*", *commentary_columns(F.col("period_start"), F.col("period_end"))
    )


def restated_reviews(versions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews whose totals differ between now and what was loaded when they were requested.

    ``versions`` comes from ``movement_versions``. A version adds to its value
    date's totals when it is loaded and takes the same away when it is
    replaced, so the totals known at any time are a sum over changes up to
    then. Changes are summed per account, value date and load before reviews
    meet them. ``then_`` columns hold what was known at ``requested_at``; a
    side without any invoice or transfer has NULLs.
    """
    moved = versions.filter(F.col("value_date").isNotNull() & F.col("description").isin(INVOICES, TRANSFER))
    changes = {"loaded_at": 1, "replaced_at": -1}
    change = F.array(*[F.struct(F.col(at).alias("at"), F.lit(sign).alias("sign")) for at, sign in changes.items()])
    moved = moved.select("account_id", "value_date", "description", "amount", F.inline(change)).filter("at is not null")
    totals = []
    for name, literal in (("inv", INVOICES), ("trf", TRANSFER)):
        sign = F.when(F.col("description") == literal, F.col("sign")).otherwise(0)
        totals += [
            F.sum(sign).alias(f"{name}_n"),
            F.sum(F.when(F.col("amount").isNull(), sign).otherwise(0)).alias(f"{name}_nulls"),
            F.sum(F.coalesce(sign * F.col("amount"), F.lit(0))).alias(f"{name}_sum"),
        ]
    daily = moved.groupBy("account_id", "value_date", "at").agg(*totals)
    names = [c for c in daily.columns if c[:4] in ("inv_", "trf_")]
    joined = days_of_reviews(reviews, daily, "value_date").join(daily, ["account_id", "value_date"])
    known = F.col("at") <= F.col("requested_at")
    per_review = joined.groupBy("review_id", "account_id", "requested_at").agg(
        *[F.sum(c).alias(c) for c in names], *[F.sum(F.when(known, F.col(c)).otherwise(0)).alias(f"then_{c}") for c in names]
    )
    out = []
    for side in ("then_", ""):
        some = F.col(f"{side}inv_n") + F.col(f"{side}trf_n") > 0
        for column, name in zip(_verdict_columns(side), RECONCILED):
            if name in ("invoices_paid", "transfer_total", "is_correct"):
                out.append(F.when(some, column).alias(side + name))
    both = per_review.select("review_id", "account_id", "requested_at", *out)
    same = [F.col(f"then_{c}").eqNullSafe(F.col(c)) for c in ("invoices_paid", "transfer_total")]
    return both.filter(~(same[0] & same[1]))


def reconciliation_summary_by_area(monthly: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per sales area and month: accounts correct, in excess, unknown, and the total excess."""
    areas = accounts.select("account_id", "area")
    rows = monthly.join(areas, "account_id", "left")
    return rows.groupBy("area", "month").agg(
        F.count(F.when(F.col("is_correct"), 1)).alias("accounts_correct"),
        F.count(F.when(~F.col("is_correct"), 1)).alias("accounts_excess"),
        F.count(F.when(F.col("is_correct").isNull(), 1)).alias("accounts_unknown"),
        F.coalesce(F.sum(F.when(~F.col("is_correct"), F.col("excess"))), F.lit(0)).cast(MONEY).alias("total_excess"),
    )


def excess_transfer_top_accounts(reconciled: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the largest excess of transfers (ties: smaller account_id).

    ``orderBy(...).limit(k)`` runs as a distributed top-k (each partition keeps
    its best ``k``); the rank window then sees at most ``k`` rows.
    """
    top = (
        reconciled.filter(F.col("excess").isNotNull())
        .orderBy(F.col("excess").desc(), F.col("account_id").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("excess").desc(), F.col("account_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "account_id", "invoices_paid", "transfer_total", "excess"
    )
