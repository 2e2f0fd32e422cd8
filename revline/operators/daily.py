"""End-of-day positions and the series derived from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revline.config import CALENDAR_END, CALENDAR_START, MONEY
from revline.functions.dates import month_start
from revline.functions.money import euro_label
from revline.operators.reconcile import check_period, filter_value_period
from revline.schema import CLOSING_COLUMNS

_CLOSING_FIELDS = ["seq", "value_date", "description", "amount", "credit_limit", "balance", "utilization"]


def closing_rows(ledger: DataFrame) -> DataFrame:
    """Last movement (highest seq) of every active booking day, without ``day_gap``.

    One hash aggregate on ``(account_id, op_date)`` with a partial step, so a
    busy day of a large account is combined map-side. Undated movements and
    the opening rows have no closing row.
    """
    last = F.max(F.struct(*_CLOSING_FIELDS)).alias("_last")
    return (
        ledger.filter(F.col("op_date").isNotNull() & ~F.col("is_opening"))
        .groupBy("account_id", "op_date")
        .agg(last)
        .select("account_id", "op_date", *[F.col(f"_last.{c}").alias(c) for c in _CLOSING_FIELDS])
    )


def daily_closing(ledger: DataFrame) -> DataFrame:
    """End-of-day rows: the day's last movement whole, plus ``day_gap``.

    ``amount`` is that movement's, not a day total. ``day_gap`` is this day
    minus the account's next later active day (at most -1), NULL on the latest.
    The window runs over one row per active day, so an account's partition is
    bounded by its calendar span, not by its number of movements.
    """
    closing = closing_rows(ledger)
    w = Window.partitionBy("account_id").orderBy("op_date")
    gap = F.datediff(F.col("op_date"), F.lead("op_date").over(w))
    return closing.withColumn("day_gap", gap.cast("int")).select(*CLOSING_COLUMNS)


def balance_series(closing: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Balance chart data: closing balance by booking date for closing rows whose
    value date lies in the period, with a whole-euro label such as ``€-1.100``.

    The period filter applies after the closing rows are chosen.
    """
    return filter_value_period(closing, start, end).select(
        "account_id", "op_date", "balance", euro_label(F.col("balance")).alias("balance_label")
    )


def latest_position(closing: DataFrame) -> DataFrame:
    """Most recent closing balance, limit and utilisation of every account."""
    last = F.max(F.struct("op_date", "balance", "credit_limit", "utilization")).alias("_l")
    return closing.groupBy("account_id").agg(last).select(
        "account_id", *[F.col(f"_l.{c}").alias(c) for c in ["op_date", "balance", "credit_limit", "utilization"]]
    )


def over_limit_days(closing: DataFrame) -> DataFrame:
    """Days closed drawn beyond the whole limit: utilisation above 1, infinity included."""
    return closing.filter(F.col("utilization") > 1).select(
        "account_id", "op_date", "balance", "credit_limit", "utilization"
    )


def over_limit_episodes(closing: DataFrame, end: dt.date = CALENDAR_END) -> DataFrame:
    """Runs of consecutive calendar days an account stays drawn beyond its limit in force.

    A balance holds from its active day until the next one, so an episode
    starts on an active day closing with utilisation above 1 and lasts until
    the day before the next active day that does not (or through ``end``). An
    unknown (NULL) utilisation ends an episode. Columns: ``account_id,
    start_date, end_date, days, active_days, peak_utilization``.

    Islands come from one window per account over its closing rows -- at most
    one row per calendar day, so bounded by the time span whatever the volume --
    numbering each run by the count of rows not over the limit before it.
    """
    w = Window.partitionBy("account_id").orderBy("op_date")
    over = F.coalesce(F.col("utilization") > 1, F.lit(False))
    rows = closing.filter(F.col("op_date") <= F.lit(end)).select(
        "account_id",
        "op_date",
        "utilization",
        over.alias("_over"),
        F.sum(F.when(over, 0).otherwise(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_run"),
        F.lead("op_date").over(w).alias("_next"),
    )
    runs = rows.filter("_over").groupBy("account_id", "_run").agg(
        F.min("op_date").alias("start_date"),
        F.max(F.struct("op_date", "_next")).alias("_last"),
        F.count(F.lit(1)).alias("active_days"),
        F.max("utilization").alias("peak_utilization"),
    )
    end_date = F.coalesce(F.date_sub(F.col("_last._next"), 1), F.lit(end))
    return runs.select(
        "account_id",
        "start_date",
        end_date.alias("end_date"),
        (F.datediff(end_date, F.col("start_date")) + 1).cast("long").alias("days"),
        "active_days",
        "peak_utilization",
    )


def calendar_daily_balance(
    closing: DataFrame, end: dt.date = CALENDAR_END, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Every calendar day from each account's first active day through ``end``,
    carrying the latest closing balance, limit and utilisation forward.

    Each closing row is exploded over the days until the account's next active
    day (or ``end``): no join and no calendar table, and the output is
    produced where the closing rows already are. ``carry`` names further
    columns of ``closing`` to pass through, so that attributes can be joined to
    the closing rows before they are multiplied into days.
    """
    last = F.lit(end)
    rows = closing.filter(F.col("op_date") <= last)
    w = Window.partitionBy("account_id").orderBy("op_date")
    until = F.coalesce(F.date_sub(F.lead("op_date").over(w), 1), last)
    spans = rows.select(
        "account_id", "op_date", "balance", "credit_limit", "utilization", *carry, until.alias("_until")
    )
    days = spans.select(
        "account_id",
        F.explode(F.sequence(F.col("op_date"), F.col("_until"), F.expr("interval 1 day"))).alias("day"),
        "balance",
        "credit_limit",
        "utilization",
        *carry,
        "op_date",
    )
    return days.select(
        "account_id",
        "day",
        "balance",
        "credit_limit",
        "utilization",
        (F.col("day") == F.col("op_date")).alias("active"),
        *carry,
    )


def daily_portfolio_exposure(
    calendar: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Portfolio totals per calendar day: accounts, drawn, in credit, limits, unknown balances.

    The day spine is generated from the two dates (a few hundred rows) and
    left-joined to the per-day partial aggregate, so days without rows get 0.
    """
    check_period(start, end)
    spark = calendar.sparkSession
    zero = F.lit(0).cast(MONEY)
    per_day = (
        calendar.filter(F.col("day").between(F.lit(start), F.lit(end)))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.sum(F.when(F.col("balance") < 0, -F.col("balance"))).alias("drawn"),
            F.sum(F.when(F.col("balance") > 0, F.col("balance"))).alias("in_credit"),
            F.sum("credit_limit").alias("limits"),
            F.count(F.when(F.col("balance").isNull(), 1)).alias("unknown_balances"),
        )
    )
    spine = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("day")
    )
    joined = spine.join(per_day, "day", "left")
    return joined.select(
        "day",
        F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
        F.coalesce(F.col("drawn").cast(MONEY), zero).alias("drawn"),
        F.coalesce(F.col("in_credit").cast(MONEY), zero).alias("in_credit"),
        F.coalesce(F.col("limits").cast(MONEY), zero).alias("limits"),
        F.coalesce("unknown_balances", F.lit(0)).cast("bigint").alias("unknown_balances"),
    )


def dealer_group_daily_exposure(closing: DataFrame, accounts: DataFrame, end: dt.date = CALENDAR_END) -> DataFrame:
    """Exposure of each dealer group (``dealer_code``, which may own several lines) per calendar day.

    Over the calendar-day balances of the group's accounts: accounts, drawn
    (sum of ``-balance`` where negative), in credit, limits (NULL ignored),
    unknown balances, and the group's utilisation ``drawn / limits`` (0 when
    nothing is drawn, infinity for drawn money against zero limits). Accounts
    without a credit line have no dealer and are left out. What an account adds
    to its group changes on its active days only, so just these changes are
    shuffled and summed up; the group's totals are spread over calendar days
    last. The window over a group holds a row per day, however many accounts it has.
    """
    zero, balance = F.lit(0).cast(MONEY), F.col("balance")
    figures = {
        "accounts": F.lit(1).cast("bigint"),
        "drawn": F.when(balance < 0, -balance).otherwise(zero),
        "in_credit": F.when(balance > 0, balance).otherwise(zero),
        "limits": F.coalesce("credit_limit", zero),
        "unknown_balances": F.when(balance.isNull(), 1).otherwise(0).cast("bigint"),
    }
    held = closing.filter(F.col("op_date") <= F.lit(end)).select("account_id", "op_date", *[f.alias(n) for n, f in figures.items()])
    earlier = Window.partitionBy("account_id").orderBy("op_date")
    changes = held.select(
        "account_id", "op_date", *[(F.col(n) - F.coalesce(F.lag(n).over(earlier), F.lit(0))).alias(n) for n in figures]
    )
    changes = changes.join(accounts.select("account_id", "dealer_code"), "account_id")
    changes = changes.groupBy("dealer_code", "op_date").agg(*[F.sum(n).alias(n) for n in figures])
    group = Window.partitionBy("dealer_code").orderBy("op_date")
    so_far = group.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.date_sub(F.lead("op_date").over(group), 1), F.lit(end))
    totals = changes.select("dealer_code", "op_date", until.alias("_until"), *[F.sum(n).over(so_far).alias(n) for n in figures])
    totals = totals.select(
        "dealer_code",
        F.explode(F.sequence(F.col("op_date"), F.col("_until"), F.expr("interval 1 day"))).alias("day"),
        "accounts",
        *[F.coalesce(F.col(n).cast(MONEY), zero).alias(n) for n in ("drawn", "in_credit", "limits")],
        "unknown_balances",
    )
    utilization = (
        F.when(F.col("drawn") == 0, F.lit(0.0))
        .when(F.col("limits") == 0, F.lit(float("inf")))
        .otherwise(F.col("drawn").cast("double") / F.col("limits").cast("double"))
    )
    return totals.withColumn("utilization", utilization)


def average_daily_utilization(calendar: DataFrame) -> DataFrame:
    """Calendar-day mean and peak utilisation per account and month (infinity propagates)."""
    return (
        calendar.groupBy("account_id", month_start(F.col("day")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg("utilization").alias("mean_utilization"),
            F.max("utilization").alias("max_utilization"),
        )
    )


def monthly_utilization_profile(closing: DataFrame) -> DataFrame:
    """Per account and booking month: active days, mean and peak utilisation, last closing balance."""
    return (
        closing.groupBy("account_id", month_start(F.col("op_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("active_days"),
            F.avg("utilization").alias("mean_utilization"),
            F.max("utilization").alias("max_utilization"),
            F.max_by("balance", "op_date").alias("last_balance"),
        )
    )


def limit_change_utilization(closing: DataFrame, accounts: DataFrame, window_days: int = 30) -> DataFrame:
    """Mean utilisation over the ``window_days`` before and from each limit change.

    Before: the ``window_days`` days preceding the effective date; after: the
    effective date and the following ``window_days - 1`` days. Accounts with a
    change but no closing rows appear with counts 0.
    """
    changes = accounts.filter(F.col("limit_effective_date").isNotNull()).select(
        "account_id", "limit_effective_date", "previous_limit", "credit_limit"
    )
    eff = F.col("c.limit_effective_date")
    day = F.col("d.op_date")
    in_range = (F.col("c.account_id") == F.col("d.account_id")) & day.between(
        F.date_sub(eff, window_days), F.date_add(eff, window_days - 1)
    )
    days = closing.select("account_id", "op_date", "utilization").alias("d")
    joined = changes.alias("c").join(days, in_range, "left")
    before = day < eff
    after = day >= eff
    return joined.groupBy(
        F.col("c.account_id").alias("account_id"),
        F.col("c.limit_effective_date").alias("limit_effective_date"),
        F.col("c.previous_limit").alias("previous_limit"),
        F.col("c.credit_limit").alias("credit_limit"),
    ).agg(
        F.count(F.when(before, 1)).alias("days_before"),
        F.avg(F.when(before, F.col("d.utilization"))).alias("mean_before"),
        F.count(F.when(after, 1)).alias("days_after"),
        F.avg(F.when(after, F.col("d.utilization"))).alias("mean_after"),
    )
