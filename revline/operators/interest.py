"""Interest charged each quarter against the amount drawn, by value date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revline.config import CALENDAR_END, CALENDAR_START, INTEREST, MONEY

TOTAL = "decimal(28,2)"


def value_date_balances(movements: DataFrame, accounts: DataFrame, end: dt.date = CALENDAR_END) -> DataFrame:
    """Balance of each account from every day with movements to the day before the next one.

    Days are value dates, booking dates where these are unknown. ``first_day, last_day,
    balance, interest``; the balance is NULL once an amount is missing, and on all
    days if the opening balance is unknown or a movement has neither date. ``interest``
    is the interest charged on the first day, and ``interest_known`` tells whether all of it is.

    Movements are summed by day first, so an account has no more rows here than days.
    """
    charged = F.col("description") == INTEREST
    daily = movements.groupBy("account_id", F.coalesce("value_date", "op_date").alias("first_day")).agg(
        F.sum("amount").alias("moved"),
        F.count_if(F.col("amount").isNull()).alias("missing"),
        (-F.coalesce(F.sum(F.when(charged, F.col("amount"))), F.lit(0))).alias("interest"),
        (F.count_if(charged & F.col("amount").isNull()) == 0).alias("interest_known"),
    )
    account = Window.partitionBy("account_id")
    so_far = account.orderBy("first_day")
    dated = daily.withColumn("undated", F.max(F.col("first_day").isNull()).over(account)).filter("first_day is not null")
    scanned = dated.withColumns({
        "total": F.coalesce(F.sum("moved").over(so_far), F.lit(0)),
        "known": ~F.col("undated") & (F.sum("missing").over(so_far) == 0),
        "last_day": F.coalesce(F.date_sub(F.lead("first_day").over(so_far), 1), F.lit(end)),
    })
    balance = F.when(F.col("known"), F.col("opening_balance") + F.col("total")).cast(TOTAL)
    return scanned.join(accounts.select("account_id", "opening_balance"), "account_id").select(
        "account_id", "first_day", "last_day", balance.alias("balance"), "interest", "interest_known"
    )


def interest_charge_check(
    movements: DataFrame, accounts: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Per account and quarter from ``start`` to ``end``: amount drawn times days, interest charged and the yearly rate these imply.

    The first quarter counts from the account's first day with a movement on; accounts
    without a credit line are left out. ``drawn_days`` is NULL if a balance up to the
    quarter's end is unknown, ``interest_charged`` if one of its charges is, and
    ``annual_rate`` if either is or nothing was drawn.
    """
    spans = value_date_balances(movements, accounts, end)
    begin, last = F.greatest("first_day", F.lit(start)), F.least("last_day", F.lit(end))
    quarters = F.sequence(F.trunc(begin, "quarter"), last, F.expr("interval 3 months"))
    cut = spans.filter(begin <= last).withColumn("quarter_start", F.explode(quarters))
    quarter_end = F.date_sub(F.add_months("quarter_start", 3), 1)
    days = F.datediff(F.least(last, quarter_end), F.greatest(begin, "quarter_start")) + 1
    own = F.trunc("first_day", "quarter") == F.col("quarter_start")
    cut = cut.withColumns({"days": days, "own": own, "drawn": F.when(F.col("balance") < 0, -F.col("balance")).when(F.col("balance") >= 0, 0)})
    sums = cut.groupBy("account_id", "quarter_start").agg(
        F.sum("days").cast("int").alias("days"),
        F.when(F.count("drawn") == F.count(F.lit(1)), F.sum(F.col("drawn") * F.col("days"))).cast(TOTAL).alias("drawn_days"),
        F.when(F.bool_and(~F.col("own") | F.col("interest_known")), F.coalesce(F.sum(F.when(F.col("own"), F.col("interest"))), F.lit(0)))
        .cast(MONEY)
        .alias("interest_charged"),
    )
    rate = F.lit(365.0) * F.col("interest_charged").cast("double") / F.col("drawn_days").cast("double")
    return sums.withColumn("annual_rate", F.when(F.col("drawn_days") != 0, rate))
