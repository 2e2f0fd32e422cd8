"""Everything the analyses say about one account and period, gathered for each review request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.operators.audit import transfers_on_positive_balance
from revline.operators.classify import classify_transfers
from revline.operators.daily import daily_closing
from revline.operators.reconcile import days_of_reviews, valid_reviews

CLASS_DAYS = {"sa_days": "SA", "below_75_days": "B < 75%", "bsa_days": "BSA", "correct_days": "C"}
COUNTS = ["active_days", "transfers_in_credit", *CLASS_DAYS]


def review_dossier(reconciled: DataFrame, ledger: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per valid review: reconciliation, utilisation, top-ups made in credit and classes of top-up days.

    ``reconciled`` is the payment reconciliation report. Closing rows count by
    value date, top-ups and classes by booking date. Each analysis is reduced
    to one row per account and day, and reviews meet only those days. Without
    rows, counts are 0 and other values NULL.
    """
    closing = daily_closing(ledger)
    by_value = closing.filter("value_date is not null").groupBy("account_id", F.col("value_date").alias("day")).agg(
        F.count("*").alias("active_days"), F.max("utilization").alias("peak_utilization"),
        F.max(F.struct("op_date", "balance")).alias("last"),
    )
    in_credit = transfers_on_positive_balance(ledger, closing).groupBy("account_id", F.col("op_date").alias("day")).agg(
        F.count("*").alias("transfers_in_credit")
    )
    classes = classify_transfers(ledger).filter("op_date is not null").select(
        "account_id", F.col("op_date").alias("day"),
        *[(F.col("category_code") == code).cast("bigint").alias(name) for name, code in CLASS_DAYS.items()],
    )
    daily = by_value.unionByName(in_credit, allowMissingColumns=True).unionByName(classes, allowMissingColumns=True)
    found = days_of_reviews(reviews, daily, "day").join(daily, ["account_id", "day"]).groupBy("review_id").agg(
        *[F.sum(c).alias(c) for c in COUNTS], F.max("peak_utilization").alias("peak_utilization"), F.max("last").alias("last")
    )
    asked = valid_reviews(reviews).select("review_id", "account_id", "period_start", "period_end")
    totals = reconciled.select("review_id", "invoices_paid", "transfer_total", "difference", "is_correct")
    count = {c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in COUNTS}
    return asked.join(totals, "review_id", "left").join(found, "review_id", "left").select(
        *asked.columns, *totals.columns[1:], count["active_days"], "peak_utilization",
        F.col("last.balance").alias("last_balance"), *[count[c] for c in COUNTS[1:]],
    )
