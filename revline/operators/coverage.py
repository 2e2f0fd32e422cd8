"""Which top-up repaid which invoice, oldest invoice first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.config import INVOICES, MONEY, SCAN_SHIFT, TRANSFER
from revline.operators.scan import prefix_scan


def invoices_and_topups(movements: DataFrame, shift: int = SCAN_SHIFT) -> DataFrame:
    """Invoices and top-ups with ``due`` and ``paid``: the account's invoices and top-ups up to and with each row.

    ``known`` is false from the account's first invoice or top-up without an amount on.
    """
    amount, invoice = F.col("amount"), F.col("description") == INVOICES
    rows = movements.filter(
        (invoice & (amount.isNull() | (amount < 0))) | ((F.col("description") == TRANSFER) & (amount.isNull() | (amount > 0)))
    ).select("account_id", "seq", "op_date", "amount", invoice.alias("invoice"))
    own = {
        "due": F.when(F.col("invoice"), -amount).otherwise(0),
        "paid": F.when(~F.col("invoice"), amount).otherwise(0),
        "unknown": F.when(amount.isNull(), 1).otherwise(0),
    }
    scanned = prefix_scan(rows, "account_id", "seq", [(name, value, "sum") for name, value in own.items()], shift=shift)
    up_to = {name: F.col(name) + F.coalesce(value, F.lit(0)) for name, value in own.items()}
    return scanned.select(
        "account_id", "seq", "op_date", "amount", "invoice", up_to["due"].alias("due"), up_to["paid"].alias("paid"),
        (up_to["unknown"] == 0).alias("known"),
    )


def topups_used(rows: DataFrame, shift: int = SCAN_SHIFT, keep: tuple[str, ...] = ()) -> DataFrame:
    """``account_id, seq, op_date, repaid`` of top-ups that repay something; ``repaid`` is the account's total so far.

    ``keep`` names further columns of ``rows`` to pass through, or ``repaid_before``: the total before the top-up.

    A top-up that exceeds what is open loses the rest. The total lost so far is
    the largest lead that all top-ups have ever had over the invoices before them.
    """
    rows = rows.filter("known and not invoice").withColumn("lead", F.col("paid") - F.col("due"))
    scanned = prefix_scan(rows, "account_id", "seq", [("before", F.col("lead"), "max")], shift=shift)
    lost_before = F.greatest(F.lit(0), "before")
    lost = F.greatest(F.lit(0), "before", "lead")
    used = scanned.filter(F.col("amount") > lost - lost_before)
    used = used.withColumn("repaid_before", F.col("paid") - F.col("amount") - lost_before)
    return used.select("account_id", "seq", "op_date", (F.col("paid") - lost).alias("repaid"), *keep)


def invoice_topup_coverage(rows: DataFrame, used: DataFrame, shift: int = SCAN_SHIFT) -> DataFrame:
    """One row per invoice: what is still open, and the top-up that completed its repayment.

    An invoice is repaid by the first top-up whose total repaid reaches the
    invoices up to it. Read from the highest total down, that is the lowest
    ``seq`` so far, which the blocked scan finds however large an account is.
    From an account's first unknown amount on, repayment is unknown (NULL).
    """
    ends = rows.groupBy("account_id").agg((~F.min("known")).alias("_ends_unknown"))
    repaid = used.groupBy("account_id").agg(F.max("repaid").alias("_repaid"))
    invoices = rows.filter("invoice")
    known = invoices.filter("known").select("account_id", "seq", "op_date", "amount", "due", F.lit(True).alias("invoice"))
    topups = used.select("account_id", "seq", "op_date", F.lit(None).cast(MONEY), "repaid", F.lit(False))
    # totals in cents, doubled so that a top-up which reaches an invoice exactly comes before it
    place = -2 * (F.col("due") * 100).cast("bigint") + F.col("invoice").cast("int")
    topup = F.when(~F.col("invoice"), F.struct((-F.col("seq")).alias("seq"), "op_date"))
    met = prefix_scan(
        known.union(topups).withColumn("_place", place), "account_id", "_place", [("_by", topup, "max")],
        carry=ends.join(repaid, "account_id", "left"), shift=shift,
    ).filter("invoice")
    left = F.greatest(F.lit(0), F.least(-F.col("amount"), F.col("due") - F.coalesce("_repaid", F.lit(0))))
    covered_on = F.col("_by.op_date")
    done = met.select(
        "account_id", "seq", "op_date", "amount",
        F.when((left == 0) | ~F.col("_ends_unknown"), left).cast(MONEY).alias("open_amount"),
        (-F.col("_by.seq")).alias("covered_seq"), covered_on.alias("covered_on"),
        F.datediff(covered_on, "op_date").alias("days_to_cover"),
    )
    return done.unionByName(
        invoices.filter("not known").select("account_id", "seq", "op_date", "amount"), allowMissingColumns=True
    )
