"""Invoices and top-ups that reconciliations overlook because their type is written differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revline.config import INVOICES, TRANSFER
from revline.functions.dates import month_start
from revline.operators.reconcile import reconciled_columns, side_aggregates

COMPARED = ["invoices_paid", "transfer_total", "is_correct"]


def meant_type(description: Column) -> Column:
    """The type that a text means, or the text itself.

    A text means invoices or top-ups if it begins with their name and no letter or
    digit follows. Case and leading white space do not matter, and any run of white
    space, no-break spaces included, equals one space.
    """
    meant = description
    for name in (INVOICES, TRANSFER):
        pattern = r"(?iuU)^\s*" + r"\s+".join(name.split()) + r"(?![\p{L}\p{N}])"
        meant = F.when(description.rlike(pattern), F.lit(name)).otherwise(meant)
    return meant


def meant_movements(movements: DataFrame) -> DataFrame:
    """Movements whose text means invoices or top-ups, with what both analyses below read of them."""
    meant = meant_type(F.col("description")).isin(INVOICES, TRANSFER)
    return movements.filter(meant).select("account_id", "value_date", "description", "amount")


def misspelt_types(movements: DataFrame) -> DataFrame:
    """``description, counts_as, movements``: every text that means a type without being its exact name."""
    meant = movements.withColumn("counts_as", meant_type(F.col("description"))).filter("description <> counts_as")
    return meant.groupBy("description", "counts_as").agg(F.count(F.lit(1)).alias("movements"))


def misspelt_type_impact(movements: DataFrame) -> DataFrame:
    """Monthly reconciliations whose totals change once differently written types are counted.

    One row per account and month of value dates. Columns with the prefix ``exact_`` hold
    what exact texts alone give, NULL if they give no reconciliation; ``verdict_changed`` tells
    whether the judgement differs. Both sides come from one aggregate.
    """
    amount, written = F.col("amount"), F.col("description")
    rows = movements.filter("value_date is not null").withColumn("meant", meant_type(written)).filter(F.col("meant").isin(INVOICES, TRANSFER))
    grouped = rows.groupBy("account_id", month_start(F.col("value_date")).alias("month")).agg(
        *side_aggregates(amount, F.col("meant"), "meant_"), *side_aggregates(amount, written, "exact_")
    )
    found = F.col("exact_inv_n") + F.col("exact_trf_n") > 0
    exact, meant = reconciled_columns("exact_"), reconciled_columns("meant_")
    both = grouped.select(
        "account_id", "month", *[F.when(found, exact[c]).alias(f"exact_{c}") for c in COMPARED], *[meant[c].alias(c) for c in COMPARED]
    )
    same = {c: F.col(c).eqNullSafe(F.col(f"exact_{c}")) for c in COMPARED}
    return both.filter(~(same["invoices_paid"] & same["transfer_total"])).withColumn("verdict_changed", ~same["is_correct"])
