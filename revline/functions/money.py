"""Money expressions: cents rounding, NULL-strict sums and text formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revline.config import MONEY


def cents(amount: Column) -> Column:
    """Round a double amount half away from zero to cents, as decimal(18,2)."""
    return F.round(amount, 2).cast(MONEY)


def strict_sum(amount: Column, where: Column | None = None) -> Column:
    """Sum that is NULL as soon as one summed amount is NULL.

    Spark's ``sum`` skips NULLs; a statement with a missing amount must not
    produce a total that looks complete. Over no rows the result is NULL.
    ``where`` restricts the rows (conditional aggregate in one pass).
    """
    if where is None:
        total = F.sum(amount)
        complete = F.count(F.lit(1)) == F.count(amount)
    else:
        total = F.sum(F.when(where, amount))
        complete = F.count(F.when(where, F.lit(1))) == F.count(F.when(where, amount))
    return F.when(complete, total).cast(MONEY)


def plain_amount(amount: Column) -> Column:
    """Two decimals, '.' as decimal point, no grouping, '-' only when negative."""
    return amount.cast(MONEY).cast("string")


def euro_label(balance: Column) -> Column:
    """Whole-euro axis label: ``€-1.100``, ``€200``, ``€0``.

    Rounds half to even, groups thousands with '.', prints no decimals.
    """
    whole = F.format_number(F.bround(balance, 0), 0)
    return F.when(balance.isNotNull(), F.concat(F.lit("€"), F.translate(whole, ",", ".")))
