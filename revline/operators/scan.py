"""Blocked prefix scan: running aggregates in seq order that survive skewed accounts.

A plain ``Window.partitionBy('account_id').orderBy('seq')`` sorts each account
in a single task; an account holding a large share of all statement lines
would then be one task over a large share of the data. Here the running
aggregate is split into three levels:

* rows are grouped into blocks of ``2**shift`` consecutive seq values
  (``seq >> shift``); since seq is unique within an account, a block holds at
  most ``2**shift`` rows;
* block totals are grouped again into super blocks (``seq >> 2*shift``);
* the exclusive prefix over super blocks is a window per account over at most
  ``2**(64 - 2*shift)`` tiny rows, pushed down to blocks by a window per
  super block, and finally to rows by a window per block.

Every window partition is bounded whatever the skew, the aggregates are
partial (map-side) and the large table is joined once, on
``(key, block)``, a well spread key whose partitioning the last window reuses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revline.config import SCAN_SHIFT

_AGG = {"sum": F.sum, "max": F.max}


def _combine(op: str, a: Column, b: Column) -> Column:
    if op == "sum":
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    return F.greatest(a, b)  # greatest skips NULLs


def prefix_scan(
    df: DataFrame,
    key: str,
    order: str,
    measures: Sequence[tuple[str, Column, str]],
    carry: DataFrame | None = None,
    shift: int = SCAN_SHIFT,
) -> DataFrame:
    """Add, per measure ``(name, value, op)``, ``name``: the ``op`` of ``value`` over
    the rows of the same ``key`` with a smaller ``order`` (exclusive prefix).

    ``op`` is ``"sum"`` (0 over no rows) or ``"max"`` (NULL over no rows).
    ``order`` must be non-NULL and unique within ``key``. ``carry`` is an
    optional table keyed by ``key`` whose other columns are attached to every
    row; it is joined to the small super-block table, never to ``df`` on
    ``key`` alone. Rows of ``df`` keep all their columns.
    """
    names = [n for n, _, _ in measures]
    ops = {n: op for n, _, op in measures}
    # Block ids are declared non-NULL (order is non-NULL) so that the optimizer
    # infers no extra filter per branch and the shuffle of ``df`` is reused.
    rows = df.withColumns({f"_v_{n}": v for n, v, _ in measures}).withColumn(
        "_b1", F.coalesce(F.shiftright(F.col(order), shift), F.lit(0).cast("bigint"))
    )

    blocks = (
        rows.groupBy(key, "_b1")
        .agg(*[_AGG[ops[n]](f"_v_{n}").alias(f"_t_{n}") for n in names])
        .withColumn("_b2", F.coalesce(F.shiftright(F.col("_b1"), shift), F.lit(0).cast("bigint")))
    )
    supers = blocks.groupBy(key, "_b2").agg(
        *[_AGG[ops[n]](f"_t_{n}").alias(f"_t_{n}") for n in names]
    )
    before = Window.unboundedPreceding
    w_super = Window.partitionBy(key).orderBy("_b2").rowsBetween(before, -1)
    supers = supers.select(
        key, "_b2", *[_AGG[ops[n]](f"_t_{n}").over(w_super).alias(f"_p2_{n}") for n in names]
    )
    carried: list[str] = []
    if carry is not None:
        carried = [c for c in carry.columns if c != key]
        supers = supers.join(carry, key, "left")

    w_block = Window.partitionBy(key, "_b2").orderBy("_b1").rowsBetween(before, -1)
    blocks = blocks.select(
        key,
        "_b1",
        "_b2",
        *[_AGG[ops[n]](f"_t_{n}").over(w_block).alias(f"_p1_{n}") for n in names],
    ).join(supers, [key, "_b2"])
    blocks = blocks.select(
        key,
        "_b1",
        *[_combine(ops[n], F.col(f"_p2_{n}"), F.col(f"_p1_{n}")).alias(f"_p_{n}") for n in names],
        *carried,
    )

    w_row = Window.partitionBy(key, "_b1").orderBy(order).rowsBetween(before, -1)
    # Rows must be clustered by (key, block) for the last window anyway: a
    # shuffled hash join on those keys provides it, where broadcasting the
    # (underestimated) row side would not.
    out = rows.join(blocks.hint("shuffle_hash"), [key, "_b1"])
    out = out.withColumns(
        {
            n: _combine(ops[n], F.col(f"_p_{n}"), _AGG[ops[n]](f"_v_{n}").over(w_row))
            for n in names
        }
    )
    return out.drop("_b1", *[f"_v_{n}" for n in names], *[f"_p_{n}" for n in names])
