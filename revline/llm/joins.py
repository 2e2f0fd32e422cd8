"""Joins that move few rows: for keys that hold a large share of all rows, and for keys that few rows have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys with at least one row in so many are joined without a shuffle; there cannot be more such keys than this.
SHARE = 1000
#: Keys are told apart roughly by 64 slots a word; the words in use are broadcast, so there cannot be more rows than this.
WORDS = 2**21


def join_figures(rows: DataFrame, figures: DataFrame, key: str, count: str) -> DataFrame:
    """``rows`` with the columns of ``figures``, which has one row for each ``key`` of ``rows``; NULL is a key too.

    ``count`` names the column with the key's number of rows; it is left out. Rows of
    frequent keys stay where they are and meet a broadcast of at most ``SHARE``
    figures; only the others, of which no key has many, are shuffled. ``rows``
    is read twice and should be a stored table.
    """
    total = figures.agg(F.sum(count)).first()[0] or 0
    renamed = figures.withColumnRenamed(key, "_key")
    frequent = F.broadcast(renamed.filter(F.col(count) * SHARE >= total).drop(count))
    others = renamed.filter(F.col(count) * SHARE < total).drop(count)
    same = rows[key].eqNullSafe(F.col("_key"))
    return (
        rows.join(frequent, same).drop("_key")
        .unionByName(rows.join(frequent.select("_key"), same, "left_anti").join(others, same).drop("_key"))
    )


def split_by_match(rows: DataFrame, key: Column, keys: Column, of: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may be among the ``keys`` of another table, and those whose key is not.

    A first sieve before a join: wide rows without a partner need not be shuffled. It
    compares slots of hashes, so some rows without a partner pass: one in 14 with ten million keys.
    """
    slot, given = (F.pmod(F.xxhash64(c), F.lit(64 * WORDS)) for c in (keys, key))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(slot, F.lit(64)).cast("int"))
    used = F.broadcast(of.groupBy(F.shiftright(slot, 6).alias("_word")).agg(F.bit_or(bit).alias("_bits")))
    same = (F.shiftright(given, 6) == F.col("_word")) & (F.getbit("_bits", F.pmod(given, F.lit(64)).cast("int")) == 1)
    return rows.join(used, same, "left_semi"), rows.join(used, same, "left_anti")
