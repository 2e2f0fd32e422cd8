"""Dealers that hold credit lines under several dealer codes."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from revline.operators.components import connected_components
from revline.operators.movements import normalize_movements
from revline.session import stored

TOTAL = "decimal(28,2)"


@F.pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    """The letters and digits of each name, decomposed (NFKD) and in lower case; NULL if it has none.

    Python, because Spark has no function for Unicode decomposition; it sees one row per credit line.
    """

    def key(name: str | None) -> str | None:
        kept = (c for c in unicodedata.normalize("NFKD", name or "") if c.isalnum())
        return "".join(kept).lower() or None

    return names.map(key)


def linked_lines(accounts: DataFrame) -> DataFrame:
    """``accounts`` with ``group_id``: the lowest account linked to it by equal dealer codes or names, over any number of links.

    Lines that nothing links to another are left out. Each line is linked to the first
    one of its code and of its name only, so a code with many lines gives no more links than lines.
    """
    keyed = stored(accounts.withColumn("name_key", name_key("dealer_name")), "dealer_names")
    links = None
    for key in ("dealer_code", "name_key"):
        first = keyed.groupBy(key).agg(F.min("account_id").alias("b"))
        found = keyed.join(first, key).select(F.col("account_id").alias("a"), "b")
        links = found if links is None else links.unionByName(found)
    groups = connected_components(links).select(F.col("node").alias("account_id"), F.col("root").alias("group_id"))
    return keyed.drop("name_key").join(groups, "account_id")


def last_balances(accounts: DataFrame, lines: DataFrame) -> DataFrame:
    """``account_id, balance`` after the last movement of each of ``accounts``; NULL if any part of it is unknown.

    The last balance needs no running one: it is the opening balance plus all amounts.
    Lines of other accounts are dropped before copies are compared.
    """
    moves = normalize_movements(lines.join(accounts.select("account_id"), "account_id", "left_semi"))
    unknown = F.count(F.lit(1)) > F.count("amount")
    moved = moves.groupBy("account_id").agg(F.sum("amount").alias("moved"), unknown.alias("unknown"))
    balance = F.when(F.col("unknown"), None).otherwise(F.col("opening_balance") + F.coalesce("moved", F.lit(0)))
    return accounts.join(moved, "account_id", "left").select("account_id", balance.alias("balance"))


def dealer_name_groups(accounts: DataFrame, lines: DataFrame) -> DataFrame:
    """Every credit line of a dealer known under two or more codes, with the joint limit and drawn amount of the group.

    Lines belong together if they share the dealer code or the name; case, accents,
    punctuation and white space of names do not matter. ``group_drawn`` counts only
    negative balances and is NULL if any balance of the group is unknown.
    """
    linked = linked_lines(accounts)
    sizes = linked.groupBy("group_id").agg(
        F.count_distinct("dealer_code").alias("group_codes"),
        F.count(F.lit(1)).alias("group_lines"),
        F.sum("credit_limit").cast(TOTAL).alias("group_limit"),
    )
    members = stored(linked.join(sizes.filter("group_codes > 1"), "group_id"), "dealer_groups")
    drawn = F.when(F.col("balance") < 0, -F.col("balance")).when(F.col("balance") >= 0, 0)
    balances = last_balances(members, lines).withColumn("drawn", drawn)
    total = F.when(F.count(F.lit(1)) == F.count("drawn"), F.sum("drawn")).cast(TOTAL)
    totals = members.select("account_id", "group_id").join(balances, "account_id").groupBy("group_id").agg(total.alias("group_drawn"))
    return members.join(totals, "group_id").select(
        "account_id", "dealer_code", "dealer_name", "group_id", "group_codes", "group_lines", "group_limit", "group_drawn"
    )
