"""Statements that can be shared: keyed references instead of account numbers, no names, no free text."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revline.config import KNOWN_TYPES, SCAN_SHIFT
from revline.operators.scan import prefix_scan

NAMES_AND_TEXTS = ["dealer_code", "dealer_name", "analyst", "note"]


def keyed_reference(number: Column, key: str) -> Column:
    """Lower-case hexadecimal HMAC-SHA-256 of ``number``, written in decimal, under ``key``.

    Without the key, nobody can find a number by hashing all of them. The padded key is
    part of the query plan, so keep event logs and ``explain`` output of such jobs to yourself.
    """
    secret = key.encode()
    secret = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in secret)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, number.cast("string").cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def anonymized_movements(movements: DataFrame, key: str, shift: int = SCAN_SHIFT) -> DataFrame:
    """Movements numbered 1, 2, ... in the bank's order; type texts other than the known types become NULL."""
    numbered = prefix_scan(movements, "account_id", "seq", [("before", F.lit(1), "sum")], shift=shift)
    return numbered.select(
        keyed_reference(F.col("account_id"), key).alias("account_ref"),
        (F.col("before") + 1).cast("bigint").alias("movement_no"),
        "op_date",
        "value_date",
        F.when(F.col("description").isin(*KNOWN_TYPES), F.col("description")).alias("description"),
        "amount",
    )


def anonymized_register(table: DataFrame, key: str) -> DataFrame:
    """Credit lines or review requests with ``account_ref`` for ``account_id`` and without names and notes."""
    kept = [c for c in table.columns if c != "account_id" and c not in NAMES_AND_TEXTS]
    return table.select(keyed_reference(F.col("account_id"), key).alias("account_ref"), *kept)
