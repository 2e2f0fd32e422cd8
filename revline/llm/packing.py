"""Best-fit packing of documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revline.session import stored

LENGTHS = (512, 1024, 2048, 4096)
#: Pieces packed together. Groups this large waste next to nothing at their edges.
GROUP_PIECES = 20_000
PACKED = "bin bigint, bin_length bigint, bin_start bigint"


def sequence_cost(length: int) -> float:
    """Relative cost of training on a sequence: linear layers plus attention, which grows with the square."""
    return length + length * length / 32_768


def pack(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS, cost: Callable[[int], float] = sequence_cost) -> list[tuple[int, int, int]]:
    """``(bin, length, start)`` of each piece; no piece may exceed the largest permitted length.

    Pieces go, largest first, into the open bin that they fill best. If none has
    room, a bin of the length with the least cost a token is opened, taking it
    to hold as many pieces of this size as it has room for and as are left. At
    the end each bin shrinks to the smallest permitted length that holds its
    contents.
    """
    lengths = sorted(lengths)
    left = sum(sizes)
    bins: list[int] = []  # tokens in each bin
    room: list[tuple[int, int]] = []  # (free tokens, bin), sorted
    placed: list = [None] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[i]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            fitting = [n for n in lengths if n >= size]
            free = min(fitting, key=lambda n: (cost(n) / min(n // size * size, left), n))
            b = len(bins)
            bins.append(0)
        placed[i] = (b, bins[b])
        bins[b] += size
        left -= size
        if free > size:
            insort(room, (free - size, b))
    return [(b, lengths[bisect_left(lengths, bins[b])], start) for b, start in placed]


def pack_documents(docs: DataFrame, length: Column, key: str = "doc_id", lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Place every document into a sequence: one row per piece with

    ``key, piece, doc_start, n_tokens`` (which part of the document it is) and
    ``bin, bin_length, bin_start`` (which sequence holds it, and where).

    Documents longer than the largest permitted length are cut into pieces of
    that length and a rest. ``length`` is the number of tokens; documents where
    it is NULL or 0 need no room and have no row. Only lengths are shuffled, and
    pieces are packed in random groups of bounded size, so neither a large table
    nor many equal lengths gather in one task.
    """
    most = max(lengths)
    # stored before the filter, which would otherwise compute the length a second time
    sized = stored(docs.select(F.col(key), length.cast("bigint").alias("_length")), "lengths").filter("_length > 0")
    pieces = sized.select(
        key, "_length", F.posexplode(F.sequence(F.lit(0), ((F.col("_length") - 1) / most).cast("bigint"))).alias("piece", "_at")
    ).select(
        key, F.col("piece").cast("bigint").alias("piece"), (F.col("_at") * most).alias("doc_start"),
        F.least(F.lit(most), F.col("_length") - F.col("_at") * most).cast("bigint").alias("n_tokens"),
    )
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    spread = F.pmod(F.xxhash64(key, "piece"), F.lit(groups))

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([key, "piece"], kind="stable", ignore_index=True)
        done = pd.DataFrame(pack(rows["n_tokens"].tolist(), lengths), columns=["bin", "bin_length", "bin_start"])
        done["bin"] = done["bin"] * groups + rows["_group"]
        return pd.concat([rows.drop(columns="_group"), done], axis=1)

    kind = docs.schema[key].dataType.simpleString()
    columns = f"`{key}` {kind}, piece bigint, doc_start bigint, n_tokens bigint, {PACKED}"
    return pieces.withColumn("_group", spread).groupBy("_group").applyInPandas(pack_group, columns)
