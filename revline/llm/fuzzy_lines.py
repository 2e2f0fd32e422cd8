"""Removing lines that nearly repeat a line elsewhere in the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revline.llm.joins import join_figures, split_by_match
from revline.llm.similar_sets import PACKED, bucket_bits, min_hash_bands, pack_keys, root_of, similar_links
from revline.operators.components import connected_components
from revline.session import stored

RUN = 7  #: characters of a shingle
BANDS, ROWS = 25, 4
#: Bands and rows for corpora of up to so many lines, and for any larger one; all miss one pair in 500,000 at 0.8.
#: Unrelated lines share a key by chance: the more lines, the longer the keys must be, or chance chains most lines together.
WIDER = [(4_000_000, 25, 4), (None, 43, 6)]
PERCENT = 80
#: Characters whose hashes are held at once; few enough for a processor's cache.
PART_CHARS = 100_000
SPREAD, HALF = np.uint64(0xBF58476D1CE4E5B9), np.uint64(31)  #: how shingles are hashed
FEW = 12  #: lines of a cluster that are all compared
NO_SHINGLE = np.uint32(2**32 - 1)


def character_hashes(text: str, runs: int = RUN) -> np.ndarray:
    """A 32-bit hash of the ``runs`` characters from each position on; those past the end count as zeros."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass") + bytes(4 * runs), np.uint32)
    n = len(points) - runs
    mixed = np.zeros(n, np.uint32)
    for i in range(runs):
        mixed = (mixed ^ points[i : n + i]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
    return mixed


def line_set(line: str) -> np.ndarray:
    """Sorted distinct hashes of the line's character shingles; a shorter line is its own shingle."""
    points = np.frombuffer(line.encode("utf-32-le", "surrogatepass") + bytes(4 * RUN), np.uint32).astype(np.uint64)
    n = max(1, len(points) - 2 * RUN + 1)
    mixed = np.zeros(n, np.uint64)
    for i in range(RUN):
        mixed ^= points[i : n + i]
        mixed *= SPREAD
        mixed ^= mixed >> HALF
    mixed.sort()
    first = np.empty(n, bool)
    first[0] = True
    np.not_equal(mixed[1:], mixed[:-1], out=first[1:])
    return mixed[first]


def bands_for(n_lines: int) -> tuple[int, int]:
    """Number of bands and rows of each for a corpus of ``n_lines`` lines."""
    return next((bands, rows) for most, bands, rows in WIDER if most is None or n_lines <= most)


def line_keys(lines: list[str], bands: int = BANDS, rows: int = ROWS) -> Iterator[np.ndarray]:
    """Band keys (lines x bands) of consecutive lines, a part at a time."""
    at = 0
    while at < len(lines):
        end, size = at, 0
        while end < len(lines) and (end == at or size + len(lines[end]) < PART_CHARS):
            size += len(lines[end])
            end += 1
        part, at = lines[at:end], end
        sizes = np.fromiter(map(len, part), np.int64, len(part))
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        hashes = character_hashes("".join(part))
        # windows that run into the next line are none of this line's, but for the one of a short line
        for back in range(1, RUN):
            hashes[(starts + sizes - back)[sizes > back]] = NO_SHINGLE
        short = np.flatnonzero(sizes < RUN)
        hashes[starts[short]] = [character_hashes(part[i])[0] for i in short]
        yield min_hash_bands(hashes, starts, bands, rows)


def _band_keys(batches: Iterator[pa.RecordBatch], bands: int = BANDS, rows: int = ROWS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Nodes and band keys of the distinct lines of each batch of ``node, text``."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        first = np.sort(np.unique(ids, return_index=True)[1])
        ids, at = ids[first], 0
        for keys in line_keys(batch.column(1).take(pa.array(first)).to_pylist(), bands, rows):
            yield ids[at : at + len(keys)], keys
            at += len(keys)


def link_lines(lines: list[str], side: np.ndarray | None = None, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect all lines joined by chains of similar pairs; with ``side``, of pairs across the two sides.

    Only lines that share a band key are compared, and only while nothing connects them yet. Lines of
    a large cluster are mostly joined by chance, and so few of their pairs share a key. For ``FEW`` lines,
    comparing them all takes less than finding their keys.
    """
    if len(lines) <= FEW:
        groups = [range(len(lines))]
    else:
        keys = np.concatenate(list(line_keys(lines))).ravel()
        order = np.argsort(keys, kind="stable")
        keys, owners = keys[order], order // BANDS
        edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
        groups = (owners[edges[k] : edges[k + 1]].tolist() for k in np.flatnonzero(np.diff(edges) > 1).tolist())
    parent, links, tried = list(range(len(lines))), [], set()
    set_of = lru_cache(maxsize=None)(lambda i: line_set(lines[i]))

    def similar(i: int, j: int) -> bool:
        if (i, j) in tried or (side is not None and side[i] == side[j]):
            return False
        tried.add((i, j))
        a, b = set_of(i), set_of(j)
        if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
            return False
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * shared >= percent * (len(a) + len(b) - shared)

    for group in groups:
        joined: dict[int, list[int]] = {}  # earlier lines of the group, by what connects them
        for i in group:
            own = joined.pop(root_of(parent, i), [])
            for root in list(joined):
                j = next((j for j in joined[root] if similar(j, i)), None)
                if j is not None:
                    links.append((j, i))
                    parent[root] = root_of(parent, i)
                    own += joined.pop(root)
            joined[root_of(parent, i)] = [*own, i]
    return links


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_components(lines: DataFrame, n_lines: int) -> DataFrame:
    """``node, root`` of lines that are similar to another one; ``lines`` has ``node`` and ``text`` and about ``n_lines`` rows.

    Lines link when their character shingles have a Jaccard similarity of 0.8 or
    more. 25 bands of 4 MinHash values miss one pair in 500,000 at 0.8 and fewer than one in
    10^11 at 0.9; so do the 43 bands of 6 that larger corpora get.
    """
    bands, rows = bands_for(n_lines)
    bits = bucket_bits(n_lines * bands)
    packed = lines.mapInArrow(lambda batches: pack_keys(_band_keys(batches, bands, rows), bits), PACKED)
    return connected_components(similar_links(lines, packed, bits, link_lines))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with one line kept of each group of equal or similar lines.

    The kept line is the one of the smallest ``doc_id``, and the first there.
    Lines of white space stay, as do all lines of rows without a ``doc_id``.
    Documents that lose every line with a word are left out, as they repeat
    others; texts that were NULL or blank before stay as they are. Rows that
    agree in ``doc_id`` and text are treated alike. ``n_chars``, if there is such a
    column, follows the new text; other columns keep their values.
    """
    document = F.struct(F.col("doc_id"), F.xxhash64("text").alias("hash"))
    lines = docs.filter("doc_id is not null").select(document.alias("doc"), F.posexplode(_lines(F.col("text"))).alias("at", "text"))
    lines = lines.filter(F.col("text").rlike(r"[^\s]")).withColumn("node", F.xxhash64("text"))
    places = stored(lines.select("node", "doc", "at"), "line_places")
    similar = line_components(lines.select("node", "text"), places.count())
    # figures of equal lines first: they are few, and a line that many documents share is counted where it is
    equal = places.groupBy("node").agg(F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("n"))
    equal = stored(equal.join(similar, "node", "left").withColumn("root", F.coalesce("root", "node")), "equal_lines")
    groups = equal.groupBy("root").agg(F.min("first").alias("kept"), F.sum("n").alias("total")).filter("total > 1")
    repeated = join_figures(places, equal.join(groups, "root").select("node", "kept", "n"), "node", "n")
    dropped = repeated.filter(F.struct("doc", "at") != F.col("kept")).groupBy("doc").agg(F.collect_list("at").alias("dropped"))
    dropped = stored(dropped.select(F.col("doc.doc_id").alias("_doc_id"), F.col("doc.hash").alias("_hash"), "dropped"), "dropped_lines")
    own = docs.select(F.struct(*docs.columns).alias("row"))
    touched, whole = split_by_match(own, F.col("row.doc_id").cast("bigint"), F.col("_doc_id").cast("bigint"), dropped)
    joined = touched.join(dropped, (F.col("row.doc_id") == F.col("_doc_id")) & (F.xxhash64("row.text") == F.col("_hash")), "left")

    # each array of one element is a name for its value: without it, Spark splits the text again for every line
    def without(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    text = F.when(F.col("dropped").isNull(), F.array("row.text")).otherwise(
        F.transform(F.array(_lines(F.col("row.text"))), without)
    )
    out = joined.select("row", "dropped", F.explode(text).alias("_text"))
    out = out.filter(F.col("dropped").isNull() | F.col("_text").rlike(r"[^\s]"))
    out = whole.select("row", F.col("row.text").alias("_text")).unionByName(out.select("row", "_text"))
    new = {"text": F.col("_text"), "n_chars": F.length("_text").cast("bigint")}
    return out.select(*[new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns])
