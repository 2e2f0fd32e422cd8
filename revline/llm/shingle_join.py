"""Documents with nearly the same word shingles, found by a similarity join."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.llm.joins import join_figures
from revline.llm.similar_sets import PACKED, bucket_bits, link_texts, min_hash_bands, pack_keys, similar_links
from revline.operators.components import connected_components
from revline.session import stored

BANDS, ROWS = 32, 5
TO_SMALL = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
MIX = np.uint64(0xBF58476D1CE4E5B9)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of ``words`` words.

    Words are runs of characters other than ASCII white space, with A-Z in small
    letters. A text with fewer words has one shingle, all of it; one without
    words has none.
    """
    found = (text or "").encode().translate(TO_SMALL).split()
    if not found:
        return np.empty(0, np.uint64)
    known: dict[bytes, int] = {w: xxhash.xxh3_64_intdigest(w) for w in set(found)}
    hashes = np.fromiter(map(known.__getitem__, found), np.uint64, len(found))
    run = min(words, len(found))
    mixed = np.full(len(found) - run + 1, run, np.uint64)
    for i in range(run):
        mixed = (mixed ^ hashes[i : len(hashes) - run + 1 + i]) * MIX
        mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed)


def _sketch(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch = whole.slice(at, 500)
            sets = [shingles(t, words) for t in batch.column(1).to_pylist()]
            sizes = np.array([len(s) for s in sets], np.int64)
            keys = [None] * len(sets)
            if full := np.flatnonzero(sizes).tolist():
                hashes = (np.concatenate([sets[i] for i in full]) >> np.uint64(20)).astype(np.uint32)
                starts = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
                for i, row in zip(full, min_hash_bands(hashes, starts, BANDS, ROWS).view(np.int64)):
                    keys[i] = row
            same = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            columns = [batch.column(0), pa.array(sizes), pa.array(same, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "same", "keys"])


def _stored_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        yield batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy().view(np.uint64).reshape(-1, BANDS)


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id``.

    Documents link when ``100 * intersection >= percent * union`` of their
    distinct shingles; ``component_id`` is the smallest ``doc_id`` that links
    reach. Documents with equal sets are joined first and compared once. 32
    bands of 5 MinHash values bring together all but one in 10^12 pairs at 90
    percent, and all but three in 10^6 at 80.

    A document without words is linked with nothing. Rows with the same
    ``doc_id`` count as one document. A NULL ``doc_id`` stays on its own and has a
    NULL component. Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = stored(
        docs.mapInArrow(partial(_sketch, words=words), "doc_id bigint, n_shingles bigint, same binary, keys array<bigint>"), "sketches"
    )
    figures = sketches.groupBy("same").agg(F.min("doc_id").alias("node"), F.count("*").alias("n"))
    of_class = join_figures(sketches.select("doc_id", "n_shingles", "same"), figures, "same", "n")
    # documents without words are no copies of one another
    of_class = stored(of_class.select("doc_id", "n_shingles", F.expr("if(n_shingles > 0, node, null)").alias("node")), "classes")
    first = of_class.filter("doc_id = node").select("node").distinct()
    bits = bucket_bits(first.count() * BANDS)
    packed = sketches.join(first, sketches.doc_id == first.node, "left_semi").filter("n_shingles > 0").select("doc_id", "keys")
    packed = packed.mapInArrow(lambda batches: pack_keys(_stored_keys(batches), bits), PACKED)
    texts = docs.filter("doc_id is not null").select(F.col("doc_id").alias("node"), "text")
    links = similar_links(texts, packed, bits, partial(link_texts, as_set=partial(shingles, words=words), percent=percent))
    same = of_class.filter("doc_id <> node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    found = connected_components(links.unionByName(same))
    return of_class.join(found, of_class.doc_id == found.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those that nearly repeat a document with a smaller ``doc_id``."""
    repeats = similar_documents(docs, words, percent).filter("component_id < doc_id").select("doc_id").distinct()
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)
