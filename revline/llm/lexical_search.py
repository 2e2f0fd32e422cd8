"""Ranked search of a corpus for the words of many texts at once.

Only words of the searched items matter for a document's score, and its length
only through one small number. Documents are therefore reduced to the counts of
those words (their bag), equal bags of equal length class are scored once, and
the best classes are expanded to their documents at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revline.session import stored

#: Bytes of item text whose words are broadcast and searched together; more items are searched block by block.
BLOCK_BYTES = 8_000_000
#: Documents or classes held at once.
STEP = 500
#: Scores added up at once.
SCORES = 2_000_000

#: Bytes of terms stay, with A-Z in small letters; all others become spaces. Characters beyond ASCII are parts of terms.
TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII in UTF-8, with A-Z in small letters."""
    return text.translate(TERM_BYTES).split()


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Steps of batches whose column ``text`` is binary; NULL is empty."""
    for whole in batches:
        for at in range(0, whole.num_rows, STEP):
            batch = whole.slice(at, STEP)
            yield batch, pc.fill_null(batch.column("text"), b"").to_pylist()


def _bags(docs: DataFrame, id_of: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, bag``: number of terms, and ids and counts of those in ``id_of`` as pairs of 32-bit integers."""
    known = docs.sparkSession.sparkContext.broadcast(id_of)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = known.value.get
        for batch, texts in _texts(batches):
            sizes, bags = [], []
            for text in texts:
                found = terms(text)
                ids = np.fromiter(map(get, found, repeat(-1)), np.int32, len(found))
                bag = np.stack(np.unique(ids[ids >= 0], return_counts=True), axis=1).astype(np.int32)
                sizes.append(len(found))
                bags.append(bag.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())], ["doc_id", "n", "bag"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(reduce, "doc_id bigint, n bigint, bag binary")


def _unpack(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term id and count of all pairs in ``bags``."""
    raw = bags.to_pylist()
    pairs = np.frombuffer(b"".join(raw), np.int32).reshape(-1, 2)
    return np.repeat(np.arange(len(raw)), [len(b) // 8 for b in raw]), pairs[:, 0], pairs[:, 1].astype(np.int64)


def _document_counts(bags: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term; tasks count for themselves first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(_unpack(batch.column("bag"))[1], minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "df"])

    counts = np.zeros(n_terms, np.int64)
    for term, df in bags.select("bag").mapInArrow(count, "term bigint, df bigint").groupBy("term").agg(F.sum("df")).collect():
        counts[term] = df
    return counts


def _classes(bags: DataFrame, length_class: Column, top: int) -> DataFrame:
    """``m, bag, members``: each class of documents that score alike, with its ``top`` smallest ids in ascending order.

    Classes are told apart by the hash of their bag and length class first, then by both in full. A class
    is cut to its smallest ids before the shuffle, so a bag that many documents share gathers nowhere.
    """
    of = ["hash", "m", "bag"]
    alike = bags.select("doc_id", length_class.alias("m"), "bag").withColumn("hash", F.xxhash64("m", "bag"))
    place = F.row_number().over(Window.partitionBy(*of).orderBy("doc_id"))
    smallest = alike.withColumn("place", place).filter(F.col("place") <= top)
    return smallest.groupBy(*of).agg(F.sort_array(F.collect_list("doc_id")).alias("members")).drop("hash")


def _best(classes: DataFrame, weights: np.ndarray, items_of: list[np.ndarray], n_items: int, top: int) -> DataFrame:
    """``item, doc_id, score`` of the ``top`` documents for each item within every task."""
    starts = np.cumsum([0, *map(len, items_of)])
    shared = classes.sparkSession.sparkContext.broadcast((weights, np.concatenate(items_of), starts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, holders, starts = shared.value
        best: np.ndarray = np.empty((0, 3), np.int64)  # item, -score, doc_id
        for whole in batches:
            for batch in _steps(whole, starts):
                row, term, tf = _unpack(batch.column("bag"))
                m = batch.column("m").to_numpy()[row]
                part = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 20 * m))
                # each term of a class counts for every item that holds it
                spread = starts[term + 1] - starts[term]
                first = np.repeat(starts[term] - np.cumsum(spread) + spread, spread)
                item = holders[first + np.arange(len(first))]
                pairs, pair_of = np.unique(item * batch.num_rows + np.repeat(row, spread), return_inverse=True)
                total = np.zeros(len(pairs), np.int64)
                np.add.at(total, pair_of, np.repeat(part, spread))
                item, row = np.divmod(pairs[total > 0], batch.num_rows)
                best = _keep(best, item, total[total > 0], row, batch.column("members"), top)
        yield pa.RecordBatch.from_arrays([pa.array(best[:, 0]), pa.array(best[:, 2]), pa.array(-best[:, 1])], ["item", "doc_id", "score"])

    return classes.mapInArrow(score, "item bigint, doc_id bigint, score bigint")


def _steps(batch: pa.RecordBatch, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that need about ``SCORES`` additions each."""
    row, term, _ = _unpack(batch.column("bag"))
    cost = np.cumsum(np.bincount(row, starts[term + 1] - starts[term], batch.num_rows)) // SCORES
    for group in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(cost)) + 1):
        yield batch.slice(group[0], len(group))


def _keep(best: np.ndarray, item: np.ndarray, score: np.ndarray, row: np.ndarray, members: pa.ListArray, top: int) -> np.ndarray:
    """The ``top`` documents of each item among ``best`` and the members of newly scored classes."""
    # a class needs a look only if it can beat the last place of its item
    places = np.bincount(best[:, 0], minlength=item.max(initial=-1) + 1)
    last = np.zeros(len(places), np.int64)
    last[best[:, 0]] = -best[:, 1]  # rows are sorted, so the last one of each item stays
    open_ = (places[item] < top) | (score >= last[item])
    item, score, row = item[open_], score[open_], row[open_]
    ids, sizes = members.flatten().to_numpy(), pc.list_value_length(members).to_numpy()
    begins = np.cumsum(sizes) - sizes
    # of many classes only the first ones matter, each having at least one document
    order = np.lexsort((ids[begins[row]], -score, item))
    order = order[_place(item[order]) < top]
    item, score, row = item[order], score[order], row[order]
    n = sizes[row]
    doc = ids[np.repeat(begins[row] - np.cumsum(n) + n, n) + np.arange(n.sum())]
    rows = np.concatenate([best, np.stack([np.repeat(item, n), -np.repeat(score, n), doc], axis=1)])
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    return rows[_place(rows[:, 0]) < top]


def _place(groups: np.ndarray) -> np.ndarray:
    """Position of each element within its run of equal ones."""
    at = np.arange(len(groups))
    new = np.r_[True, groups[1:] != groups[:-1]][: len(groups)]
    return at - np.maximum.accumulate(np.where(new, at, 0))


def _search_block(docs: DataFrame, items: dict[int, set[bytes]], top: int) -> DataFrame:
    id_of = {t: i for i, t in enumerate(sorted(set().union(*items.values())))}
    if not id_of:
        return docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    items_of: list[list[int]] = [[] for _ in id_of]
    for i, own in enumerate(items.values()):
        for term in own:
            items_of[id_of[term]].append(i)
    bags = stored(_bags(docs, id_of), "bags")
    n_docs, length = bags.filter("n > 0").agg(F.count("*"), F.sum("n")).first()
    found = bags.filter(F.col("doc_id").isNotNull() & (F.length("bag") > 0))
    df = _document_counts(bags, len(id_of))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)
    m = F.expr(f"50 + ((50 * n * {n_docs}L) div {length or 1}L)")
    best = _best(_classes(found, m, top), weights, [np.array(i, np.int64) for i in items_of], len(items), top)
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    best = best.withColumn("rank", place).filter(F.col("rank") <= top)
    names = docs.sparkSession.createDataFrame(list(enumerate(items)), "item bigint, item_id bigint")
    return best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents of ``docs`` (``doc_id, text``) for each of ``items`` (``item_id, text``).

    Columns ``item_id, rank, doc_id, score``; equal scores rank by ascending ``doc_id``.
    A document scores for each distinct term it shares with the item: the rarer
    the term in the corpus, the more, and for repeated occurrences less and
    less, in longer documents later. Documents that share none have no row.
    Rows without an id are left out, but documents without one count in the statistics. Rows of
    one ``item_id`` are one item; rows of one ``doc_id`` are documents of their own.

    Items are searched in blocks of bounded size; each block reads the corpus once.
    """
    items = items.filter("item_id is not null").select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("binary").alias("text"))
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    blocks = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_BYTES))
    found = None
    for block in range(blocks):
        own: dict[int, set[bytes]] = {}
        for item_id, text in items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            own.setdefault(item_id, set()).update(terms(bytes(text or b"")))
        part = _search_block(docs, own, top)
        found = part if found is None else found.unionByName(part)
    return found
