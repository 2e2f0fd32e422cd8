"""Finding similar sets: MinHash bands bring candidates together, exact comparison decides.

Texts that share a band of MinHash values may be similar. Chains of such texts
form clusters, and every similar pair that shares a band lies within one. Each
cluster is compared exactly in blocks of bounded size, with a tree over count
vectors that rules out most pairs, and yields links that connect what belongs
together rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.llm.joins import split_by_match
from revline.operators.components import connected_components
from revline.session import stored

GROUPS = 32
FANOUT = 16
#: Code points of text in one block of a cluster.
BLOCK_CHARS = 8_000_000
#: Band keys of one bucket are sorted together. Within it 32 bits tell them apart: chance ties
#: are then as rare as one in 10,000 keys at any scale, and exact comparison rejects them.
BUCKET_KEYS = 2**19
#: Buckets read by one task, and band keys that a task gathers before it deals them out.
TASK_BUCKETS = 8
GATHERED_KEYS = 2_000_000
PACKED = "bucket int, tied boolean, block binary"


def min_hash_bands(hashes: np.ndarray, starts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Band keys (sets x bands) of consecutive sets of 32-bit hashes that begin at ``starts``."""
    draw = np.random.default_rng(20)
    factors = draw.integers(1, 2**32, bands * rows, dtype=np.uint32) | np.uint32(1)
    shifts = draw.integers(0, 2**32, bands * rows, dtype=np.uint32)
    keys = np.empty((len(starts), bands), np.uint64)
    scratch = np.empty_like(hashes)
    for band in range(bands):
        key = np.full(len(starts), band + 1, np.uint64)
        for i in range(band * rows, band * rows + rows):
            np.multiply(hashes, factors[i], out=scratch)
            np.bitwise_xor(scratch, shifts[i], out=scratch)
            key = (key ^ np.minimum.reduceat(scratch, starts)) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        keys[:, band] = key
    return keys


class CountTree:
    """R-tree over count vectors: how many elements of a set fall into each of ``GROUPS`` hash ranges.

    Two sets share at most the sum of the smaller counts; a node stands for the
    largest counts below it, so the same sum bounds all its sets at once.
    """

    def __init__(self, counts: np.ndarray):
        self.levels = [counts]
        while len(self.levels[-1]) > FANOUT:
            self.levels.append(np.maximum.reduceat(self.levels[-1], np.arange(0, len(self.levels[-1]), FANOUT)))

    def search(self, counts: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Sets that may share ``least`` elements or more with a set of these counts, and the bound of each."""
        at = np.arange(len(self.levels[-1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            bound = np.minimum(self.levels[depth][at], counts).sum(axis=1)
            at, bound = at[bound >= least], bound[bound >= least]
            if depth:
                at = (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                at = at[at < len(self.levels[depth - 1])]
        return at, bound


def root_of(parent: list[int], i: int) -> int:
    while parent[i] != i:
        parent[i] = i = parent[parent[i]]
    return i


def link_sets(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all sets joined by chains of pairs with ``100 * intersection >= percent * union``.

    ``sets`` are sorted distinct uint64 hashes. With ``side`` only pairs across
    the two sides are compared. Pairs already connected are not compared again.
    """
    order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), i))
    sets = [sets[i] for i in order]
    side = None if side is None else side[order]
    counts = np.array([np.bincount(s >> np.uint64(59), minlength=GROUPS) for s in sets])
    sizes = counts.sum(axis=1)
    tree, parent, links = CountTree(counts), list(range(len(sets))), []
    for i, own in enumerate(sets):
        if not len(own):
            continue
        found, bound = tree.search(counts[i], percent * len(own) / 100)
        fits = (found < i) & ((100 + percent) * bound >= percent * (sizes[found] + len(own)))
        if side is not None:
            fits &= side[found] != side[i]
        for j in found[fits][np.argsort(-bound[fits], kind="stable")].tolist():
            if root_of(parent, i) == root_of(parent, j):
                continue
            shared = len(np.intersect1d(own, sets[j], assume_unique=True))
            if 100 * shared >= percent * (len(own) + len(sets[j]) - shared):
                parent[root_of(parent, i)] = root_of(parent, j)
                links.append((order[i], order[j]))
    return links


def bucket_bits(n_keys: int) -> int:
    """How many leading bits of a key name its bucket, so that a bucket holds about ``BUCKET_KEYS`` of ``n_keys``."""
    return max(0, n_keys // BUCKET_KEYS).bit_length()


def _ties(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key of a sorted list begins, and the distinct pairs that tie the other nodes of a key to its first."""
    new = np.r_[True, keys[1:] != keys[:-1]][: len(keys)]
    heads = nodes[np.flatnonzero(new)][np.cumsum(new) - 1]
    tied, heads = nodes[heads != nodes], heads[heads != nodes]
    order = np.lexsort((heads, tied))
    pairs = np.stack([tied[order], heads[order]], axis=1)
    return new, pairs[np.r_[True, (pairs[1:] != pairs[:-1]).any(axis=1)][: len(pairs)]]


def pack_keys(found: Iterator[tuple[np.ndarray, np.ndarray]], bits: int) -> Iterator[pa.RecordBatch]:
    """Nodes (int64) and their band keys, dealt into buckets: rows of ``PACKED``.

    Millions of keys travel as few blocks of bytes. Nodes that share a key within a task are tied here, and only one of them
    goes on under that key, so a key that many texts share stays small.
    """
    nodes: list[np.ndarray] = []
    keys: list[np.ndarray] = []
    for own, bands in found:
        nodes.append(np.repeat(own, bands.shape[1]))
        keys.append(bands.ravel())
        if sum(map(len, keys)) >= GATHERED_KEYS:
            yield _deal(np.concatenate(nodes), np.concatenate(keys), bits)
            nodes, keys = [], []
    if keys:
        yield _deal(np.concatenate(nodes), np.concatenate(keys), bits)


def _deal(nodes: np.ndarray, keys: np.ndarray, bits: int) -> pa.RecordBatch:
    order = np.argsort(keys, kind="stable")
    nodes, keys = nodes[order], keys[order]
    new, ties = _ties(keys, nodes)
    nodes, keys = nodes[new], keys[new]
    buckets = (keys >> np.uint64(32) >> np.uint64(32 - bits)).astype(np.int32)
    short = (keys >> np.uint64(32 - bits)).astype(np.uint32)
    edges = np.r_[np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]][: len(buckets)]), len(buckets)].tolist()
    blocks = [short[a:b].tobytes() + nodes[a:b].tobytes() for a, b in zip(edges, edges[1:])]
    columns = [[*buckets[edges[:-1]].tolist(), len(ties) % 2**bits], [False] * len(blocks) + [True], [*blocks, ties.tobytes()]]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.bool_(), pa.binary()))], ["bucket", "tied", "block"])


def _tie_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``a, b`` for nodes that share a key; rows of ``PACKED`` arrive bucket by bucket."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for _, own in groupby(rows, itemgetter(0)):
        found, short, nodes = [np.empty((0, 2), np.int64)], [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for _, tied, block in own:
            if tied:
                found.append(np.frombuffer(block, np.int64).reshape(-1, 2))
            else:
                n = len(block) // 12
                short.append(np.frombuffer(block, np.uint32, n))
                nodes.append(np.frombuffer(block[4 * n :], np.int64))
        keys = np.concatenate(short)
        order = np.argsort(keys, kind="stable")
        pairs = np.concatenate([*found, _ties(keys[order], np.concatenate(nodes)[order])[1]])
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def candidate_clusters(packed: DataFrame, bits: int) -> DataFrame:
    """``node, root`` of texts that chains of shared band keys connect; ``packed`` comes from ``pack_keys``.

    Keys are shuffled once, and what leaves a bucket is one tie for each text and key it shares, never pairs.
    """
    tasks = 1 + 2**bits // TASK_BUCKETS
    ties = packed.repartition(tasks, "bucket").sortWithinPartitions("bucket").mapInArrow(_tie_buckets, "a bigint, b bigint")
    return connected_components(ties)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            yield from zip(*(c.to_pylist() for c in whole.slice(at, 500).columns))


#: Links that connect all similar texts of a block, or of two, if the second argument gives the side of each text.
Linker = Callable[[list[str], np.ndarray | None], list[tuple[int, int]]]


def link_texts(texts: list[str], side: np.ndarray | None, as_set: Callable[[str], np.ndarray], percent: int) -> list[tuple[int, int]]:
    """``link_sets`` over texts that ``as_set`` turns into sets."""
    return link_sets([as_set(t) for t in texts], percent, side)


def _compare(batches: Iterator[pa.RecordBatch], link: Linker) -> Iterator[pa.RecordBatch]:
    """Links within each pair of blocks; rows of ``root, low, high, node, own, text`` arrive in that order."""
    found: list[tuple[int, int]] = []
    for (_, low, high), rows in groupby(_rows(batches), itemgetter(0, 1, 2)):
        nodes, sides, texts = zip(*((node, own, text) for *_, node, own, text in rows))
        found += [(nodes[i], nodes[j]) for i, j in link(list(texts), np.array(sides) if low != high else None)]
        if len(found) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])
            found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])


def similar_links(texts: DataFrame, packed: DataFrame, bits: int, link: Linker) -> DataFrame:
    """Links ``a, b`` that connect all texts that ``link`` finds similar; ``texts`` has ``node`` and ``text``, repeated rows count once.

    Only texts that share a band key with another one are shuffled and compared.

    A cluster larger than one block is dealt into several, and each pair of
    blocks is compared on its own. Tasks read the pairs one after the other, so
    they hold two blocks at most, however many small clusters they are given.
    """
    clusters = stored(candidate_clusters(packed, bits), "clusters")
    tied, _ = split_by_match(texts, F.col("node"), F.col("node"), clusters)
    # repeated texts are dropped where they are, before the join brings those of one node together
    members = tied.select("node", "text").distinct().join(clusters, "node").select("node", "root", "text")
    members = stored(members.withColumn("size", F.length("text")), "members")
    blocks = members.groupBy("root").agg(F.ceil(F.sum("size") / BLOCK_CHARS).cast("int").alias("n"))
    dealt = members.drop("size").join(blocks, "root").withColumn("own", F.pmod(F.xxhash64("node"), F.greatest("n", F.lit(1))).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.greatest("n", F.lit(1)) - 1))
    met = dealt.withColumn("other", other).select(
        "root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "own", "text"
    )
    pair = ["root", "low", "high"]
    met = met.repartition(*pair).sortWithinPartitions(*pair, "node")
    return met.mapInArrow(partial(_compare, link=link), "a bigint, b bigint")
