"""Compressing vectors to one byte a part, with codebooks learned over all vectors.

Components become integers, and a vector is cut into equal parts. A part is
stored as the index of the nearest entry in the codebook of its position.
Distances are looked up, not computed vector by vector: for every dimension, the
squared differences of each distinct integer to all entries are tabulated once,
and the distances of a part are sums of rows of these tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS, ENTRIES, ROUNDS = 16, 64, 2
SCALE = 256
#: Integers beyond this count as this, so that no sum of squares overflows.
MOST = 2**24
#: Vectors whose distances are held at once.
STEP = 4096


def usable(vector: Column) -> Column:
    """Whether a vector exists and has only finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def as_integers(vectors: pa.Array) -> np.ndarray:
    """Rows of ``floor(256 * x)``; all vectors have the same length."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * SCALE), -MOST, MOST).astype(np.int64).reshape(len(vectors), -1)


def assign(values: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part (vectors x parts; the lower index if two are equally near), and each vector's distance."""
    parts, entries, width = codebooks.shape
    codes, error = np.empty((len(values), parts), np.uint8), np.zeros(len(values), np.int64)
    for part in range(parts):
        distance = np.zeros((len(values), entries), np.int64)
        for i in range(width):
            distinct, code = np.unique(values[:, part * width + i], return_inverse=True)
            distance += ((distinct[:, None] - codebooks[part, :, i]) ** 2)[code]
        codes[:, part] = distance.argmin(axis=1)
        error += distance.min(axis=1)
    return codes, error


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, STEP):
            yield batch.slice(at, STEP)


def _next_entries(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks with each entry replaced by the mean of its parts, rounded down; unused entries stay.

    Every task adds up its own parts, so what is shuffled and collected has the size of the codebooks.
    """
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)
        for batch in _steps(batches):
            values = as_integers(batch.column("vector"))
            slots = assign(values, codebooks)[0] + np.arange(parts) * entries
            count += np.bincount(slots.ravel(), minlength=len(count))
            for i in range(width):
                # sums of one step stay far below 2**53, so they are exact
                weights = values[:, i::width].ravel()
                total[:, i] += np.bincount(slots.ravel(), weights, len(count)).astype(np.int64)
        used = np.flatnonzero(count)
        columns = [pa.array(used), pa.array(count[used]), *(pa.array(total[used, i]) for i in range(width))]
        yield pa.RecordBatch.from_arrays(columns, ["slot", "n", *(f"s{i}" for i in range(width))])

    names = ["n", *(f"s{i}" for i in range(width))]
    sums = vectors.mapInArrow(add_up, ", ".join(f"{c} bigint" for c in ["slot", *names]))
    new = codebooks.copy().reshape(parts * entries, width)
    for slot, n, *total in sums.groupBy("slot").agg(*[F.sum(c) for c in names]).collect():
        new[slot] = [t // n for t in total]
    return new.reshape(codebooks.shape)


def _comparable(vectors: DataFrame, vector: str, length: int) -> DataFrame:
    return vectors.filter(usable(F.col(vector)) & (F.size(vector) == length))


def learn_codebooks(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> np.ndarray | None:
    """Codebooks (parts x entries x components) learned from all usable vectors; None if there are none.

    They start as the parts of the ``entries`` vectors with the smallest keys, or of
    all if there are fewer. Each round assigns all parts and moves every entry
    to the mean of its parts.
    """
    first = vectors.filter(usable(F.col(vector)) & (F.size(vector) > 0)).orderBy(F.col(key).asc_nulls_last(), vector)
    start = [r[0] for r in first.select(vector).limit(entries).collect()]
    if not start:
        return None
    length = len(start[0])
    if length % parts or entries > 256:
        raise ValueError(f"cannot cut {length} components into {parts} parts of at most 256 entries")
    values = as_integers(pa.array([v for v in start if len(v) == length]))
    codebooks = values.reshape(len(values), parts, -1).transpose(1, 0, 2).copy()
    alike = _comparable(vectors, vector, length).select(F.col(vector).alias("vector"))
    for _ in range(rounds):
        codebooks = _next_entries(alike, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, vector: str = "embedding") -> DataFrame:
    """``row, code, error`` of every usable vector.

    ``row`` holds the other columns, whatever their names. ``code`` has one byte a part,
    and ``error`` is the squared distance between the vector's integers and the
    entries that stand for them. Vectors that are NULL, hold NULL or non-finite
    components, or differ in length from the codebooks are left out.
    """
    others = [c for c in vectors.columns if c != vector]
    rows = _comparable(vectors, vector, codebooks.shape[0] * codebooks.shape[2])
    rows = rows.select(F.struct(*others).alias("row"), F.col(vector).alias("vector"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _steps(batches):
            codes, error = assign(as_integers(batch.column("vector")), codebooks)
            code = pa.array([c.tobytes() for c in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("row"), code, pa.array(error)], ["row", "code", "error"])

    return rows.mapInArrow(encode, f"row {rows.schema['row'].dataType.simpleString()}, code binary, error bigint")


def decode_vector(code: bytes, codebooks: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    return (codebooks[np.arange(len(codebooks)), np.frombuffer(code, np.uint8)].ravel() + 0.5) / SCALE


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, as decimal numbers joined by commas."""
    return sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
