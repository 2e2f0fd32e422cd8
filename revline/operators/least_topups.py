"""The least top-ups that would have kept an account within its limit and out of credit."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revline.config import MONEY, TRANSFER

#: A block holds the movements of ``2**BLOCK_SHIFT`` consecutive numbers, so tasks stay even however large an account is.
BLOCK_SHIFT = 16
#: Beyond every balance, in cents.
FAR = 2**62


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.bool_() if n == "known" else pa.int64()) for n, c in zip(names, columns)], names)


def _bounds(limit: int | None) -> tuple[int, int]:
    """Lowest and highest balance allowed; without a known limit, only credit is ruled out."""
    return (-FAR if limit is None else -max(limit, 0)), 0


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each block does to any balance: add ``moved``, then keep within ``low`` and ``high``.

    Adding an amount and keeping within bounds, done again and again, always comes to this form.
    """
    out = []
    for (account, block), rows in groupby(_rows(batches), itemgetter(0, 1)):
        moved, low, high, known = 0, -FAR, FAR, True
        for _, _, _, amount, limit in rows:
            if amount is None:
                known = False
                break
            least, most = _bounds(limit)
            moved += amount
            low, high = (min(most, max(least, b + amount)) for b in (low, high))
        out.append((account, block, moved, low, high, known))
    yield _batch(out, ["account_id", "block", "moved", "low", "high", "known"])


def _starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Planned balance before each block; NULL once it is unknown."""
    out = []
    for account, rows in groupby(_rows(batches), itemgetter(0)):
        balance, first = None, True
        for _, block, moved, low, high, known, opening in rows:
            balance, first = (opening if first else balance), False
            out.append((account, block, balance))
            if balance is not None:
                balance = min(high, max(low, balance + moved)) if known else None
    yield _batch(out, ["account_id", "block", "start"])


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Movements with what they need, pay out and leave. A row without ``seq`` brings the start of its block; blocks without one are dropped."""
    at, balance = None, None
    for batch in batches:
        kept, out = [], []
        steps = batch.select(["account_id", "block", "seq", "amount", "limit", "start"])
        for i, (account, block, seq, amount, limit, start) in enumerate(_rows([steps])):
            if seq is None:
                at, balance = (account, block), start
            elif at == (account, block):
                kept.append(i)
                if balance is None or amount is None:
                    balance = None
                    out.append((None, None, None))
                    continue
                least, most = _bounds(limit)
                reached = balance + amount
                balance = min(most, max(least, reached))
                out.append((None if limit is None else max(0, least - reached), max(0, reached - most), balance))
        own = batch.select(["account_id", "seq", "op_date", "topup_made"]).take(pa.array(kept, pa.int64()))
        new = _batch(out, ["needed", "surplus", "planned"])
        yield pa.RecordBatch.from_arrays([*own.columns, *new.columns], [*own.schema.names, *new.schema.names])


def _cents(column: str) -> Column:
    return (F.col(column) * 100).cast("bigint")


def _euros(column: str) -> Column:
    return (F.col(column).cast("decimal(20,0)") / 100).cast(MONEY)


def smallest_topups_needed(ledger: DataFrame, accounts: DataFrame, shift: int = BLOCK_SHIFT) -> DataFrame:
    """Each movement with the top-up made and the least one needed at that point.

    The account is replayed from its opening balance without the top-ups made.
    ``topup_needed`` lifts the planned balance to minus the limit in force,
    ``surplus`` is what exceeds zero and is paid out, and ``planned_balance`` is
    what remains. Without a known limit no top-up can be named. From the first
    unknown amount that is no top-up on, and without an opening balance, all
    three are NULL. Accounts without a credit line are left out.

    Blocks of movements are summed up on their own and the summaries chained per
    account, so no task goes through all movements of a large account.
    """
    topup = F.coalesce(F.col("description") == TRANSFER, F.lit(False))
    steps = ledger.filter("not is_opening").select(
        "account_id", F.shiftright("seq", shift).alias("block"), "seq", "op_date",
        F.when(topup, F.col("amount")).otherwise(0).cast(MONEY).alias("topup_made"),
        F.when(topup, F.lit(0).cast("bigint")).otherwise(_cents("amount")).alias("amount"),
        _cents("credit_limit").alias("limit"),
    )
    place = ["account_id", "block"]
    sums = steps.select(*place, "seq", "amount", "limit").repartition(*place).sortWithinPartitions(*place, "seq").mapInArrow(
        _summaries, "account_id bigint, block bigint, moved bigint, low bigint, high bigint, known boolean"
    )
    opened = sums.join(accounts.select("account_id", _cents("opening_balance").alias("opening")), "account_id")
    starts = opened.repartition("account_id").sortWithinPartitions(*place).mapInArrow(_starts, "account_id bigint, block bigint, start bigint")
    both = steps.unionByName(starts, allowMissingColumns=True).repartition(*place).sortWithinPartitions(*place, "seq")
    out = both.mapInArrow(
        _replay, f"account_id bigint, seq bigint, op_date date, topup_made {MONEY}, needed bigint, surplus bigint, planned bigint"
    )
    return out.select(
        "account_id", "seq", "op_date", "topup_made", _euros("needed").alias("topup_needed"), _euros("surplus").alias("surplus"),
        _euros("planned").alias("planned_balance"),
    )
