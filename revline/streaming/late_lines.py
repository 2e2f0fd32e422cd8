"""Statement lines that arrive after the portfolio's booking dates have moved well past them.

The watermark of a line is the latest readable booking date among all lines
loaded strictly before it, across every account. A line booked more than
``days`` before its watermark is late. In a stream read in load order, the
watermark of each micro-batch starts from a one-row state carried over from
the batches before it, so the stream flags the same lines as one pass over the
whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revline.functions.dates import parse_day_month_year
from revline.plans.store import read_if_written

LATE_DAYS = 7
LATE_COLUMNS = ["account_id", "seq", "file_name", "loaded_at", "op_date", "watermark_date"]
_KEY = ["account_id", "seq", "file_name", "loaded_at"]
_EARLIER = Window.unboundedPreceding, -1


def _dated_lines(lines: DataFrame) -> DataFrame:
    """Distinct ``(account_id, seq, file_name, loaded_at)`` with a readable booking date."""
    dated = lines.select(*_KEY, parse_day_month_year(F.col("data_operazione")).alias("op_date"))
    return dated.filter(F.col("op_date").isNotNull() & F.col("loaded_at").isNotNull()).dropDuplicates(_KEY)


def _earlier_max(loads: DataFrame) -> DataFrame:
    """``loaded_at, latest, before``: per load, its latest booking date and that of all earlier loads.

    Two levels keep the prefix scan parallel: loads are scanned within their
    load day (one task per day), and only the per-day maxima -- one row per
    calendar day, bounded by the time span and not by the data -- are scanned
    in load order in a single task.
    """
    loads = loads.withColumn("load_day", F.to_date("loaded_at"))
    days = loads.groupBy("load_day").agg(F.max("latest").alias("day_latest"))
    days = days.withColumn("before_day", F.max("day_latest").over(Window.orderBy("load_day").rowsBetween(*_EARLIER)))
    in_day = F.max("latest").over(Window.partitionBy("load_day").orderBy("loaded_at").rowsBetween(*_EARLIER))
    within = loads.withColumn("in_day", in_day)
    return within.join(days.select("load_day", "before_day"), "load_day").select(
        "loaded_at", "latest", F.greatest("before_day", "in_day").alias("before")
    )


def detect_late_lines(
    lines: DataFrame, state: tuple | None = None, days: int = LATE_DAYS
) -> tuple[DataFrame, DataFrame]:
    """``(late, loads)`` for ``lines``, all loaded no earlier than the state's last load.

    ``state`` is ``(last_loaded_at, latest_before_last, latest_at_last)`` for
    the lines seen so far, or None at the start. ``late`` has the columns of
    ``LATE_COLUMNS``; ``loads`` (one row per load of ``lines``) feeds
    ``next_state``.
    """
    dated = _dated_lines(lines)
    loads = dated.groupBy("loaded_at").agg(F.max("op_date").alias("latest"))
    scanned = _earlier_max(loads)
    watermark = F.col("before")
    if state is not None:
        last, before_last, at_last = (F.lit(v) for v in state)
        seen = F.when(F.col("loaded_at") > last, F.greatest(before_last, at_last)).otherwise(before_last)
        watermark = F.greatest(watermark, seen)
    marks = scanned.select("loaded_at", watermark.alias("watermark_date"))
    late = dated.join(marks, "loaded_at").filter(F.col("op_date") < F.date_sub("watermark_date", days))
    return late.select(*LATE_COLUMNS), loads


def next_state(loads: DataFrame, state: tuple | None) -> tuple | None:
    """The carried state after ``loads``; a single aggregate row reaches the driver."""
    last = loads.agg(F.max("loaded_at")).first()[0]
    if last is None:
        return state
    if state is not None and state[0] is not None and state[0] > last:
        raise ValueError("statement lines must be streamed in load order")
    row = loads.agg(
        F.max(F.when(F.col("loaded_at") < F.lit(last), F.col("latest"))).alias("before"),
        F.max(F.when(F.col("loaded_at") == F.lit(last), F.col("latest"))).alias("at"),
    ).first()
    before, at = row.before, row.at
    if state is not None:
        prev_last, prev_before, prev_at = state
        if prev_last == last:
            before, at = _max(before, prev_before), _max(at, prev_at)
        else:
            before = _max(before, prev_before, prev_at)
    return last, before, at


def _max(*values):
    present = [v for v in values if v is not None]
    return max(present) if present else None


def late_lines(lines: DataFrame, days: int = LATE_DAYS) -> DataFrame:
    """Late lines of a whole table in one pass."""
    return detect_late_lines(lines, None, days)[0]


class LateLineSink:
    """``foreachBatch`` sink diverting late lines to ``<root>/late/batch=<id>``.

    The carried state of each batch goes to ``<root>/state/batch=<id>``, written
    last: it marks the batch done. A replayed batch rewrites its own late lines
    from the state of the batch before it, so a restart neither loses nor
    repeats a line.
    """

    def __init__(self, spark: SparkSession, root: str, days: int = LATE_DAYS):
        self.spark = spark
        self.root = root
        self.days = days

    def _states(self) -> DataFrame | None:
        return read_if_written(self.spark, os.path.join(self.root, "state"))

    def state_before(self, batch_id: int) -> tuple | None:
        states = self._states()
        if states is None:
            return None
        row = states.filter(F.col("batch") < batch_id).orderBy(F.col("batch").desc()).limit(1).collect()
        if not row or row[0].last_loaded_at is None:
            return None
        r = row[0]
        return r.last_loaded_at, r.latest_before_last, r.latest_at_last

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        state = self.state_before(batch_id)
        batch = batch.persist()
        try:
            late, loads = detect_late_lines(batch, state, self.days)
            loads = loads.persist()
            late.write.mode("overwrite").parquet(os.path.join(self.root, "late", f"batch={batch_id}"))
            new = next_state(loads, state) or (None, None, None)
            loads.unpersist()
        finally:
            batch.unpersist()
        schema = "last_loaded_at timestamp, latest_before_last date, latest_at_last date"
        self.spark.createDataFrame([new], schema).write.mode("overwrite").parquet(
            os.path.join(self.root, "state", f"batch={batch_id}")
        )

    def late(self) -> DataFrame:
        """Late lines of every finished batch."""
        states = self._states()
        done = -1 if states is None else states.agg(F.max("batch")).first()[0]
        late = self.spark.read.parquet(os.path.join(self.root, "late"))
        return late.filter(F.col("batch") <= done).select(*LATE_COLUMNS).dropDuplicates(_KEY)


def start_late_line_detection(
    lines: DataFrame, sink: LateLineSink, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start flagging late lines of the stream ``lines`` into ``sink``."""
    writer = lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.queryName("revline-late-lines").start()
