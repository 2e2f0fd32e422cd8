"""Lasting changes in how much of its credit an account uses."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revline.config import CALENDAR_END

#: What each regime costs, in squared utilisation: a change of level must save this much to count.
PENALTY = 2.0


def best_regimes(values: np.ndarray, days: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """Where the regimes of a series begin that cost least of all possible ones.

    ``values[i]`` holds for ``days[i]`` days. A regime costs its squared distances from
    its mean plus ``penalty``. It pays to change only where the value does, so
    runs of days are never split. Beginnings that cannot win again are dropped as soon as that is certain.
    """
    values = values - np.average(values, weights=days)
    n, total, squares = (np.r_[0.0, np.cumsum(x)] for x in (days, days * values, days * values**2))
    best, came = np.zeros(len(values) + 1), np.zeros(len(values) + 1, int)
    open_ = np.array([0])
    for end in range(1, len(values) + 1):
        moved = total[end] - total[open_]
        cost = best[open_] + np.maximum(squares[end] - squares[open_] - moved**2 / (n[end] - n[open_]), 0)
        at = cost.argmin()
        best[end], came[end] = cost[at] + penalty, open_[at]
        open_ = np.r_[open_[cost <= best[end] + 1e-9], end]
    begins = [came[-1]]
    while begins[-1]:
        begins.append(came[begins[-1]])
    return [int(b) for b in reversed(begins)]


def _regimes(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("op_date", ignore_index=True)
    days, values = rows["days"].to_numpy(float), rows["utilization"].to_numpy(float)
    begins = best_regimes(values, days)
    n = np.add.reduceat(days, begins)
    mean = np.add.reduceat(days * values, begins) / n
    ends = [b - 1 for b in [*begins[1:], len(rows)]]
    return pd.DataFrame({
        "account_id": rows["account_id"].iloc[0], "regime_no": range(1, len(begins) + 1), "first_day": rows["op_date"].iloc[begins].tolist(),
        "last_day": rows["last"].iloc[ends].tolist(), "days": n.astype("int64"), "mean_utilization": mean,
        "change": [None, *np.diff(mean).tolist()],
    })


def utilization_regimes(closing: DataFrame, end: dt.date = CALENDAR_END) -> DataFrame:
    """Each account's history of calendar days through ``end``, cut into stretches of one level of utilisation.

    ``regime_no, first_day, last_day, days, mean_utilization`` and ``change`` from the
    regime before (NULL for the first). Of all ways to cut the whole history, the
    result has the lowest sum of squared distances plus ``PENALTY`` for each regime.
    Days whose utilisation is unknown or infinite are left out and end no regime.

    An account contributes one row per active day, which the calendar bounds, so a large account is no larger task than others.
    """
    rows = closing.filter(F.col("op_date") <= F.lit(end)).select("account_id", "op_date", "utilization")
    later = F.lead("op_date").over(Window.partitionBy("account_id").orderBy("op_date"))
    spans = rows.withColumn("last", F.coalesce(F.date_sub(later, 1), F.lit(end)))
    spans = spans.filter(F.col("utilization") < float("inf")).withColumn("days", F.datediff("last", "op_date") + 1)
    return spans.groupBy("account_id").applyInPandas(
        _regimes, "account_id bigint, regime_no int, first_day date, last_day date, days bigint, mean_utilization double, change double"
    )
