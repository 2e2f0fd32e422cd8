"""How likely each account is to exceed its credit limit in the coming quarter, learned from earlier quarters."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.operators.daily import over_limit_days

FEATURES = ["last", "recent_mean", "recent_peak", "recent_over", "ever_over", "year_mean"]
QUARTERS_LEARNED = 4
CAP = 3.0  #: utilisation above this, infinity included, counts as this much


def _at_quarters(closing: DataFrame, starts: list[dt.date]) -> DataFrame:
    """Per account and quarter start: what its closing rows of before say, and whether it then exceeded its limit."""
    rows = closing.filter("utilization is not null").select(
        "account_id", "op_date", F.least("utilization", F.lit(CAP)).alias("used"), (F.col("utilization") > 1).alias("over"),
        F.explode(F.array(*[F.lit(s) for s in starts])).alias("start"),
    )
    end = F.add_months("start", 3)
    past = F.col("op_date") < F.col("start")
    recent = past & (F.col("op_date") >= F.add_months("start", -3))
    year = past & (F.col("op_date") >= F.add_months("start", -12))
    over = F.col("over").cast("double")
    known = rows.filter(F.col("op_date") < end).groupBy("account_id", "start").agg(
        F.max(F.when(past, F.struct("op_date", "used"))).alias("_last"),
        F.avg(F.when(recent, F.col("used"))).alias("recent_mean"), F.max(F.when(recent, F.col("used"))).alias("recent_peak"),
        F.avg(F.when(recent, over)).alias("recent_over"), F.avg(F.when(past, over)).alias("ever_over"),
        F.avg(F.when(year, F.col("used"))).alias("year_mean"), F.coalesce(F.max(F.when(~past, over)), F.lit(0.0)).alias("label"),
    )
    # an account without recent rows keeps its last closing
    known = known.filter("_last is not null").withColumn("last", F.col("_last.used"))
    return known.select(
        "account_id", "start", "label", *[F.coalesce(c, F.lit(0.0) if c.endswith("over") else F.col("last")).alias(c) for c in FEATURES]
    )


def limit_breach_forecast(closing: DataFrame, start: dt.date) -> DataFrame:
    """``account_id, breach_probability, breached`` of every account with a known utilisation before ``start``.

    A logistic regression learns from the four quarters before ``start`` how
    utilisation so far relates to exceeding the limit in the quarter that
    follows. ``breached`` tells what happened from ``start`` on; the model
    never sees it. Without any earlier quarter to learn from, the probability
    is 0.5.
    """
    before = closing.filter(F.col("op_date") < F.lit(start))
    month = start.year * 12 + start.month - 1
    starts = [dt.date((month - 3 * k) // 12, (month - 3 * k) % 12 + 1, 1) for k in range(1, QUARTERS_LEARNED + 1)]
    learned, now = _at_quarters(before, starts), _at_quarters(before, [start])
    if learned.isEmpty():
        forecast = now.select("account_id", F.lit(0.5).alias("breach_probability"))
    else:
        model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(regParam=0.01)])
        judged = model.fit(learned).transform(now)
        forecast = judged.select("account_id", vector_to_array("probability")[1].alias("breach_probability"))
    later = F.col("op_date").between(F.lit(start), F.date_sub(F.add_months(F.lit(start), 3), 1))
    breached = over_limit_days(closing).filter(later).select("account_id", F.lit(True).alias("breached")).distinct()
    return forecast.join(breached, "account_id", "left").withColumn("breached", F.coalesce("breached", F.lit(False)))
