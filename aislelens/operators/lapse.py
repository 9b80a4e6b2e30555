"""Which households are about to stop buying: a model learned from what happened before.

A snapshot describes every household by its purchases up to one day. Snapshots
are taken every ``HORIZON`` days back from the day of the prediction. Those whose
following ``HORIZON`` days had passed by then also know who lapsed, and a logistic
regression learns from them. So a prediction uses no line after its own day.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislelens.functions.ranking import stable_input

HORIZON = 90
# Snapshots that one model learns from, the latest first.
TRAINING_SNAPSHOTS = 4


def snapshots(lines: DataFrame, days: list[int]) -> DataFrame:
    """Per snapshot day and household with an earlier line: its purchase pattern, and whether it then lapsed.

    Lines are reduced to purchase days first. A purchase day counts in every later snapshot
    as history, and in those of the ``HORIZON`` days before it as a return.
    """
    visits = lines.groupBy("household_key", "day").agg(F.sum("sales_value").cast("double").alias("sales"))
    as_of = F.explode(F.filter(F.array(*[F.lit(d) for d in days]), lambda s: s >= F.col("day") - HORIZON))
    seen = F.col("day") <= F.col("as_of_day")
    recent = seen & (F.col("day") > F.col("as_of_day") - HORIZON)
    per_household = visits.select("*", as_of.alias("as_of_day")).groupBy("as_of_day", "household_key").agg(
        F.max(F.when(seen, F.col("day"))).alias("last"), F.min(F.when(seen, F.col("day"))).alias("first"),
        F.count_if(seen).alias("purchase_days"), F.count_if(recent).alias("recent_days"),
        F.sum(F.when(recent, F.col("sales")).otherwise(0.0)).alias("recent_sales"),
        F.bool_and(seen).alias("lapsed"))
    away, usual_gap = F.col("as_of_day") - F.col("last"), (F.col("last") - F.col("first") + 1) / F.col("purchase_days")
    return per_household.where("last is not null").select(
        "as_of_day", "household_key", "lapsed",
        F.log1p(away).alias("days_away"), F.log1p(away / usual_gap).alias("gaps_away"),
        F.log("purchase_days").alias("purchase_days"), F.log1p("recent_days").alias("recent_days"),
        F.log1p(F.greatest("recent_sales", F.lit(0.0))).alias("recent_sales"),
        F.log1p(F.col("as_of_day") - F.col("first")).alias("days_known"))


FEATURES = ["days_away", "gaps_away", "purchase_days", "recent_days", "recent_sales", "days_known"]


def predict_lapses(described: DataFrame, day: int) -> DataFrame:
    """``household_key`` and ``lapse_probability`` at ``day``, learned from snapshots whose outcome was known by then."""
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        described.withColumn("label", F.col("lapsed").cast("double")))
    known = assembled.where((F.col("as_of_day") <= day - HORIZON)
                            & (F.col("as_of_day") >= day - TRAINING_SNAPSHOTS * HORIZON))
    asked = assembled.where(F.col("as_of_day") == day)
    share = known.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        # Nothing to tell apart: everyone gets the share of lapses seen so far, or an even chance.
        return asked.select("household_key", F.lit(0.5 if share is None else share).alias("lapse_probability"))
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(known)
    return model.transform(asked).select(
        "household_key", F.get(vector_to_array("probability"), F.lit(1)).alias("lapse_probability"))


def household_lapse_risk(lines: DataFrame) -> DataFrame:
    """Chance that a household buys nothing in the next 90 days, as of the last day and, as a backtest, 90 days before.

    ``lapsed`` tells what happened after the earlier day; it is null for the last one.
    """
    last = lines.agg(F.max("day")).first()[0] or 0
    days = [last - HORIZON * i for i in range(TRAINING_SNAPSHOTS + 2)]
    described = stable_input(snapshots(lines, days))
    parts = []
    for day, outcome in ((last, F.lit(None).cast("boolean")), (last - HORIZON, F.col("lapsed"))):
        truth = described.where(F.col("as_of_day") == day).select("household_key", outcome.alias("lapsed"))
        parts.append(truth.join(predict_lapses(described, day), "household_key")
                     .select(F.lit(day).cast("int").alias("as_of_day"), "household_key", "lapsed", "lapse_probability"))
    return parts[0].union(parts[1])
