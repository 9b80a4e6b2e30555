"""Whether households come back: retention by first purchase, and fair tests of winback offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislelens.functions.ranking import exact_rank

PERIOD_DAYS = 30


def household_retention_cohorts(lines: DataFrame) -> DataFrame:
    """Per cohort and period: how many of the households that first bought in the cohort's period bought, and for how much.

    Periods have ``PERIOD_DAYS`` days and start with the first day of all lines. Periods without a buyer are kept.
    """
    start = F.floor((F.col("day") - F.col("min_day")) / PERIOD_DAYS).cast("int")
    per_household = (lines.crossJoin(F.broadcast(lines.agg(F.min("day").alias("min_day"))))
                     .groupBy("household_key", start.alias("period")).agg(F.sum("sales_value").alias("sales")))
    cells = (per_household.withColumn("cohort", F.min("period").over(Window.partitionBy("household_key")))
             .groupBy("cohort", "period").agg(F.count(F.lit(1)).alias("active_households"), F.sum("sales").alias("sales")))
    # From here on there are at most as many rows as pairs of periods.
    last = cells.agg(F.max("period").alias("last"))
    grid = (cells.where("cohort = period").select("cohort", F.col("active_households").alias("cohort_households"))
            .crossJoin(last).select("cohort", "cohort_households", F.explode(F.sequence("cohort", "last")).alias("period")))
    active = F.coalesce("active_households", F.lit(0))
    return grid.join(cells, ["cohort", "period"], "left").select(
        "cohort", "period", "cohort_households", active.alias("active_households"),
        (active / F.col("cohort_households")).alias("retention_rate"),
        F.coalesce("sales", F.lit(0)).cast("decimal(28,2)").alias("sales"))


def winback_test_groups(strategies: DataFrame, metrics: DataFrame) -> DataFrame:
    """Pairs of like spenders among the households to win back; of each pair, one drawn at random gets the offer.

    The draw depends on the pair's household keys alone, so it can be repeated. A household without partner is a control.
    """
    flagged = strategies.where("deal_strategy_recommendation = 'Winback Test'").select("household_key", "segment")
    ranked = exact_rank(flagged.join(metrics.select("household_key", "monetary_sales"), "household_key"),
                        ["household_key"], [("monetary_sales", False)], groups=["segment"])
    pair = Window.partitionBy("segment", "pair")
    first_gets_it = F.pmod(F.xxhash64(F.min("household_key").over(pair), F.max("household_key").over(pair)), F.lit(2)) == 0
    is_first = F.col("rank") % 2 == 1
    offered = (F.count(F.lit(1)).over(pair) == 2) & (is_first == first_gets_it)
    return ranked.withColumn("pair", F.floor((F.col("rank") + 1) / 2)).select(
        "household_key", "segment", "pair", F.when(offered, "offer").otherwise("control").alias("test_group"))
