"""Households that moved to another RFM segment between two refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislelens.functions.ranking import stable_input
from aislelens.operators import rfm
from aislelens.sources.tables import RetailTables


def segments_of(lines: DataFrame) -> DataFrame:
    """The scores and segment of each household, judged by these lines alone."""
    metrics = stable_input(rfm.household_rfm_metrics(lines))
    return rfm.household_rfm_segments(rfm.rfm_quintile_scores(metrics))


def lines_until(lines: DataFrame, days_before_end: int) -> DataFrame:
    """The lines that were there ``days_before_end`` days before the last day."""
    last = lines.agg(F.max("day")).first()[0] or 0
    return lines.where(F.col("day") <= last - days_before_end)


def segment_migration(spark: SparkSession, base: str, days_between: int = 30) -> DataFrame:
    """Households in another segment than ``days_between`` days before the last day.

    Both refreshes rank only the households seen by then, so a household can move because others did.
    """
    lines = RetailTables(spark, base).lines()
    before = segments_of(lines_until(lines, days_between)).select(
        "household_key", F.col("segment").alias("previous_segment"))
    now = segments_of(lines).select("household_key", F.col("segment").alias("new_segment"))
    return before.join(now, "household_key").where("previous_segment != new_segment")
