"""Ingest, export, data-quality, audit, approximate and streaming jobs.

Jobs that write keep their output in a fresh folder under the shared
checkpoint folder (``spark.checkpoint.dir``) and return what they wrote, as
read back from storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislelens.operators import approx, audit, quality, reach
from aislelens.plans.context import RetailAnalyses
from aislelens.plans.migration import lines_until, segments_of
from aislelens.plans.refresh import refresh_segments
from aislelens.sources.export import export_and_verify, fresh_output_dir, write_table
from aislelens.sources.ingest import write_line_tables
from aislelens.sources.tables import RetailTables, table_path
from aislelens.streaming import jobs as streams
from aislelens.streaming import lapses


# ---- ingest and export ------------------------------------------------------
def raw_line_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Typed line table from the raw extract; keyless lines go to a quarantine table."""
    out = fresh_output_dir(spark, "line_ingest")
    lines_path, _ = write_line_tables(RetailTables(spark, base).raw("transaction_data"),
                                      os.path.join(out, "lines"), os.path.join(out, "quarantine"))
    return spark.read.parquet(lines_path)


def campaign_reference_ingest(spark: SparkSession, base: str) -> DataFrame:
    """One typed row per campaign, written as a Parquet table and read back."""
    path = os.path.join(fresh_output_dir(spark, "campaigns"), "campaigns")
    RetailAnalyses(spark, base).campaigns.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def result_table_export(spark: SparkSession, base: str) -> DataFrame:
    """Export the scope table as headered CSV and return it as read back (checked equal)."""
    scope = RetailAnalyses(spark, base).analysis_scope.persist()
    back = export_and_verify(scope, os.path.join(fresh_output_dir(spark, "export"), "analysis_scope"))
    scope.unpersist()
    return back


def raw_input_quality_report(spark: SparkSession, base: str) -> DataFrame:
    report = quality.raw_input_quality_report(RetailTables(spark, base))
    path = write_table(report, os.path.join(fresh_output_dir(spark, "quality"), "raw_input_quality"), "parquet",
                       order=[F.col("table_name"), F.col("check_name")])
    return spark.read.parquet(path)


def late_line_audit(spark: SparkSession, base: str) -> DataFrame:
    raw = RetailTables(spark, base).raw("transaction_data")
    ordered = audit.with_arrival_order(raw)
    lines = ordered.select("source_file", "row_index", F.col("household_key").cast("bigint").alias("household_key"),
                           F.col("BASKET_ID").cast("bigint").alias("basket_id"), F.col("DAY").cast("int").alias("day"),
                           F.col("PRODUCT_ID").cast("bigint").alias("product_id"))
    return audit.late_line_audit(lines)


# ---- approximate variants ---------------------------------------------------
def top_commodities_approx(spark: SparkSession, base: str) -> DataFrame:
    return approx.top_commodities_approx(RetailAnalyses(spark, base).commodity_lines)


def scope_distinct_approx(spark: SparkSession, base: str) -> DataFrame:
    return approx.scope_distinct_approx(RetailAnalyses(spark, base).lines)


def segment_median_approx(spark: SparkSession, base: str) -> DataFrame:
    ra = RetailAnalyses(spark, base)
    return approx.segment_median_approx(ra.household_rfm_metrics, ra.household_rfm_segments)


def frequent_pairs_approx(spark: SparkSession, base: str) -> DataFrame:
    return approx.frequent_pairs_approx(RetailAnalyses(spark, base).commodity_lines)


def range_reach_approx(spark: SparkSession, base: str) -> DataFrame:
    """Store one summary per week, then answer every range of weeks from the summaries alone."""
    path = fresh_output_dir(spark, "weekly_reach")
    reach.weekly_reach(RetailAnalyses(spark, base).lines).write.parquet(path)
    return reach.range_reach(spark.read.parquet(path))


# ---- streaming --------------------------------------------------------------
def streaming_line_ingest(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_output_dir(spark, "stream_ingest")
    streams.start_line_ingest(spark, table_path(base, "transaction_data"), out)
    return streams.ingested_lines(spark, out)


def streaming_daily_sales(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_output_dir(spark, "stream_daily")
    streams.start_daily_sales(spark, table_path(base, "transaction_data"), out)
    return streams.daily_sales(spark, out)


def streaming_redemption_history(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_output_dir(spark, "stream_redemptions")
    streams.start_redemption_pairs(spark, table_path(base, "coupon_redempt"), out)
    return streams.household_redemption_history(spark, out)


def streaming_campaign_redemptions(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_output_dir(spark, "stream_campaigns")
    streams.start_redemption_pairs(spark, table_path(base, "coupon_redempt"), out)
    return streams.campaign_redemptions(spark, out)


def streaming_question_routing(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_output_dir(spark, "stream_questions")
    streams.start_question_routing(spark, table_path(base, "analyst_questions"), out)
    return streams.routed_questions(spark, out)


def streaming_lapse_alerts(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_output_dir(spark, "stream_lapses")
    lapses.start_lapse_alerts(spark, table_path(base, "transaction_data"), out)
    return lapses.lapse_alerts(spark, out)


def household_metrics_upsert(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_output_dir(spark, "household_upsert")
    streams.start_household_metrics_upsert(spark, table_path(base, "transaction_data"), out)
    return streams.household_metrics_table(spark, out)


def segment_refresh_upsert(spark: SparkSession, base: str, days_between: int = 30) -> DataFrame:
    """The segment table after two refreshes, the first from the lines of ``days_between`` days before the last day.

    The second refresh takes all lines and rewrites only the households whose scores or segment changed.
    Those that moved to another segment are stored as ``moved`` beside the table.
    """
    out = fresh_output_dir(spark, "segment_refresh")
    lines = RetailTables(spark, base).lines()
    refresh_segments(spark, segments_of(lines_until(lines, days_between)), os.path.join(out, "segments"), epoch=0)
    current, moved = refresh_segments(spark, segments_of(lines), os.path.join(out, "segments"), epoch=1)
    write_table(moved, os.path.join(out, "moved"), "parquet")
    return current
