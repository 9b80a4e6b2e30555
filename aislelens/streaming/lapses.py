"""Alerts for households that stay away longer than ever before, raised while lines arrive.

The stream's clock is the latest purchase day of anyone. A household's alert is due when the
clock passes its longest gap so far, whether or not it has new lines. Each micro-batch stores
its purchase days, and looks again only at households that bought in it or whose next alert
has become due. For those, all alerts are drawn up anew from their purchase days, so lines that
arrive late correct or remove earlier alerts. ``raised_alerts`` has each alert in the batch that
raised it. A batch that runs again after a stop overwrites its own output and repeats nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructField, StructType

from aislelens.functions.ranking import stable_input
from aislelens.sources.ingest import has_line_keys, typed_lines
from aislelens.sources.tables import struct_of
from aislelens.streaming.changelog import Changelog
from aislelens.streaming.jobs import read_stream, run_to_checkpoint

ALERT = ["last_purchase_day", "longest_gap", "alert_day", "returned_day"]
OUTLOOK_SCHEMA = StructType([*struct_of("household_key bigint, next_alert_day int"), StructField(
    "alerts", ArrayType(struct_of(", ".join(f"{c} int" for c in ALERT))))])
VISIT_SCHEMA = struct_of("household_key bigint, day int, epoch bigint, bucket int")
# Folders that purchase days are dealt into by household, so that a batch reads those of its households only.
BUCKETS = 16


def _outlook(spark: SparkSession, out_dir: str) -> Changelog:
    return Changelog(spark, os.path.join(out_dir, "outlook"), ["household_key"], OUTLOOK_SCHEMA)


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("household_key"), F.lit(BUCKETS)).cast("int")


def household_alerts(visits: DataFrame, clock: int) -> DataFrame:
    """Per household: its alerts up to day ``clock`` by its distinct purchase days, and the day of the next one."""
    in_order = Window.partitionBy("household_key").orderBy("day")
    gaps = visits.select("household_key", "day", (F.col("day") - F.lag("day").over(in_order)).alias("gap"),
                         F.lead("day").over(in_order).alias("returned_day"))
    days = (gaps.withColumn("longest_gap", F.max("gap").over(in_order)).withColumnRenamed("day", "last_purchase_day")
            .withColumn("alert_day", F.col("last_purchase_day") + F.col("longest_gap") + 1))
    stayed_away = F.col("returned_day").isNull() | (F.col("returned_day") > F.col("alert_day"))
    due = F.col("alert_day") <= clock
    return days.groupBy("household_key").agg(
        F.max(F.when(F.col("returned_day").isNull() & ~due, F.col("alert_day"))).alias("next_alert_day"),
        F.array_sort(F.collect_list(F.when(stayed_away & due, F.struct(*ALERT)))).alias("alerts"))


def merge_visits(spark: SparkSession, lines: DataFrame, epoch: int, out_dir: str) -> None:
    """Add one batch of lines, and raise the alerts that it makes due."""
    stored = os.path.join(out_dir, "visits")
    own = os.path.join(stored, f"epoch={epoch}")
    (lines.select("household_key", "day").distinct().withColumn("bucket", _bucket()).hint("rebalance", "bucket")
     .write.mode("overwrite").partitionBy("bucket").parquet(own))
    visits = (spark.read.schema(VISIT_SCHEMA).option("basePath", stored).parquet(stored).where(F.col("epoch") <= epoch))
    clock = visits.agg(F.max("day")).first()[0]
    if clock is None:
        return
    outlook = _outlook(spark, out_dir)
    before = outlook.current(before_epoch=epoch)
    concerned = stable_input(visits.where(F.col("epoch") == epoch).select("household_key")
                             .union(before.where(F.col("next_alert_day") <= clock).select("household_key")).distinct())
    buckets = [r.bucket for r in concerned.select(_bucket().alias("bucket")).distinct().collect()]
    theirs = (visits.where(F.col("bucket").isin(buckets)).join(concerned, "household_key", "left_semi")
              .select("household_key", "day").distinct())
    outlook.write(household_alerts(theirs, clock), epoch)
    known = before.select("household_key", F.transform("alerts", lambda a: a["alert_day"]).alias("known"))
    new = F.filter("alerts", lambda a: ~F.array_contains(F.coalesce("known", F.array().cast("array<int>")), a["alert_day"]))
    (outlook.changes(epoch).join(known, "household_key", "left").select("household_key", F.explode(new).alias("alert"))
     .select("household_key", "alert.*").write.mode("overwrite").parquet(os.path.join(out_dir, "raised", f"epoch={epoch}")))


def start_lapse_alerts(spark: SparkSession, source: str, out_dir: str, once: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the alerts current as lines arrive in ``source``."""
    lines = typed_lines(read_stream(spark, source, max_files_per_trigger)).filter(has_line_keys())

    def merge(batch: DataFrame, epoch: int) -> None:
        merge_visits(spark, batch, epoch, out_dir)

    return run_to_checkpoint(lines.writeStream.foreachBatch(merge), os.path.join(out_dir, "_checkpoints", "lapses"), once)


def lapse_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts that hold by the lines seen so far; ``returned_day`` is null while the household stays away."""
    return (_outlook(spark, out_dir).current().select("household_key", F.explode("alerts").alias("alert"))
            .select("household_key", "alert.*"))


def raised_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every alert as it was raised, with the batch (``epoch``) that did so."""
    return spark.read.option("basePath", os.path.join(out_dir, "raised")).parquet(os.path.join(out_dir, "raised"))
