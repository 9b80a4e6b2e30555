"""Structured Streaming jobs over the line, redemption and question tables.

Every job reads its table with ``readStream`` (file source, so new files
dropped into the folder are picked up), keeps its progress in a checkpoint
folder, and can be stopped and restarted at any point:

* ingest and question routing append through the file sink, which commits
  each file exactly once;
* daily sales store the basket sums of each micro-batch by day, without a
  state store, and rewrite only the days that the batch touched;
* redemptions keep one row per (campaign, household) in Spark's state store,
  emit changed keys in update mode, and record them in a ``Changelog``; the
  coarse result is a batch roll-up of the current keyed table, which keeps
  exact distinct counts without unbounded per-key sets;
* the household metrics upsert merges each micro-batch into the table by
  household, rewriting only the households the batch touched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislelens.operators.questions import topic_expr
from aislelens.sources.ingest import has_line_keys, typed_lines
from aislelens.sources.tables import select_by_name, struct_of
from aislelens.streaming.changelog import Changelog, hadoop_is_file


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table: a folder of files, or a single file (watched by name)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if hadoop_is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _start(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _run(queries: list[StreamingQuery], once: bool) -> None:
    if once:
        for q in queries:
            q.awaitTermination()


def run_to_checkpoint(writer, checkpoint: str, once: bool) -> StreamingQuery:
    """Start a query that keeps its progress in ``checkpoint``; with ``once``, wait until it has read what is there."""
    query = _start(writer, checkpoint, once)
    _run([query], once)
    return query


# ---- ingest -----------------------------------------------------------------
def start_line_ingest(spark: SparkSession, source: str, out_dir: str, once: bool = True) -> list[StreamingQuery]:
    """Append typed lines to ``out_dir/lines`` and keyless ones to ``out_dir/quarantine``.

    Two file-sink queries over the same source with complementary filters:
    each input line lands in exactly one output, exactly once.
    """
    typed = typed_lines(read_stream(spark, source)).withColumn("_keyed", F.coalesce(has_line_keys(), F.lit(False)))
    accepted = typed.filter("_keyed").drop("_keyed")
    quarantined = typed.filter(~F.col("_keyed")).drop("_keyed")
    queries = [
        _start(accepted.writeStream.format("parquet").option("path", os.path.join(out_dir, "lines")),
               os.path.join(out_dir, "_checkpoints", "lines"), once),
        _start(quarantined.writeStream.format("parquet").option("path", os.path.join(out_dir, "quarantine")),
               os.path.join(out_dir, "_checkpoints", "quarantine"), once),
    ]
    _run(queries, once)
    return queries


def ingested_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "lines"))


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "quarantine"))


# ---- question routing -------------------------------------------------------
def start_question_routing(spark: SparkSession, source: str, out_dir: str, once: bool = True) -> StreamingQuery:
    routed = select_by_name(read_stream(spark, source), "analyst_questions").select(
        "question_id", topic_expr("question").alias("topic"))
    q = _start(routed.writeStream.format("parquet").option("path", os.path.join(out_dir, "routed")),
               os.path.join(out_dir, "_checkpoints", "routed"), once)
    _run([q], once)
    return q


def routed_questions(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "routed"))


# ---- running aggregates through keyed state ----------------------------------
DAY_BASKET_SCHEMA = struct_of(
    "day int, basket_id bigint, household_key bigint, lines bigint, sales decimal(28,2), coupon_lines bigint, epoch bigint, "
    "span int")
# Days that share a folder of stored basket sums.
SPAN_DAYS = 60
DAILY_SCHEMA = struct_of(
    "day int, lines bigint, baskets bigint, households bigint, sales decimal(28,2), coupon_lines bigint")
REDEMPTION_PAIR_SCHEMA = struct_of(
    "campaign int, household_key bigint, redemptions bigint, coded_redemptions bigint, first_day int, last_day int")


def _keyed_state_query(stream_agg: DataFrame, log: Changelog, checkpoint: str, once: bool) -> StreamingQuery:
    q = _start(stream_agg.writeStream.outputMode("update").foreachBatch(log.write), checkpoint, once)
    _run([q], once)
    return q


def _daily_table(spark: SparkSession, out_dir: str) -> Changelog:
    return Changelog(spark, os.path.join(out_dir, "daily"), ["day"], DAILY_SCHEMA)


def merge_daily_batch(spark: SparkSession, batch_lines: DataFrame, epoch: int, out_dir: str) -> None:
    """Add one batch of typed lines to the daily table; only the spans of days it holds are read.

    The batch's sums per basket are stored first, in a folder for each span of days, so that a basket or
    household that comes back in a later batch still counts once. A replayed batch overwrites its own folders.
    """
    parts = os.path.join(out_dir, "day_baskets")
    coupon = (F.col("coupon_disc") != 0) | (F.col("coupon_match_disc") != 0)
    own = os.path.join(parts, f"epoch={epoch}")
    (batch_lines.groupBy("day", "basket_id", "household_key").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales_value").cast("decimal(28,2)").alias("sales"),
        F.count_if(coupon).alias("coupon_lines"), F.floor(F.col("day") / SPAN_DAYS).cast("int").alias("span"))
     .hint("rebalance", "span").write.mode("overwrite").partitionBy("span").parquet(own))
    stored = spark.read.schema(DAY_BASKET_SCHEMA).option("basePath", parts).parquet(parts).where(F.col("epoch") <= epoch)
    held = {r.day: r.span for r in stored.where(F.col("epoch") == epoch).select("day", "span").distinct().collect()}
    days, spans = ([v for v in values if v is not None] for values in (held, set(held.values())))
    touched = F.col("span").isin(spans) & F.col("day").isin(days)
    if None in held:
        touched |= F.col("span").isNull()
    _daily_table(spark, out_dir).write(stored.where(touched).groupBy("day").agg(
        F.sum("lines").alias("lines"), F.count_distinct("basket_id").alias("baskets"),
        F.count_distinct("household_key").alias("households"), F.sum("sales").alias("sales"),
        F.sum("coupon_lines").alias("coupon_lines")), epoch)


def start_daily_sales(spark: SparkSession, source: str, out_dir: str, once: bool = True) -> StreamingQuery:
    """Keep the daily table current as lines arrive; late lines still count for their day."""
    def merge(batch: DataFrame, epoch: int) -> None:
        merge_daily_batch(spark, batch, epoch, out_dir)

    lines = typed_lines(read_stream(spark, source))
    q = _start(lines.writeStream.foreachBatch(merge), os.path.join(out_dir, "_checkpoints", "daily"), once)
    _run([q], once)
    return q


def daily_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per day: lines, distinct baskets and households, sales and coupon lines so far."""
    return _daily_table(spark, out_dir).current()


def start_redemption_pairs(spark: SparkSession, source: str, out_dir: str, once: bool = True) -> StreamingQuery:
    """Keep per-(campaign, household) redemption counts and day range current."""
    red = select_by_name(read_stream(spark, source), "coupon_redempt").filter(
        F.col("household_key").isNotNull())
    keyed = red.groupBy("campaign", "household_key").agg(
        F.count(F.lit(1)).alias("redemptions"), F.count("coupon_upc").alias("coded_redemptions"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    log = Changelog(spark, os.path.join(out_dir, "redemption_pairs"), ["campaign", "household_key"],
                    REDEMPTION_PAIR_SCHEMA)
    return _keyed_state_query(keyed, log, os.path.join(out_dir, "_checkpoints", "redemptions"), once)


def _redemption_pairs(spark: SparkSession, out_dir: str) -> DataFrame:
    return Changelog(spark, os.path.join(out_dir, "redemption_pairs"), ["campaign", "household_key"],
                     REDEMPTION_PAIR_SCHEMA).current()


def household_redemption_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per household: first and last redemption day, coded redemptions, campaigns, user flag."""
    pairs = _redemption_pairs(spark, out_dir)
    return (pairs.groupBy("household_key").agg(
        F.min("first_day").cast("int").alias("first_coupon_day"),
        F.max("last_day").cast("int").alias("last_coupon_day"),
        F.sum("coded_redemptions").cast("bigint").alias("coupon_redemptions"),
        F.count_distinct("campaign").alias("redeemed_campaigns"))
        .withColumn("coupon_user_flag", F.col("coupon_redemptions") > 0))


def campaign_redemptions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per campaign: redemptions, coded redemptions, redeeming households, day range."""
    pairs = _redemption_pairs(spark, out_dir)
    return pairs.groupBy("campaign").agg(
        F.sum("redemptions").cast("bigint").alias("redemptions"),
        F.sum("coded_redemptions").cast("bigint").alias("coded_redemptions"),
        F.count(F.lit(1)).alias("households"),
        F.min("first_day").cast("int").alias("first_day"),
        F.max("last_day").cast("int").alias("last_day"))


# ---- household metrics upsert -----------------------------------------------
BASKET_TOTALS_SCHEMA = struct_of(
    "household_key bigint, basket_id bigint, first_day int, last_day int, monetary_sales decimal(28,2), "
    "units bigint, retail_disc decimal(28,2), coupon_disc decimal(28,2), coupon_match_disc decimal(28,2)")
HOUSEHOLD_METRICS_SCHEMA = struct_of(
    "household_key bigint, first_day int, last_day int, frequency_baskets bigint, monetary_sales decimal(28,2), "
    "units bigint, retail_disc decimal(28,2), coupon_disc decimal(28,2), coupon_match_disc decimal(28,2)")
_SUMS = ["monetary_sales", "units", "retail_disc", "coupon_disc", "coupon_match_disc"]


def _basket_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("household_key", "basket_id").agg(
        F.min("day").cast("int").alias("first_day"), F.max("day").cast("int").alias("last_day"),
        F.sum("sales_value").cast("decimal(28,2)").alias("monetary_sales"),
        F.sum("quantity").cast("bigint").alias("units"),
        *[F.sum(c).cast("decimal(28,2)").alias(c) for c in ["retail_disc", "coupon_disc", "coupon_match_disc"]])


def merge_line_batch(spark: SparkSession, batch_lines: DataFrame, epoch: int, out_dir: str) -> None:
    """Merge one batch of typed lines into the basket and household tables by key.

    A basket split across batches is combined with its earlier part, so it
    counts once. Only households present in the batch get new rows.
    """
    baskets = Changelog(spark, os.path.join(out_dir, "baskets"), ["household_key", "basket_id"],
                        BASKET_TOTALS_SCHEMA)
    households = Changelog(spark, os.path.join(out_dir, "households"), ["household_key"],
                           HOUSEHOLD_METRICS_SCHEMA)
    fresh = _basket_totals(batch_lines).persist()
    touched = fresh.select("household_key").distinct()
    earlier = baskets.current(before_epoch=epoch).join(touched, "household_key", "left_semi")
    combined = earlier.unionByName(fresh).groupBy("household_key", "basket_id").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
        *[F.sum(c).alias(c) for c in _SUMS])
    changed = combined.join(fresh.select("household_key", "basket_id"), ["household_key", "basket_id"], "left_semi")
    baskets.write(changed, epoch)
    all_baskets = earlier.join(changed.select("household_key", "basket_id"), ["household_key", "basket_id"],
                               "left_anti").unionByName(baskets.changes(epoch))
    rolled = all_baskets.groupBy("household_key").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
        F.count(F.lit(1)).alias("frequency_baskets"), *[F.sum(c).alias(c) for c in _SUMS])
    households.write(rolled.select(*[F.col(f.name).cast(f.dataType) for f in HOUSEHOLD_METRICS_SCHEMA.fields]),
                     epoch)
    fresh.unpersist()


def compact_household_metrics(spark: SparkSession, out_dir: str, epoch: int) -> None:
    """Snapshot the tables of the household upsert as of batch ``epoch``, which must be complete.

    A maintenance job to run apart from the stream: batches themselves write only the households they touch.
    """
    for name, keys, schema in (("baskets", ["household_key", "basket_id"], BASKET_TOTALS_SCHEMA),
                               ("households", ["household_key"], HOUSEHOLD_METRICS_SCHEMA)):
        Changelog(spark, os.path.join(out_dir, name), keys, schema).compact(epoch)


def start_household_metrics_upsert(spark: SparkSession, source: str, out_dir: str, once: bool = True,
                                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    lines = typed_lines(read_stream(spark, source, max_files_per_trigger)).filter(has_line_keys())

    def merge(batch: DataFrame, epoch: int) -> None:
        merge_line_batch(spark, batch, epoch, out_dir)

    q = _start(lines.writeStream.foreachBatch(merge), os.path.join(out_dir, "_checkpoints", "upsert"), once)
    _run([q], once)
    return q


def household_metrics_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return Changelog(spark, os.path.join(out_dir, "households"), ["household_key"],
                     HOUSEHOLD_METRICS_SCHEMA).current()
