"""Late-arriving lines: lines whose day is well behind days already seen in arrival order.

Arrival order is (file, row position in file), read from the Parquet scan's
hidden ``_metadata`` columns. The running maximum of earlier days is computed
in fixed-size chunks of arrival order: a prefix maximum over the small chunk
table, then a running maximum inside each chunk, so no single task sees the
whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK_ROWS = 1 << 20


def with_arrival_order(raw: DataFrame) -> DataFrame:
    """Add ``source_file`` and ``row_index`` (position within that file) to a Parquet scan."""
    return raw.select("*", F.col("_metadata.file_path").alias("source_file"),
                      F.col("_metadata.row_index").alias("row_index"))


def late_line_audit(lines_in_order: DataFrame, lateness_days: int = 14,
                    chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Lines whose day is more than ``lateness_days`` before the latest day seen earlier.

    ``lines_in_order`` needs source_file, row_index, household_key, basket_id,
    day and product_id.
    """
    chunked = lines_in_order.withColumn("_chunk", F.floor(F.col("row_index") / chunk_rows))
    chunk_max = chunked.groupBy("source_file", "_chunk").agg(F.max("day").alias("_chunk_max"))
    # The chunk table has (lines / chunk_rows) rows; a global running maximum over it is small.
    before = Window.orderBy("source_file", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = chunk_max.select("source_file", "_chunk", F.max("_chunk_max").over(before).alias("_prior_max"))
    inside = Window.partitionBy("source_file", "_chunk").orderBy("row_index").rowsBetween(
        Window.unboundedPreceding, -1)
    seen = (chunked.join(prefix, ["source_file", "_chunk"])
            .withColumn("max_day_seen", F.greatest(F.col("_prior_max"), F.max("day").over(inside))))
    return (seen.filter(F.col("day") < F.col("max_day_seen") - lateness_days)
            .select("source_file", "row_index", "household_key", "basket_id", "day", "product_id",
                    F.col("max_day_seen").cast("int").alias("max_day_seen"),
                    (F.col("max_day_seen") - F.col("day")).cast("int").alias("days_behind")))
