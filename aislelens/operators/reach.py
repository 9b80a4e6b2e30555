"""How many different households, baskets and products any range of weeks reached, from stored sketches.

Each week keeps one mergeable sketch (HyperLogLog) per kind of key. The sketch of a range
is the union of its weeks' sketches, so lines are read once, when their week is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2 ** 14 registers: a standard error of about 0.8%, so 5% is six of them away.
SKETCH_BITS = 14
KEYS = {"households": "household_key", "baskets": "basket_id", "products": "product_id"}


def weekly_reach(lines: DataFrame) -> DataFrame:
    """Per week: its lines and a sketch of its different households, baskets and products."""
    return lines.groupBy(F.col("week_no").cast("int").alias("week")).agg(
        F.count(F.lit(1)).alias("lines"), *[F.hll_sketch_agg(key, F.lit(SKETCH_BITS)).alias(name)
                                            for name, key in KEYS.items()])


def range_reach(weeks: DataFrame) -> DataFrame:
    """Every range of stored weeks with its lines and estimated reach.

    Returning households have lines in the range and before it: those of the range, plus those
    before it, less those of both together. Works on one row per pair of weeks, however many lines there are.
    """
    so_far = Window.orderBy("week")
    until = weeks.select("week", F.hll_sketch_estimate(F.hll_union_agg("households").over(so_far)).alias("until"))
    until = until.withColumn("before", F.lag("until").over(so_far))
    starts = weeks.select(F.col("week").alias("from_week"))
    growing = Window.partitionBy("from_week").orderBy("week")
    ranges = starts.join(weeks, F.col("from_week") <= F.col("week")).select(
        "from_week", "week", F.sum("lines").over(growing).alias("lines"),
        *[F.hll_sketch_estimate(F.hll_union_agg(name).over(growing)).alias(f"approx_{name}") for name in KEYS])
    both = F.col("approx_households") + F.col("before") - F.col("until")
    return (ranges.join(until.select("week", "until"), "week")
            .join(until.select(F.col("week").alias("from_week"), "before"), "from_week")
            .select("from_week", F.col("week").alias("to_week"), "lines", *[f"approx_{name}" for name in KEYS],
                    F.greatest(F.coalesce(both, F.lit(0)), F.lit(0)).cast("bigint").alias("approx_returning_households")))
