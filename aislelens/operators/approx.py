"""Approximate variants for line tables too large for exact distinct counts or medians.

They use Spark's mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx`` for medians), which
combine map-side like any other aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislelens.operators.baskets import basket_pairs, itemsets

# Relative standard deviation of the distinct-count sketches: 0.5% keeps a 2%
# error bound four standard deviations away; 1% keeps 5% five away.
TOP_COMMODITY_RSD = 0.005
WEEKLY_RSD = 0.01
# Rank accuracy of the median summaries: error at most n / 10000.
MEDIAN_ACCURACY = 10000


def top_commodities_approx(commodity_lines_df: DataFrame, top_n_items: int = 120,
                           rsd: float = TOP_COMMODITY_RSD) -> DataFrame:
    """Top commodities by an approximate distinct basket count (no (basket, commodity) shuffle)."""
    counts = commodity_lines_df.groupBy("commodity").agg(
        F.approx_count_distinct("basket_id", rsd).alias("approx_baskets"))
    return counts.orderBy(F.col("approx_baskets").desc(), F.col("commodity")).limit(top_n_items)


def scope_distinct_approx(lines: DataFrame, rsd: float = WEEKLY_RSD) -> DataFrame:
    """Per week: exact lines and sales, approximate distinct households, baskets and products."""
    return lines.groupBy(F.col("week_no").cast("int").alias("week_no")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_value").cast("double").alias("sales"),
        F.approx_count_distinct("household_key", rsd).alias("approx_households"),
        F.approx_count_distinct("basket_id", rsd).alias("approx_baskets"),
        F.approx_count_distinct("product_id", rsd).alias("approx_products"))


def segment_median_approx(metrics: DataFrame, segments: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Per segment: exact size and approximate medians of recency, frequency and sales."""
    joined = metrics.join(segments.select("household_key", "segment"), "household_key")
    return joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("households"),
        *[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"approx_median_{c}")
          for c in ["recency_days", "frequency_baskets", "monetary_sales"]])


def frequent_pairs_approx(commodity_lines_df: DataFrame, min_pair_count: int = 75,
                          max_basket_items: int = 40) -> DataFrame:
    """Commodity pairs in at least ``min_pair_count`` baskets, over all commodities.

    Apriori pruning makes this cheap: a commodity in fewer than
    ``min_pair_count`` kept baskets cannot be in a frequent pair, so it is
    dropped from the item sets before pairs are expanded. Pair counts are
    then exact (zero error, inside any error bound), and the pair key space
    is bounded by the commodity vocabulary.
    """
    sets = itemsets(commodity_lines_df, 2, max_basket_items)
    total = sets.agg(F.count(F.lit(1)).alias("basket_count"))
    item_counts = sets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    frequent = item_counts.filter(F.col("n") >= min_pair_count).select("item")
    frequent_arr = frequent.agg(F.collect_set("item").alias("_frequent"))  # one row, bounded by the vocabulary
    pruned = (sets.crossJoin(F.broadcast(frequent_arr))
              .select("basket_id", F.array_sort(F.array_intersect("items", "_frequent")).alias("items"))
              .filter(F.size("items") >= 2))
    pairs = basket_pairs(pruned).groupBy("item_a", "item_b").agg(
        F.count(F.lit(1)).alias("approx_pair_basket_count"))
    return (pairs.filter(F.col("approx_pair_basket_count") >= min_pair_count)
            .crossJoin(F.broadcast(total))
            .select("item_a", "item_b", "approx_pair_basket_count", "basket_count"))
