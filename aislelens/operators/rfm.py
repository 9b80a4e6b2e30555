"""Recency, frequency and monetary (RFM) segmentation of households.

The plan shuffles the line table once, on household, for the household
aggregate; every later step works on the much smaller household table.
Scores come from exact global ranks (see ``functions.ranking``), never from
an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislelens.functions.expressions import half_even, null_div
from aislelens.functions.ranking import exact_medians, exact_rank, quintile_score, stable_input
from aislelens.sources.tables import DEMOGRAPHIC_ATTRIBUTES

SEGMENTS = [
    "Champions", "Loyal Customers", "Potential Loyalists", "New or Recent",
    "Big Spenders", "At Risk High Value", "Hibernating", "Needs Attention",
]


def analysis_scope(lines: DataFrame, trips: DataFrame | None = None) -> DataFrame:
    """One row: distinct households, baskets and products, day range and total sales.

    ``trips`` may carry the ``household_trips`` of the lines.
    """
    # Several distinct counts in one aggregate copy each row, so lines are reduced to one row per basket first.
    per_basket = (lines if trips is None else trips).groupBy("household_key", "basket_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("sales_value").alias("sales"))
    totals = per_basket.agg(
        F.count_distinct("household_key").alias("households"),
        F.count_distinct("basket_id").alias("baskets"),
        F.min("first_day").cast("int").alias("min_day"),
        F.max("last_day").cast("int").alias("max_day"),
        F.sum("sales").cast("decimal(28,2)").alias("total_sales"))
    products = lines.agg(F.count_distinct("product_id").alias("products_purchased"))
    return totals.crossJoin(products).select("households", "baskets", "products_purchased", "min_day", "max_day",
                                             "total_sales")


def household_rfm_metrics(lines: DataFrame) -> DataFrame:
    """Per household: day range, baskets, sales, units, discounts and derived ratios.

    One distinct aggregate next to plain sums: Spark combines lines map-side
    per (household, basket) and shuffles once, on household.
    """
    per_household = lines.groupBy("household_key").agg(
        F.min("day").cast("int").alias("first_day"),
        F.max("day").cast("int").alias("last_day"),
        F.count_distinct("basket_id").alias("frequency_baskets"),
        F.sum("sales_value").cast("decimal(28,2)").alias("monetary_sales"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("retail_disc").cast("decimal(28,2)").alias("retail_disc"),
        F.sum("coupon_disc").cast("decimal(28,2)").alias("coupon_disc"),
        F.sum("coupon_match_disc").cast("decimal(28,2)").alias("coupon_match_disc"))
    max_day = lines.agg(F.max("day").alias("_max_day"))  # one row
    total_disc = F.abs(F.col("retail_disc") + F.col("coupon_disc") + F.col("coupon_match_disc"))
    return (per_household.crossJoin(F.broadcast(max_day))
            .select(
                "household_key", "first_day", "last_day", "frequency_baskets", "monetary_sales",
                "units", "retail_disc", "coupon_disc", "coupon_match_disc",
                (F.col("_max_day") - F.col("last_day")).cast("int").alias("recency_days"),
                (F.col("last_day") - F.col("first_day") + 1).cast("int").alias("tenure_days"),
                null_div("monetary_sales", "frequency_baskets").alias("avg_basket_value"),
                total_disc.cast("decimal(28,2)").alias("total_discount_abs"),
                null_div(total_disc, "monetary_sales").alias("discount_to_sales")))


def rfm_quintile_scores(metrics: DataFrame) -> DataFrame:
    """Equal-count 1-5 scores for recency (fewer days is better), frequency and sales."""
    base = stable_input(metrics.select("household_key", "recency_days", "frequency_baskets", "monetary_sales"))
    specs = [("r", "recency_days", False), ("f", "frequency_baskets", True), ("m", "monetary_sales", True)]
    scored = base
    for letter, column, ascending in specs:
        ranked = exact_rank(base, ["household_key"], [(column, ascending)],
                            rank_col=f"_{letter}_rank", size_col=f"_{letter}_n", input_is_stable=True)
        scored = scored.join(ranked, "household_key")
    scored = scored.select(
        "household_key", "recency_days", "frequency_baskets", "monetary_sales",
        *[quintile_score(f"_{x}_rank", f"_{x}_n").alias(f"{x}_score") for x in "rfm"])
    return scored.withColumn("rfm_code", F.concat(*[F.col(f"{x}_score").cast("string") for x in "rfm"]))


def segment_expr(r="r_score", f="f_score", m="m_score"):
    """The eight segment rules; the first rule that matches wins."""
    r, f, m = F.col(r), F.col(f), F.col(m)
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
            .when((r >= 3) & (f >= 4), "Loyal Customers")
            .when((r >= 4) & f.isin(2, 3), "Potential Loyalists")
            .when((r == 5) & (f <= 2), "New or Recent")
            .when((m == 5) & (f <= 3), "Big Spenders")
            .when((r <= 2) & ((f >= 4) | (m >= 4)), "At Risk High Value")
            .when((r <= 2) & (f <= 2), "Hibernating")
            .otherwise("Needs Attention"))


def household_rfm_segments(scores: DataFrame) -> DataFrame:
    """Each household's scores, code and one of the eight segments."""
    return scores.select("household_key", "r_score", "f_score", "m_score", "rfm_code",
                         segment_expr().alias("segment"))


def one_demographic_row(demographics: DataFrame) -> DataFrame:
    """One attribute row per household: the smallest tuple of the seven attributes."""
    smallest = F.min(F.struct(*DEMOGRAPHIC_ATTRIBUTES)).alias("_attrs")
    return (demographics.filter(F.col("household_key").isNotNull())
            .groupBy("household_key").agg(smallest)
            .select("household_key", *[F.col(f"_attrs.{a}").alias(a) for a in DEMOGRAPHIC_ATTRIBUTES]))


def household_profiles(segments: DataFrame, demographics: DataFrame) -> DataFrame:
    """Segmented households with demographics attached; households without any keep nulls."""
    return (segments.select("household_key", "segment")
            .join(one_demographic_row(demographics), "household_key", "left")
            .select("household_key", "segment", *DEMOGRAPHIC_ATTRIBUTES))


def segment_summary(metrics: DataFrame, segments: DataFrame) -> DataFrame:
    """Per segment: size, means, exact medians, totals, ratios and household share."""
    joined = metrics.join(segments.select("household_key", "segment"), "household_key")
    means = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("households"),
        F.avg(F.col("recency_days").cast("double")).alias("avg_recency_days"),
        F.avg(F.col("frequency_baskets").cast("double")).alias("avg_frequency_baskets"),
        F.avg(F.col("monetary_sales").cast("double")).alias("avg_monetary_sales"),
        F.sum("monetary_sales").cast("double").alias("total_sales"),
        F.avg("avg_basket_value").alias("avg_basket_value"),
        F.avg("discount_to_sales").alias("avg_discount_to_sales"))
    medians = exact_medians(joined, "household_key", "segment",
                            ["recency_days", "frequency_baskets", "monetary_sales"])
    share = 100.0 * F.col("households") / F.sum("households").over(Window.partitionBy())
    return (means.join(medians, "segment", "left")
            .select("segment", "households",
                    "avg_recency_days", F.col("median_recency_days"),
                    "avg_frequency_baskets", F.col("median_frequency_baskets"),
                    "avg_monetary_sales", F.col("median_monetary_sales"),
                    "total_sales", "avg_basket_value", "avg_discount_to_sales",
                    share.alias("household_share_pct")))


def segment_demographics(profiles: DataFrame, attributes: list[str] | None = None,
                         top_n: int = 3) -> DataFrame:
    """Per segment and attribute: the commonest values and their percent of the segment.

    A null value counts as ``Unknown``. Counting happens per (segment,
    attribute, value) with map-side combining, so only the small count table
    reaches the ranking window.
    """
    attributes = attributes or DEMOGRAPHIC_ATTRIBUTES
    stacked = profiles.select(
        "segment",
        F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"),
                                     F.coalesce(F.col(a), F.lit("Unknown")).alias("value"))
                            for a in attributes])).alias("_kv"))
    counts = (stacked.groupBy("segment", F.col("_kv.attribute").alias("attribute"),
                              F.col("_kv.value").alias("value"))
              .agg(F.count(F.lit(1)).alias("households")))
    sizes = profiles.groupBy("segment").agg(F.count(F.lit(1)).alias("_segment_households"))
    by_count = Window.partitionBy("segment", "attribute").orderBy(F.col("households").desc(), F.col("value"))
    return (counts.withColumn("rank", F.row_number().over(by_count))
            .filter(F.col("rank") <= top_n)
            .join(sizes, "segment")
            .select("segment", "attribute", F.col("rank").cast("int"), "value", "households",
                    half_even(100.0 * F.col("households") / F.col("_segment_households"), 1).alias("pct")))


def _json_entry(e):
    quoted = F.to_json(F.array(e["value"]))  # '["value"]' with JSON escaping
    return F.concat(quoted.substr(F.lit(2), F.length(quoted) - 2), F.lit(": "), e["pct"].cast("string"))


def distribution_text(demographics_top: DataFrame) -> DataFrame:
    """Per segment, one JSON object text per attribute, ``{"value": pct, ...}`` in rank order."""
    entries = demographics_top.groupBy("segment", "attribute").agg(
        F.sort_array(F.collect_list(F.struct("rank", "value", "pct"))).alias("_entries"))
    rendered = entries.select(
        "segment", "attribute",
        F.concat(F.lit("{"), F.array_join(F.transform("_entries", _json_entry), ", "), F.lit("}")).alias("text"))
    return rendered.groupBy("segment").pivot("attribute", DEMOGRAPHIC_ATTRIBUTES).agg(F.first("text"))


def distribution_column(attribute: str) -> str:
    return f"top_{attribute}_distribution"


def rfm_segment_report(summary: DataFrame, demographics_top: DataFrame) -> DataFrame:
    """The segment table: summary rounded to 4 decimals plus top-3 demographic distributions."""
    dist = distribution_text(demographics_top)
    dist = dist.select("segment", *[F.col(a).alias(distribution_column(a)) for a in DEMOGRAPHIC_ATTRIBUTES])
    rounded = summary.select(*[half_even(f.name, 4).alias(f.name) if f.dataType.typeName() == "double"
                               else F.col(f.name) for f in summary.schema.fields])
    return (rounded.join(dist, "segment", "left")
            .orderBy(F.col("total_sales").desc(), F.col("households").desc(), F.col("segment")))
