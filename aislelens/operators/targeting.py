"""Campaign targeting: the promotion difference in differences within each RFM segment.

It reuses the promotion plan with ``segment`` as an extra grouping key: the
promoted lines are reduced to (campaign, period, household, basket), tagged
with the household's segment and cohort, and aggregated once for all
(segment, campaign) cells. No households x campaigns table is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislelens.functions.expressions import safe_div
from aislelens.operators.promotion import (
    cohort_aggregates, cohort_grid, did_columns, fill_cells, label_cohort, lift_expr, opportunity_flag,
    redeemers, round_doubles, totals_for,
)

KEYS = ["segment", "campaign"]


def segment_campaign_cohorts(segments: DataFrame, windows: DataFrame, exposures: DataFrame,
                             coupon_products: DataFrame, min_exposed_households: int = 15) -> DataFrame:
    """Per (segment, campaign): segment size, exposed and control households.

    Kept when at least ``min_exposed_households`` are exposed and the control
    group is not empty; only campaigns with promoted products count.
    """
    products = coupon_products.groupBy("campaign").agg(F.count(F.lit(1)).alias("campaign_products"))
    campaigns = windows.select("campaign").join(products, "campaign")
    seg = segments.select("household_key", "segment")
    sizes = seg.groupBy("segment").agg(F.count(F.lit(1)).alias("segment_households"))
    exposed = (exposures.join(seg, "household_key")
               .groupBy("segment", "campaign").agg(F.count(F.lit(1)).alias("exposed_households")))
    cells = exposed.join(campaigns, "campaign").join(sizes, "segment")
    return (cells.select("segment", "campaign", "segment_households", "exposed_households",
                         (F.col("segment_households") - F.col("exposed_households")).alias("control_households"),
                         "campaign_products")
            .filter((F.col("exposed_households") >= min_exposed_households) & (F.col("control_households") > 0)))


def segment_campaign_incrementality(lines: DataFrame, segments: DataFrame, windows: DataFrame,
                                    cohorts: DataFrame, exposures: DataFrame, coupon_products: DataFrame,
                                    redemptions: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Per (segment, campaign): DiD per household, lift, buyer rates and redemption rate.

    ``totals`` may carry precomputed ``basket_period_totals`` of all campaigns.
    """
    seg = segments.select("household_key", "segment")
    totals = totals_for(lines, windows, coupon_products, cohorts, totals).join(seg, "household_key")
    labelled = label_cohort(totals, exposures)
    aggregates = cohort_aggregates(labelled, KEYS)
    metrics = fill_cells(cohort_grid(cohorts, KEYS), aggregates, KEYS)
    cells = did_columns(metrics, KEYS)

    exposed_in_segment = exposures.join(seg, "household_key")
    redeeming = (redeemers(redemptions).join(exposed_in_segment, ["campaign", "household_key"])
                 .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_redeeming")))
    joined = (cells.join(cohorts.select(*KEYS, "exposed_households"), KEYS)
              .join(windows.select("campaign", "promotion_type", "pre_scale"), "campaign")
              .join(redeeming, KEYS, "left"))
    t0 = F.col("t_pre") * F.col("pre_scale")
    c0 = F.col("c_pre") * F.col("pre_scale")
    did = F.col("t") - t0 - (F.col("c") - c0)
    return joined.select(
        "segment", "campaign", "promotion_type",
        F.col("t").alias("treatment_revenue_per_household"),
        F.col("c").alias("control_revenue_per_household"),
        t0.alias("treatment_pre_revenue_per_household_scaled"),
        c0.alias("control_pre_revenue_per_household_scaled"),
        "treatment_buyer_rate", "control_buyer_rate",
        lift_expr("t", "c").alias("lift_pct"),
        did.alias("incremental_per_household"),
        (did * F.col("exposed_households")).alias("estimated_incremental_revenue"),
        safe_div(F.coalesce("_redeeming", F.lit(0)), "exposed_households").alias("coupon_redemption_rate"))


def recommendation_columns(df: DataFrame) -> list:
    flag = opportunity_flag("estimated_incremental_revenue")
    strength = (F.when(flag & (F.col("lift_pct") > 20) & (F.col("coupon_redemption_rate") > 0), F.lit("High"))
                .when(flag, F.lit("Medium")).otherwise(F.lit("Low")))
    text = F.when(flag, F.format_string("Target %s with %s style offers", "segment", "promotion_type")).otherwise(
        F.format_string("Do not prioritize %s for %s style offers", "segment", "promotion_type"))
    return [flag.alias("targeting_opportunity_flag"), strength.alias("recommendation_strength"),
            text.alias("targeting_recommendation")]


def targeting_recommendations(incrementality: DataFrame) -> DataFrame:
    """Per (segment, campaign): opportunity flag, strength and recommendation text."""
    return incrementality.select("segment", "campaign", "estimated_incremental_revenue", "lift_pct",
                                 *recommendation_columns(incrementality))


TARGETING_COLUMNS = [
    "segment", "campaign", "promotion_type", "segment_households", "exposed_households",
    "control_households", "campaign_products", "treatment_revenue_per_household",
    "control_revenue_per_household", "treatment_pre_revenue_per_household_scaled",
    "control_pre_revenue_per_household_scaled", "treatment_buyer_rate", "control_buyer_rate",
    "lift_pct", "incremental_per_household", "estimated_incremental_revenue", "coupon_redemption_rate",
    "targeting_opportunity_flag", "recommendation_strength", "targeting_recommendation",
]


def targeting_table(cohorts: DataFrame, incrementality: DataFrame, recommendations: DataFrame) -> DataFrame:
    """The segment x campaign table, unrounded."""
    joined = (cohorts.join(incrementality, KEYS)
              .join(recommendations.select(*KEYS, "targeting_opportunity_flag", "recommendation_strength",
                                           "targeting_recommendation"), KEYS))
    return joined.select(*TARGETING_COLUMNS)


def targeting_order() -> list:
    return [F.col("targeting_opportunity_flag").desc(), F.col("estimated_incremental_revenue").desc(),
            F.col("lift_pct").desc(), F.col("segment"), F.col("campaign")]


def targeting_report(table: DataFrame) -> DataFrame:
    """The rounded targeting table: flagged cells first, then by revenue and lift."""
    return round_doubles(table).orderBy(*targeting_order())


def targeting_revenue_by_segment(recommendations: DataFrame) -> DataFrame:
    """Per segment: cells, flagged cells, and estimated revenue over all and flagged cells."""
    flagged = F.col("targeting_opportunity_flag")
    return recommendations.groupBy("segment").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(flagged).alias("flagged_cells"),
        F.sum("estimated_incremental_revenue").alias("estimated_incremental_revenue"),
        F.coalesce(F.sum(F.when(flagged, F.col("estimated_incremental_revenue"))), F.lit(0.0))
        .alias("flagged_revenue"))
