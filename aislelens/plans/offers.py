"""Jobs that prepare the next offers: whom to mail or win back, how soon coupons are used, what to sell to whom."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislelens.functions.ranking import stable_input
from aislelens.operators import baskets, lapse, promotion, retention
from aislelens.operators.promotion import round_doubles
from aislelens.operators.rfm import SEGMENTS
from aislelens.plans.context import RetailAnalyses
from aislelens.sources.export import fresh_output_dir, stored_table


def coupon_redemption_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per campaign and exposed household: days from the start of the campaign to its first redemption.

    Negative for a redemption before the start. Households that redeemed nothing have no row.
    """
    ra = RetailAnalyses(spark, base)
    starts = ra.campaign_windows.join(ra.campaign_cohorts.select("campaign"), "campaign").select("campaign", "start_day")
    first = ra.tables.redemptions().groupBy("campaign", "household_key").agg(
        F.min("day").cast("int").alias("first_redemption_day"))
    exposed = promotion.exposed_buyers(ra.tables.exposures(), ra.lines)
    return exposed.join(first, ["campaign", "household_key"]).join(starts, "campaign").select(
        "campaign", "household_key", "start_day", "first_redemption_day",
        (F.col("first_redemption_day") - F.col("start_day")).alias("lag_days"))


def campaign_mailing_list(spark: SparkSession, base: str) -> DataFrame:
    """Households to mail next, each with the type of the campaign that earned most in its segment.

    Segments without a promising campaign are not mailed, nor are households whose discounts should stop.
    """
    ra = RetailAnalyses(spark, base)
    best = (ra.targeting_recommendations.where("targeting_opportunity_flag").groupBy("segment")
            .agg(F.max(F.struct("estimated_incremental_revenue", "lift_pct", (-F.col("campaign")).alias("order"),
                                "recommendation_strength", "campaign")).alias("best"))
            .select("segment", F.col("best.campaign").alias("campaign"), "best.recommendation_strength"))
    offers = best.join(ra.campaign_windows.select("campaign", "promotion_type"), "campaign")
    mailed = ra.household_deal_strategy.where("deal_strategy_recommendation != 'Stop Subsidy'").join(offers, "segment")
    return stored_table(mailed.select(
        "household_key", "segment", "promotion_type", F.col("campaign").alias("based_on_campaign"),
        "recommendation_strength", "deal_strategy_recommendation"), "mailing_list", [F.col("household_key")])


def commodity_affinity_by_segment(spark: SparkSession, base: str, min_pair_count: int = 75) -> DataFrame:
    """Association rules within each segment, as if only its households had shopped.

    The lines are stored once by segment, so that each segment reads its own lines only.
    """
    ra = RetailAnalyses(spark, base)
    lines = (ra.lines.select("household_key", "basket_id", "product_id", "sales_value")
             .join(ra.household_rfm_segments.select("household_key", "segment"), "household_key").drop("household_key"))
    path = os.path.join(fresh_output_dir(spark, "segment_lines"), "lines")
    lines.write.partitionBy("segment").parquet(path)
    stored, products = spark.read.schema(lines.schema).parquet(path), ra.tables.products()
    rules = []
    for segment in SEGMENTS:
        own = baskets.commodity_lines(stored.where(F.col("segment") == segment), products)
        sets = stable_input(baskets.basket_itemsets(own, baskets.top_commodities(own)))
        found = baskets.basket_affinity(baskets.commodity_pair_counts(sets), baskets.commodity_departments(own),
                                        min_pair_count)
        rules.append(round_doubles(found).select(F.lit(segment).alias("segment"), *baskets.AFFINITY_COLUMNS))
    return reduce(DataFrame.union, rules)


def household_cross_sell_offers(spark: SparkSession, base: str, min_pair_count: int = 75) -> DataFrame:
    """Commodities that a household never bought and that its purchases suggest, the surest first."""
    ra = RetailAnalyses(spark, base, min_pair_count=min_pair_count)
    return baskets.cross_sell_offers(round_doubles(ra.basket_affinity),
                                     baskets.household_commodities(ra.lines, ra.tables.products()))


def household_lapse_risk(spark: SparkSession, base: str) -> DataFrame:
    """Chance of every household to stop buying for 90 days, now and, with the outcome, 90 days ago."""
    return lapse.household_lapse_risk(RetailAnalyses(spark, base).lines)


def household_retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """How many households of each starting month still buy in later months."""
    return retention.household_retention_cohorts(RetailAnalyses(spark, base).lines)


def winback_test_groups(spark: SparkSession, base: str) -> DataFrame:
    """The households to win back, split into those that get the offer and their controls; stored for the later comparison."""
    ra = RetailAnalyses(spark, base)
    groups = retention.winback_test_groups(ra.household_deal_strategy, ra.household_rfm_metrics)
    return stored_table(groups, "winback_test", [F.col("segment"), F.col("pair"), F.col("test_group")])
