"""One job per analysis table: ``job(spark, base) -> DataFrame``.

``base`` is the folder that holds the input tables (one Parquet file or
folder per table). Each job reads what it needs and returns a lazy plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislelens.functions.ranking import stable_input
from aislelens.operators import baskets, coupons, history, promotion, rfm, sequences, targeting
from aislelens.operators.evidence import coupon_segment_order, rule_lift_order, segment_order
from aislelens.plans.context import RetailAnalyses
from aislelens.sources.export import fresh_output_dir, stored_table


def _run(spark: SparkSession, base: str, **params) -> RetailAnalyses:
    return RetailAnalyses(spark, base, **params)


# ---- segmentation -----------------------------------------------------------
def analysis_scope(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).analysis_scope


def household_rfm_metrics(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).household_rfm_metrics


def rfm_quintile_scores(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).rfm_quintile_scores


def household_rfm_segments(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).household_rfm_segments


def household_profiles(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).household_profiles


def segment_summary(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).segment_summary


def segment_demographics(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).segment_demographics


# ---- promotion ROI ----------------------------------------------------------
def campaign_windows(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).campaign_windows


def campaign_cohorts(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).campaign_cohorts


def campaign_period_metrics(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).campaign_period_metrics


def campaign_incrementality(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).campaign_incrementality


def campaign_redemption_rate(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).campaign_redemption_rate


def campaign_discount_roi(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).campaign_discount_roi


def campaign_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).campaign_leaderboard


def promoted_product_sales_by_day(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).promoted_product_sales_by_day


def campaign_weekly_lift(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).campaign_weekly_lift


def campaign_effect_interval(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).campaign_effect_interval


def campaign_switching_effect(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).campaign_switching_effect


def campaign_joint_effects(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).campaign_joint_effects


def campaign_matched_effect(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).campaign_matched_effect


def promotion_roi_report(spark: SparkSession, base: str) -> DataFrame:
    return promotion.promotion_roi_report(_run(spark, base).promotion_roi)


# ---- targeting --------------------------------------------------------------
def segment_campaign_cohorts(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).segment_campaign_cohorts


def segment_campaign_incrementality(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).segment_campaign_incrementality


def targeting_recommendations(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).targeting_recommendations


def targeting_revenue_by_segment(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).targeting_revenue_by_segment


def targeting_recommendation_report(spark: SparkSession, base: str) -> DataFrame:
    return targeting.targeting_report(_run(spark, base).targeting_table)


def targeting_at_campaign_start(spark: SparkSession, base: str) -> DataFrame:
    """Write the segment history of all households, then judge each campaign by the segments known when it began."""
    ra = _run(spark, base)
    path = fresh_output_dir(spark, "segment_history")
    history.segment_history(ra.scores_at_starts).write.parquet(path)
    segments = stable_input(history.segments_at_start(spark.read.parquet(path), ra.campaign_windows))
    products = ra.tables.coupon_products()
    totals = promotion.basket_period_totals(promotion.promoted_lines(ra.lines, ra.campaign_windows, products))
    return history.targeting_at_campaign_start(totals, segments, ra.campaign_windows, ra.tables.exposures(), products,
                                               ra.min_exposed_households)


# ---- coupons ----------------------------------------------------------------
def coupon_line_classes(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).coupon_line_classes


def household_deal_profile(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).household_deal_profile


def redemption_history(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).redemption_history


def post_coupon_windows(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).post_coupon_windows


def coupon_retention_flags(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).coupon_retention_flags


def household_deal_strategy(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).household_deal_strategy


def coupon_segment_metrics(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).coupon_segment_metrics


def coupon_strategy_mix(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).coupon_strategy_mix


def coupon_segment_strategy(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).coupon_segment_strategy


def coupon_user_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).coupon_user_leaderboard


def coupon_segment_repeat_rates(spark: SparkSession, base: str) -> DataFrame:
    return coupons.coupon_segment_repeat_rates(_run(spark, base).coupon_segment_metrics)


def coupon_household_report(spark: SparkSession, base: str) -> DataFrame:
    return coupons.coupon_household_report(_run(spark, base).coupon_household_scores)


def coupon_dependency_report(spark: SparkSession, base: str) -> DataFrame:
    report = coupons.coupon_dependency_report(_run(spark, base).coupon_dependency)
    return stored_table(report, "coupon_dependency", coupon_segment_order())


# ---- baskets ----------------------------------------------------------------
def commodity_lines(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).commodity_lines


def top_commodities(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).top_commodities


def basket_itemsets(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).basket_itemsets


def commodity_pair_counts(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).commodity_pair_counts


def commodity_departments(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).commodity_departments


def basket_affinity_report(spark: SparkSession, base: str) -> DataFrame:
    report = baskets.basket_affinity_report(_run(spark, base).basket_affinity)
    return stored_table(report, "basket_affinity", rule_lift_order())


def basket_rules_multi_item(spark: SparkSession, base: str) -> DataFrame:
    ra = _run(spark, base)
    return baskets.multi_item_rules(stable_input(ra.basket_itemsets), ra.min_pair_count)


def purchase_sequences(spark: SparkSession, base: str) -> DataFrame:
    ra = _run(spark, base)
    return sequences.purchase_sequences(sequences.purchase_days(ra.lines, ra.tables.products()))


def rule_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).rule_leaderboard


def rfm_segment_report(spark: SparkSession, base: str) -> DataFrame:
    ra = _run(spark, base)
    report = rfm.rfm_segment_report(ra.segment_summary, ra.segment_demographics)
    return stored_table(report, "rfm_segments", segment_order())
