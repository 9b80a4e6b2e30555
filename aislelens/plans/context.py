"""One analysis run over a folder of input tables.

``RetailAnalyses`` builds each analysis' DataFrame on first use and hands the
same plan to every later consumer, so a full build computes the household
segments once (they are persisted) and the other analyses reuse them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from aislelens.operators import baskets, coupons, effects, history, joint_effects, promotion, rfm, targeting
from aislelens.functions.ranking import stable_input
from aislelens.sources.export import fresh_output_dir, read_back, write_table
from aislelens.sources.tables import RetailTables


class RetailAnalyses:
    """Lazily built analyses over the tables under ``base``.

    Parameters carry the analyses' defaults: ``top_n_items`` commodities,
    ``max_basket_items`` per basket, ``min_pair_count`` baskets per rule and
    ``min_exposed_households`` per targeting cell.

    With ``cut_lineage`` (the default) the intermediates that several
    analyses share -- segments, campaign windows and cohorts, period metrics,
    the difference-in-differences tables, the deal strategies -- are
    checkpointed when first built. Each is computed once, and the plans that
    read them stay small instead of embedding the same sub-plan many times.
    With ``persist_segments``
    the promoted-line totals that promotion and targeting both read are kept
    with ``MEMORY_AND_DISK``, and the household trips are stored, so a full
    build computes them once and all household tables read trips, not lines.
    """

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet", *,
                 top_n_items: int = 120, max_basket_items: int = 40, min_pair_count: int = 75,
                 min_exposed_households: int = 15, persist_segments: bool = False,
                 cut_lineage: bool = True):
        self.spark = spark
        self.tables = RetailTables(spark, base, fmt)
        self.top_n_items = top_n_items
        self.max_basket_items = max_basket_items
        self.min_pair_count = min_pair_count
        self.min_exposed_households = min_exposed_households
        self.persist_segments = persist_segments
        self.cut_lineage = cut_lineage
        self._persisted: list[DataFrame] = []

    # ---- inputs -------------------------------------------------------------
    @cached_property
    def lines(self) -> DataFrame:
        return self.tables.lines()

    @cached_property
    def campaigns(self) -> DataFrame:
        return promotion.campaign_reference(self.tables.campaign_rows())

    @cached_property
    def trips(self) -> DataFrame:
        """Lines summed up per household, basket and day; stored in a full build."""
        trips = coupons.household_trips(self.lines)
        if not self.persist_segments:
            return trips
        path = write_table(trips, fresh_output_dir(self.spark, "household_trips"), "parquet")
        return read_back(self.spark, path, trips.schema, "parquet")

    @cached_property
    def purchases(self) -> DataFrame:
        """What tells who bought when and for how much: the trips of a full build, else the lines."""
        return self.trips if self.persist_segments else self.lines

    @cached_property
    def buyers(self) -> DataFrame:
        """What tells who bought at all: the household metrics of a full build, one row each, else the lines."""
        return self.household_rfm_metrics if self.persist_segments else self.lines

    # ---- segmentation -------------------------------------------------------
    @cached_property
    def analysis_scope(self) -> DataFrame:
        return rfm.analysis_scope(self.lines, self.purchases)

    def _cut(self, df: DataFrame) -> DataFrame:
        """Checkpoint a shared intermediate so later plans read it instead of re-deriving it."""
        return stable_input(df) if self.cut_lineage else df

    def _shared(self, df: DataFrame) -> DataFrame:
        if not self.persist_segments:
            return df
        self._persisted.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def release(self) -> None:
        """Drop the tables this run persisted (call once its outputs are written)."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    @cached_property
    def household_rfm_metrics(self) -> DataFrame:
        return self._cut(rfm.household_rfm_metrics(self.purchases))

    @cached_property
    def rfm_quintile_scores(self) -> DataFrame:
        return rfm.rfm_quintile_scores(self.household_rfm_metrics)

    @cached_property
    def household_rfm_segments(self) -> DataFrame:
        return self._cut(rfm.household_rfm_segments(self.rfm_quintile_scores))

    @cached_property
    def household_profiles(self) -> DataFrame:
        return rfm.household_profiles(self.household_rfm_segments, self.tables.demographics())

    @cached_property
    def segment_summary(self) -> DataFrame:
        return rfm.segment_summary(self.household_rfm_metrics, self.household_rfm_segments)

    @cached_property
    def segment_demographics(self) -> DataFrame:
        return rfm.segment_demographics(self.household_profiles)

    # ---- promotion ROI ------------------------------------------------------
    @cached_property
    def campaign_windows(self) -> DataFrame:
        return self._cut(promotion.campaign_windows(self.campaigns, self.purchases))

    @cached_property
    def campaign_cohorts(self) -> DataFrame:
        return self._cut(promotion.campaign_cohorts(self.campaign_windows, self.tables.exposures(),
                                                    self.tables.coupon_products(), self.buyers))

    @cached_property
    def promoted_totals(self) -> DataFrame | None:
        """Basket-period totals of all campaigns, shared by promotion and targeting in a full build."""
        if not self.persist_segments:
            return None
        promoted = promotion.promoted_lines(self.lines, self.campaign_windows, self.tables.coupon_products())
        return self._shared(promotion.basket_period_totals(promoted))

    @cached_property
    def campaign_period_metrics(self) -> DataFrame:
        return self._cut(promotion.campaign_period_metrics(
            self.lines, self.campaign_windows, self.campaign_cohorts, self.tables.exposures(),
            self.tables.coupon_products(), self.promoted_totals))

    @cached_property
    def campaign_incrementality(self) -> DataFrame:
        return self._cut(promotion.campaign_incrementality(self.campaign_period_metrics, self.campaign_windows,
                                                           self.campaign_cohorts))

    @cached_property
    def campaign_redemption_rate(self) -> DataFrame:
        return self._cut(promotion.campaign_redemption_rate(self.tables.redemptions(), self.tables.exposures(),
                                                            self.campaign_cohorts, self.buyers))

    @cached_property
    def campaign_discount_roi(self) -> DataFrame:
        return promotion.campaign_discount_roi(self.campaign_incrementality, self.campaign_period_metrics)

    @cached_property
    def promotion_roi(self) -> DataFrame:
        return promotion.promotion_roi(self.campaign_windows, self.campaign_cohorts,
                                       self.campaign_incrementality, self.campaign_discount_roi,
                                       self.campaign_redemption_rate)

    @cached_property
    def campaign_leaderboard(self) -> DataFrame:
        return promotion.campaign_leaderboard(self.promotion_roi)

    @cached_property
    def promoted_product_sales_by_day(self) -> DataFrame:
        return promotion.promoted_product_sales_by_day(self.lines, self.campaign_windows, self.campaign_cohorts,
                                                       self.tables.exposures(), self.tables.coupon_products())

    @cached_property
    def campaign_weekly_lift(self) -> DataFrame:
        return promotion.campaign_weekly_lift(self.promoted_product_sales_by_day, self.campaign_windows,
                                              self.campaign_cohorts)

    @cached_property
    def campaign_changes(self) -> DataFrame:
        """Per campaign and household: how its spending on the campaign's products changed."""
        return effects.household_changes(self.lines, self.campaign_windows, self.campaign_cohorts,
                                         self.tables.exposures(), self.tables.coupon_products())

    @cached_property
    def campaign_effect_interval(self) -> DataFrame:
        return effects.campaign_effect_interval(self.campaign_changes, self.campaign_cohorts)

    @cached_property
    def campaign_switching_effect(self) -> DataFrame:
        rivals = self._cut(effects.rival_products(self.tables.products(), self.tables.coupon_products()))
        changes = effects.household_changes(self.lines, self.campaign_windows, self.campaign_cohorts,
                                            self.tables.exposures(), rivals)
        return effects.campaign_switching_effect(self.campaign_changes, changes, rivals, self.campaign_cohorts)

    @cached_property
    def campaign_joint_effects(self) -> DataFrame:
        return joint_effects.campaign_joint_effects(self.lines, self.campaign_windows, self.campaign_cohorts,
                                                    promotion.exposed_buyers(self.tables.exposures(), self.lines))

    @cached_property
    def scores_at_starts(self) -> DataFrame:
        """Every household's scores by the lines before each campaign's start."""
        starts = [row.start_day for row in self.campaign_windows.select("start_day").distinct().collect()]
        return self._cut(history.scores_before(self.lines, starts))

    @cached_property
    def campaign_matched_effect(self) -> DataFrame:
        return history.campaign_matched_effect(self.scores_at_starts, self.campaign_changes, self.campaign_windows,
                                               self.campaign_cohorts, self.tables.exposures())

    # ---- targeting ----------------------------------------------------------
    @cached_property
    def segment_campaign_cohorts(self) -> DataFrame:
        return self._cut(targeting.segment_campaign_cohorts(
            self.household_rfm_segments, self.campaign_windows, self.tables.exposures(),
            self.tables.coupon_products(), self.min_exposed_households))

    @cached_property
    def segment_campaign_incrementality(self) -> DataFrame:
        return self._cut(targeting.segment_campaign_incrementality(
            self.lines, self.household_rfm_segments, self.campaign_windows, self.segment_campaign_cohorts,
            self.tables.exposures(), self.tables.coupon_products(), self.tables.redemptions(),
            self.promoted_totals))

    @cached_property
    def targeting_recommendations(self) -> DataFrame:
        return targeting.targeting_recommendations(self.segment_campaign_incrementality)

    @cached_property
    def targeting_table(self) -> DataFrame:
        return targeting.targeting_table(self.segment_campaign_cohorts, self.segment_campaign_incrementality,
                                         self.targeting_recommendations)

    @cached_property
    def targeting_revenue_by_segment(self) -> DataFrame:
        return targeting.targeting_revenue_by_segment(self.targeting_recommendations)

    # ---- coupons ------------------------------------------------------------
    @cached_property
    def coupon_line_classes(self) -> DataFrame:
        return coupons.coupon_line_classes(self.lines)

    @cached_property
    def household_deal_profile(self) -> DataFrame:
        return self._cut(coupons.household_deal_profile(self.trips))

    @cached_property
    def redemption_history(self) -> DataFrame:
        return coupons.redemption_history(self.tables.redemptions())

    @cached_property
    def post_coupon_windows(self) -> DataFrame:
        return self._cut(coupons.post_coupon_windows(self.trips, self.redemption_history,
                                                     promotion.buying_households(self.buyers)))

    @cached_property
    def coupon_retention_flags(self) -> DataFrame:
        return coupons.coupon_retention_flags(self.household_deal_profile, self.redemption_history,
                                              self.post_coupon_windows, self.purchases)

    @cached_property
    def coupon_household_scores(self) -> DataFrame:
        return self._cut(coupons.coupon_household_scores(
            self.household_deal_profile, self.redemption_history, self.post_coupon_windows,
            self.coupon_retention_flags, self.household_rfm_segments, self.household_rfm_metrics))

    @cached_property
    def household_deal_strategy(self) -> DataFrame:
        return self.coupon_household_scores.select(
            "household_key", "segment", "coupon_user_flag", "deal_strategy_recommendation")

    @cached_property
    def coupon_segment_metrics(self) -> DataFrame:
        return coupons.coupon_segment_metrics(self.coupon_household_scores)

    @cached_property
    def coupon_strategy_mix(self) -> DataFrame:
        return coupons.coupon_strategy_mix(self.household_deal_strategy)

    @cached_property
    def coupon_segment_strategy(self) -> DataFrame:
        return coupons.coupon_segment_strategy(self.coupon_segment_metrics, self.coupon_strategy_mix)

    @cached_property
    def coupon_dependency(self) -> DataFrame:
        return coupons.coupon_dependency_table(self.coupon_segment_metrics, self.coupon_strategy_mix,
                                               self.coupon_segment_strategy)

    @cached_property
    def coupon_user_leaderboard(self) -> DataFrame:
        return coupons.coupon_user_leaderboard(self.coupon_household_scores)

    # ---- baskets ------------------------------------------------------------
    @cached_property
    def commodity_lines(self) -> DataFrame:
        return baskets.commodity_lines(self.lines, self.tables.products())

    @cached_property
    def top_commodities(self) -> DataFrame:
        return baskets.top_commodities(self.commodity_lines, self.top_n_items)

    @cached_property
    def basket_itemsets(self) -> DataFrame:
        return baskets.basket_itemsets(self.commodity_lines, self.top_commodities, self.max_basket_items)

    @cached_property
    def commodity_pair_counts(self) -> DataFrame:
        return baskets.commodity_pair_counts(self.basket_itemsets)

    @cached_property
    def commodity_departments(self) -> DataFrame:
        return baskets.commodity_departments(self.commodity_lines)

    @cached_property
    def basket_affinity(self) -> DataFrame:
        return baskets.basket_affinity(self.commodity_pair_counts, self.commodity_departments,
                                       self.min_pair_count)

    @cached_property
    def rule_leaderboard(self) -> DataFrame:
        return baskets.rule_leaderboard(self.basket_affinity)
