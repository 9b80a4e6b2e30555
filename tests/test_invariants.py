"""Invariants across queries on the odd tables (nulls, repeated rows, repeated keys)."""

import os

import pytest
from pyspark.sql import functions as F

from aislelens.plans import analyses, evidence


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_kpis_and_evidence_metrics_agree_with_their_sources(spark, odd):
    kpi = evidence.kpi_summary(spark, odd).first()
    scope = analyses.analysis_scope(spark, odd).first()
    roi = analyses.campaign_discount_roi(spark, odd)
    recs = analyses.targeting_recommendations(spark, odd)
    strategy = analyses.household_deal_strategy(spark, odd)
    assert (kpi.households, kpi.baskets, kpi.total_sales) == (scope.households, scope.baskets, scope.total_sales)
    assert kpi.positive_campaigns == roi.filter("true_incremental_flag").count()
    assert kpi.targeting_opportunities == recs.filter("targeting_opportunity_flag").count()
    assert kpi.stop_subsidy_households == strategy.filter(
        F.col("deal_strategy_recommendation") == "Stop Subsidy").count()
    metrics = {(r.section, r.metric): r.value for r in evidence.retail_evidence_build(spark, odd).collect()}
    assert metrics[("scope", "households")] == scope.households
    assert metrics[("promotion", "campaigns_analyzed")] == roi.count()
    assert metrics[("promotion", "campaigns_flagged")] == kpi.positive_campaigns
    assert metrics[("targeting", "pairs_flagged")] == kpi.targeting_opportunities
    assert metrics[("coupons", "stop_subsidy_households")] == kpi.stop_subsidy_households
    assert metrics[("segments", "households")] == scope.households


def test_segment_and_strategy_counts_sum_to_households(spark, odd):
    households = analyses.analysis_scope(spark, odd).first().households
    summary = analyses.segment_summary(spark, odd).collect()
    assert sum(r.households for r in summary) == households
    assert abs(sum(r.household_share_pct for r in summary) - 100.0) < 1e-9
    mix = analyses.coupon_strategy_mix(spark, odd).groupBy("segment").agg(F.sum("households").alias("n"))
    sizes = {r.segment: r.households for r in summary}
    assert {r.segment: r.n for r in mix.collect()} == sizes


def test_cohorts_partition_the_buyers(spark, odd):
    for r in analyses.campaign_cohorts(spark, odd).collect():
        assert r.exposed_households + r.control_households == r.all_households
    for r in analyses.segment_campaign_cohorts(spark, odd).collect():
        assert r.exposed_households + r.control_households == r.segment_households
        assert r.exposed_households >= 15 and r.control_households > 0


def test_repeat_windows_are_nested(spark, odd):
    for r in analyses.coupon_segment_repeat_rates(spark, odd).collect():
        assert r.post_30d_repeat_households <= r.post_60d_repeat_households <= r.post_90d_repeat_households
        assert r.post_90d_repeat_households <= r.coupon_households <= r.households
    for r in analyses.post_coupon_windows(spark, odd).collect():
        assert r.post_30d_baskets <= r.post_60d_baskets <= r.post_90d_baskets


def test_results_do_not_depend_on_partitioning(spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        got = {}
        for n in ["3", "11"]:
            spark.conf.set("spark.sql.shuffle.partitions", n)
            got[n] = sorted(tuple(r) for r in analyses.rfm_quintile_scores(spark, odd).collect())
        assert got["3"] == got["11"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_insights_are_ranked_and_capped(spark, odd):
    rows = evidence.insight_scores(spark, odd).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 30
    assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    assert {r.source for r in rows} <= {"Customer Segmentation", "Promotion ROI", "Basket Analysis",
                                        "Campaign Targeting", "Coupon Dependency"}
