"""Offer jobs, compared with the tables that they build on."""

import os

from pyspark.sql import functions as F

from aislelens.operators import baskets
from aislelens.plans import analyses, offers
from aislelens.plans.context import RetailAnalyses


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_lags_count_from_the_start_for_every_redeeming_exposed_household(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    got = offers.coupon_redemption_lag(spark, base).collect()
    assert got and all(r.lag_days == r.first_redemption_day - r.start_day for r in got)
    assert len({(r.campaign, r.household_key) for r in got}) == len(got)
    expected = {r.campaign: r.coupon_redeeming_households for r in analyses.campaign_redemption_rate(spark, base).collect()
                if r.coupon_redeeming_households}
    assert {c: sum(r.campaign == c for r in got) for c in {r.campaign for r in got}} == expected


def test_mailed_households_get_the_best_campaign_of_their_segment(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    best = {}
    for r in analyses.targeting_recommendations(spark, base).where("targeting_opportunity_flag").collect():
        rank = (r.estimated_incremental_revenue, r.lift_pct if r.lift_pct is not None else float("-inf"), -r.campaign)
        best[r.segment] = max(best.get(r.segment, rank), rank)
    strategy = {r.household_key: r.deal_strategy_recommendation
                for r in analyses.household_deal_strategy(spark, base).collect()}
    expected = {(r.household_key, r.segment, -best[r.segment][2], strategy[r.household_key])
                for r in analyses.household_rfm_segments(spark, base).collect()
                if r.segment in best and strategy[r.household_key] != "Stop Subsidy"}
    got = offers.campaign_mailing_list(spark, base).select(
        "household_key", "segment", "based_on_campaign", "deal_strategy_recommendation").collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_segment_rules_equal_those_of_its_lines_alone(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    got = offers.commodity_affinity_by_segment(spark, base, min_pair_count=10)
    segment = got.groupBy("segment").count().orderBy(F.desc("count"), "segment").first().segment
    alone = RetailAnalyses(spark, base, min_pair_count=10)
    members = alone.household_rfm_segments.where(F.col("segment") == segment).select("household_key")
    alone.lines = alone.lines.join(members, "household_key", "left_semi")
    expected = baskets.basket_affinity_report(alone.basket_affinity)
    assert rows(got.where(F.col("segment") == segment).drop("segment")) == rows(expected)


def test_offers_stay_with_the_commodities_of_their_household(spark):
    rules = spark.createDataFrame([("a", "b", 0.5), ("c", "b", 0.5), ("a", "d", 0.9), ("a", "c", 0.7)],
                                  "anchor_item string, recommended_item string, recommendation_confidence double")
    bought = spark.createDataFrame([(1, "a"), (1, "c"), (2, "b"), (3, "c")], "household_key bigint, commodity string")
    offers = baskets.cross_sell_offers(rules, bought)
    assert sorted(map(tuple, offers.collect())) == [(1, "b", "a", 0.5, 2), (1, "d", "a", 0.9, 1), (3, "b", "c", 0.5, 1)]
    assert offers._jdf.queryExecution().executedPlan().toString().count("hashpartitioning") <= 2


def test_more_baskets_take_more_parts_and_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(baskets, "BASKETS", 10)
    sets = spark.range(0, 100, 1, 2).selectExpr("id AS basket_id", "array('a', 'b', 'c') AS items")
    parts = baskets.in_bounded_parts(sets, 100).rdd.glom().map(len).collect()
    assert sum(parts) == 100 and max(parts) <= 12
    rules = baskets.multi_item_rules(sets, 75).select("anchor_items", "rule_basket_count").collect()
    assert sorted(map(tuple, rules)) == [(["a", "b"], 100), (["a", "c"], 100), (["b", "c"], 100)]
