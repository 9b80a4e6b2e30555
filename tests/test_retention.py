"""Lapse predictions and winback groups. Lines that a test adds are made up."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aislelens.operators import lapse, retention
from aislelens.plans import offers
from aislelens.plans.context import RetailAnalyses


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return RetailAnalyses(spark, os.path.join(data_dir, "sf0.01")).lines.cache()


def test_lapsed_households_were_given_the_higher_chance(lines):
    rows = lapse.household_lapse_risk(lines).collect()
    last = max(r.as_of_day for r in rows)
    days = {}
    for r in lines.select("household_key", "day").distinct().collect():
        days.setdefault(r.household_key, set()).add(r.day)
    expected = {(last, h): None for h in days} | {
        (last - 90, h): not any(d > last - 90 for d in seen) for h, seen in days.items() if min(seen) <= last - 90}
    assert {(r.as_of_day, r.household_key): r.lapsed for r in rows} == expected
    chances = {lapsed: [r.lapse_probability for r in rows if r.lapsed is lapsed] for lapsed in (True, False)}
    ordered = sum((a > b) + (a == b) / 2 for a in chances[True] for b in chances[False])
    assert ordered >= 0.75 * len(chances[True]) * len(chances[False])


def test_later_lines_do_not_change_a_prediction(lines):
    last = lines.agg(F.max("day")).first()[0]
    sold_more = lines.union(lines.where(F.col("day") > last - 300).withColumn("day", F.lit(last - 89))
                            .withColumn("household_key", F.col("household_key") + F.col("product_id") % 7))
    before, after = ({r.household_key: r.lapse_probability for r in lapse.household_lapse_risk(x).collect()
                      if r.as_of_day == last - 90} for x in (lines, sold_more))
    assert before.keys() == after.keys()
    assert all(math.isclose(before[h], after[h], rel_tol=1e-6) for h in before)


def test_without_examples_everyone_has_some_chance(spark, lines):
    few = lines.where("day <= 20")
    assert {r.lapse_probability for r in lapse.household_lapse_risk(few).where("lapsed is null").collect()} == {0.5}
    assert lapse.household_lapse_risk(few.limit(0)).count() == 0


def test_winback_pairs_are_like_spenders_with_one_offer_each(spark):
    n = 2001
    strategies = spark.range(n).select(F.col("id").alias("household_key"), F.when(F.col("id") < 1000, "A").otherwise("B")
                                       .alias("segment"), F.lit("Winback Test").alias("deal_strategy_recommendation"))
    metrics = spark.range(n).select(F.col("id").alias("household_key"), (F.col("id") % 50).alias("monetary_sales"))
    got = retention.winback_test_groups(strategies, metrics).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, retention.winback_test_groups(
        strategies.orderBy(F.desc("household_key")), metrics).collect()))
    first_offers = 0
    for segment in "AB":
        order = sorted((r for r in got if r.segment == segment), key=lambda r: (-(r.household_key % 50), r.household_key))
        assert [r.pair for r in order] == [i // 2 + 1 for i in range(len(order))]
        groups = Counter(r.test_group for r in order)
        assert groups["control"] - groups["offer"] == len(order) % 2
        first_offers += sum(r.test_group == "offer" for r in order[:-1:2])
    assert abs(first_offers - 500) <= 2 * math.sqrt(1000)


def test_winback_job_takes_the_flagged_households(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    flagged = RetailAnalyses(spark, base).household_deal_strategy.where("deal_strategy_recommendation = 'Winback Test'")
    assert ({(r.household_key, r.segment) for r in offers.winback_test_groups(spark, base).collect()}
            == {(r.household_key, r.segment) for r in flagged.collect()})
