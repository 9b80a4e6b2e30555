"""Plan checks: built-in expressions only, no cartesian products, pruned scans."""

import contextlib
import io
import os
from decimal import Decimal

import pytest

from aislelens.operators import baskets, coupons, promotion, rfm
from aislelens.plans import analyses, evidence, operations
from aislelens.plans.context import RetailAnalyses

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]
JOBS = [
    analyses.household_rfm_metrics, analyses.rfm_quintile_scores, analyses.segment_summary,
    analyses.campaign_period_metrics, analyses.segment_campaign_incrementality, analyses.post_coupon_windows,
    analyses.coupon_household_report, analyses.commodity_pair_counts, analyses.basket_affinity_report,
    operations.frequent_pairs_approx, evidence.insight_scores, evidence.kpi_summary,
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian_product(spark, data_dir, job):
    text = plan_text(job(spark, os.path.join(data_dir, "sf0.001")))
    assert not [n for n in PYTHON_NODES if n in text]
    assert "CartesianProduct" not in text


def test_line_scan_reads_only_needed_columns(spark, data_dir):
    run = RetailAnalyses(spark, os.path.join(data_dir, "sf0.001"), cut_lineage=False)
    text = plan_text(run.household_rfm_metrics)
    schemas = [l for l in text.splitlines() if "ReadSchema" in l and "BASKET_ID" in l]
    assert schemas and all("STORE_ID" not in s and "TRANS_TIME" not in s for s in schemas)


def test_campaigns_join_the_facts_in_one_plan(spark, data_dir):
    run = RetailAnalyses(spark, os.path.join(data_dir, "sf0.001"), cut_lineage=False)
    text = plan_text(run.campaign_period_metrics)
    assert "BroadcastHashJoin" in text or "SortMergeJoin" in text
    assert "CartesianProduct" not in text


@pytest.fixture
def shop(make_base):
    """Made-up lines of three households, of which one is mailed a campaign for product 10."""
    def line(household, basket, day, product):
        return (household, basket, day, product, 1, Decimal("2.50"), 1, Decimal("-0.10"), 900, 1, Decimal(0), Decimal(0))

    lines = [line(h, 10 * h + day % 2, day, product) for h in (1, 2, 3) for day in (1, 4, 6, 9) for product in (10, 11)]
    return make_base({"transaction_data": lines, "campaign_desc": [("TypeA", 1, 5, 8)], "coupon": [(77, 10, 1)],
                      "campaign_table": [("TypeA", 1, 1)]})


def test_lines_are_not_shuffled_to_meet_promoted_products(spark, shop, monkeypatch):
    run = RetailAnalyses(spark, shop)

    def promoted():
        return promotion.promoted_lines(run.lines, run.campaign_windows, run.tables.coupon_products())

    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        sent = promoted()
        assert "BroadcastHashJoin" in plan_text(sent)
        monkeypatch.setattr(promotion, "SENT_PAIRS", 0)
        shuffled = promoted()
        assert "BroadcastHashJoin" not in plan_text(shuffled)
        assert sent.count() == 9 and sorted(sent.collect()) == sorted(shuffled.collect())
    finally:
        spark.conf.set(threshold, before)


def test_full_build_reads_trips_for_household_tables(spark, shop):
    run = RetailAnalyses(spark, shop, persist_segments=True)
    assert not [f for f in run.purchases.inputFiles() if "transaction_data" in f]
    assert (run.lines.count(), run.trips.count()) == (24, 12)
    by_trips, by_lines = rfm.household_rfm_metrics(run.purchases), rfm.household_rfm_metrics(run.lines)
    assert sorted(by_trips.collect()) == sorted(by_lines.collect())


def test_full_build_finds_buyers_among_household_metrics(spark, shop):
    full, plain = RetailAnalyses(spark, shop, persist_segments=True), RetailAnalyses(spark, shop)
    assert (full.buyers.count(), plain.buyers.count()) == (3, 24)
    for table in ("campaign_cohorts", "campaign_redemption_rate", "post_coupon_windows"):
        rows = sorted(getattr(full, table).collect())
        assert rows and rows == sorted(getattr(plain, table).collect())
    full.release()


def test_trips_hold_whole_sums_of_each_class(spark):
    # Made-up lines of one basket: full price, store discount, coupon.
    lines = spark.createDataFrame(
        [(1, 7, 3, 10, 1, "0.10", "0", "0", "0"), (1, 7, 3, 11, 2, "0.20", "-0.05", "0", "0"),
         (1, 7, 3, 12, 1, "99999999999.99", "0", "-0.30", "0"), (1, 7, 4, 12, 1, "-1.15", "0", "0", "0")],
        "household_key long, basket_id long, day int, product_id long, quantity long, sales_value string, "
        "retail_disc string, coupon_disc string, coupon_match_disc string")
    lines = lines.withColumns({c: lines[c].cast("decimal(18,2)") for c in lines.columns[5:]})
    rows = coupons.household_trips(lines).orderBy("day").selectExpr(
        "day", "quantity", *[f"string({c})" for c in ("sales_value", "coupon_sales", "deal_sales", "full_price_sales")])
    assert [tuple(r) for r in rows.collect()] == [
        (3, 4, "100000000000.29", "99999999999.99", "100000000000.19", "0.10"), (4, 1, "-1.15", None, None, "-1.15")]


def test_pair_counts_read_the_item_sets_once(spark):
    sets = spark.createDataFrame([(1, ["A", "B", "C"]), (2, ["A", "B"]), (3, ["B", "C"])], "basket_id long, items array<string>")
    counts = baskets.commodity_pair_counts(sets)
    assert "Generate" not in plan_text(counts)
    assert sorted(map(tuple, counts.collect())) == [("A", "B", 2, 2, 3, 3), ("A", "C", 1, 2, 2, 3), ("B", "C", 2, 3, 2, 3)]
