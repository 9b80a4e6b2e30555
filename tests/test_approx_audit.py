"""Approximate queries and the late-line audit against brute-force exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from aislelens.operators import audit
from aislelens.plans import analyses, operations
from tests.compare import duckdb_rows


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_frequent_pairs_keep_every_frequent_pair(spark, odd):
    got = {(r.item_a, r.item_b): (r.approx_pair_basket_count, r.basket_count)
           for r in operations.frequent_pairs_approx(spark, odd).collect()}
    lines = analyses.commodity_lines(spark, odd)
    sets = [sorted(set(r.items)) for r in lines.groupBy("basket_id").agg(
        F.collect_set("commodity").alias("items")).collect()]
    kept = [s for s in sets if 2 <= len(s) <= 40]
    exact = {}
    for s in kept:
        for i, a in enumerate(s):
            for b in s[i + 1:]:
                exact[(a, b)] = exact.get((a, b), 0) + 1
    n = len(kept)
    frequent = {p for p, c in exact.items() if c >= 75}
    assert frequent <= set(got)
    for pair, (approx_count, basket_count) in got.items():
        assert basket_count == n
        assert exact[pair] >= 75 - 0.001 * n
        assert abs(approx_count - exact[pair]) <= 0.001 * n


def test_top_commodities_approx_within_bounds(spark, odd):
    exact = {r.commodity: r.baskets for r in analyses.commodity_lines(spark, odd)
             .groupBy("commodity").agg(F.count_distinct("basket_id").alias("baskets")).collect()}
    got = {r.commodity: r.approx_baskets for r in operations.top_commodities_approx(spark, odd).collect()}
    assert len(got) <= 120
    for commodity, approx_count in got.items():
        assert abs(approx_count - exact[commodity]) <= 0.02 * exact[commodity]
    ranked = sorted(exact.values(), reverse=True)
    nth = ranked[min(120, len(ranked)) - 1]
    exact_top = {c for c, v in exact.items() if v > nth * 1.04}
    assert exact_top <= set(got)


def test_weekly_distinct_counts_within_five_percent(spark, odd):
    _, rows = duckdb_rows(odd, """
        SELECT week_no, count(*), count(DISTINCT household_key), count(DISTINCT basket_id),
               count(DISTINCT product_id) FROM transaction_data GROUP BY week_no""")
    exact = {r[0]: r[1:] for r in rows}
    for r in operations.scope_distinct_approx(spark, odd).collect():
        lines, hh, baskets, products = exact[r.week_no]
        assert r.lines == lines
        for approx_value, exact_value in [(r.approx_households, hh), (r.approx_baskets, baskets),
                                          (r.approx_products, products)]:
            assert abs(approx_value - exact_value) <= 0.05 * exact_value


def test_approximate_medians_are_near_the_middle_rank(spark, odd):
    metrics = analyses.household_rfm_metrics(spark, odd)
    segments = analyses.household_rfm_segments(spark, odd)
    values = {}
    for r in metrics.join(segments, "household_key").collect():
        values.setdefault(r.segment, []).append(r)
    for r in operations.segment_median_approx(spark, odd).collect():
        members = values[r.segment]
        n = len(members)
        assert r.households == n
        for column in ["recency_days", "frequency_baskets", "monetary_sales"]:
            ordered = sorted(float(getattr(m, column)) for m in members)
            estimate = getattr(r, f"approx_median_{column}")
            ranks = [i + 1 for i, v in enumerate(ordered) if v == estimate]
            assert ranks and min(abs(k - n / 2) for k in ranks) <= 0.01 * n + 1
