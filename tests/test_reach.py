"""Estimated reach of week ranges against exact counts."""

import os

from aislelens.plans import operations
from tests.compare import duckdb_rows

EXACT = """
WITH weeks AS (SELECT DISTINCT WEEK_NO AS week FROM transaction_data)
SELECT a.week, b.week, count(*), count(DISTINCT household_key), count(DISTINCT BASKET_ID), count(DISTINCT PRODUCT_ID),
       count(DISTINCT household_key) FILTER (household_key IN (SELECT household_key FROM transaction_data WHERE WEEK_NO < a.week)),
       (SELECT count(DISTINCT household_key) FROM transaction_data WHERE WEEK_NO <= b.week)
FROM weeks a JOIN weeks b ON a.week <= b.week JOIN transaction_data ON WEEK_NO BETWEEN a.week AND b.week
WHERE a.week % 9 = 1 GROUP BY a.week, b.week"""


def test_ranges_are_within_five_percent(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    got = {(r.from_week, r.to_week): r for r in operations.range_reach_approx(spark, base).collect()}
    weeks = len({start for start, _ in got})
    assert len(got) == weeks * (weeks + 1) // 2
    for start, end, lines, households, baskets, products, returning, known in duckdb_rows(base, EXACT)[1]:
        r = got[start, end]
        assert r.lines == lines
        assert abs(r.approx_households - households) <= 0.05 * households
        assert abs(r.approx_baskets - baskets) <= 0.05 * baskets
        assert abs(r.approx_products - products) <= 0.05 * products
        assert abs(r.approx_returning_households - returning) <= 0.05 * known
        assert start > 1 or r.approx_returning_households == 0
