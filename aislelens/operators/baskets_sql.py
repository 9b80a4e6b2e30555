"""DuckDB statements that state what the basket affinity queries return."""

from aislelens.operators.rfm_sql import LINES_CTE

COMMODITY_BODY = """
cl AS (
  SELECT l.basket_id, l.product_id, l.sales_value,
         coalesce(p.commodity_desc, 'UNKNOWN') AS commodity, coalesce(p.department, 'UNKNOWN') AS department
  FROM lines l LEFT JOIN (SELECT product_id, commodity_desc, department FROM product
                          WHERE product_id IS NOT NULL) p USING (product_id)
),
top AS (
  SELECT * FROM (
    SELECT commodity, baskets, row_number() OVER (ORDER BY baskets DESC, commodity)::INT AS rank
    FROM (SELECT commodity, count(DISTINCT basket_id) AS baskets FROM cl GROUP BY commodity))
  WHERE rank <= 120
),
sets AS (
  SELECT basket_id, list_sort(list(DISTINCT commodity)) AS items
  FROM cl WHERE commodity IN (SELECT commodity FROM top) GROUP BY basket_id
),
kept AS (SELECT basket_id, items, len(items)::INT AS n_items FROM sets WHERE len(items) BETWEEN 2 AND 40),
members AS (SELECT basket_id, unnest(items) AS item FROM kept),
item_counts AS (SELECT item, count(*) AS n FROM members GROUP BY item),
pairs AS (
  SELECT a.item AS item_a, b.item AS item_b, count(*) AS pair_basket_count
  FROM members a JOIN members b ON a.basket_id = b.basket_id AND a.item < b.item
  GROUP BY ALL
),
pair_counts AS (
  SELECT p.item_a, p.item_b, p.pair_basket_count, ca.n AS count_a, cb.n AS count_b,
         (SELECT count(*) FROM kept) AS basket_count
  FROM pairs p JOIN item_counts ca ON ca.item = p.item_a JOIN item_counts cb ON cb.item = p.item_b
),
depts AS (
  SELECT commodity, department, lines FROM (
    SELECT commodity, department, count(*) AS lines,
           row_number() OVER (PARTITION BY commodity ORDER BY count(*) DESC, department) AS rn
    FROM cl GROUP BY commodity, department)
  WHERE rn = 1
),
rules AS (
  SELECT r.item_a, r.item_b, coalesce(da.department, 'UNKNOWN') AS department_a,
         coalesce(db.department, 'UNKNOWN') AS department_b, r.basket_count, r.pair_basket_count,
         r.pair_basket_count::DOUBLE / r.basket_count AS support,
         r.pair_basket_count::DOUBLE / r.count_a AS confidence_a_to_b,
         r.pair_basket_count::DOUBLE / r.count_b AS confidence_b_to_a,
         (r.pair_basket_count::DOUBLE / r.basket_count)
           / ((r.count_a::DOUBLE / r.basket_count) * (r.count_b::DOUBLE / r.basket_count)) AS lift
  FROM pair_counts r
  LEFT JOIN depts da ON da.commodity = r.item_a LEFT JOIN depts db ON db.commodity = r.item_b
  WHERE r.pair_basket_count >= 75
),
report AS (
  SELECT item_a, item_b, department_a, department_b, basket_count, pair_basket_count,
         round_even(support * 1e6, 0) / 1e6 + 0.0 AS support,
         round_even(confidence_a_to_b * 1e6, 0) / 1e6 + 0.0 AS confidence_a_to_b,
         round_even(confidence_b_to_a * 1e6, 0) / 1e6 + 0.0 AS confidence_b_to_a,
         round_even(lift * 1e6, 0) / 1e6 + 0.0 AS lift,
         item_a || ' + ' || item_b AS category_affinity,
         CASE WHEN confidence_a_to_b >= confidence_b_to_a THEN item_a ELSE item_b END AS anchor_item,
         CASE WHEN confidence_a_to_b >= confidence_b_to_a THEN item_b ELSE item_a END AS recommended_item,
         round_even(greatest(confidence_a_to_b, confidence_b_to_a) * 1e6, 0) / 1e6 + 0.0
           AS recommendation_confidence,
         'Recommend ' || CASE WHEN confidence_a_to_b >= confidence_b_to_a THEN item_b ELSE item_a END
           || ' to baskets containing ' || CASE WHEN confidence_a_to_b >= confidence_b_to_a THEN item_a ELSE item_b END
           AS cross_sell_opportunity
  FROM rules
)"""

_WITH = "WITH " + LINES_CTE + "," + COMMODITY_BODY

COMMODITY_LINES_SQL = _WITH + "\nSELECT * FROM cl"
TOP_COMMODITIES_SQL = _WITH + "\nSELECT * FROM top"
BASKET_ITEMSETS_SQL = _WITH + "\nSELECT * FROM kept"
COMMODITY_PAIR_COUNTS_SQL = _WITH + "\nSELECT * FROM pair_counts"
COMMODITY_DEPARTMENTS_SQL = _WITH + "\nSELECT * FROM depts"
BASKET_AFFINITY_REPORT_SQL = _WITH + "\nSELECT * FROM report"

RULE_LEADERBOARD_SQL = _WITH + """
SELECT * FROM (
  SELECT 'lift' AS list,
         row_number() OVER (ORDER BY lift DESC, pair_basket_count DESC, item_a, item_b)::INT AS rank,
         item_a, item_b, pair_basket_count, support, lift, cross_sell_opportunity
  FROM report
  UNION ALL
  SELECT 'support' AS list,
         row_number() OVER (ORDER BY support DESC, pair_basket_count DESC, item_a, item_b)::INT AS rank,
         item_a, item_b, pair_basket_count, support, lift, cross_sell_opportunity
  FROM report)
WHERE rank <= 25"""
