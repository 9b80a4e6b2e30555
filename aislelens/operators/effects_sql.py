"""DuckDB statements that state what the effect, history, retention and offer queries return."""

from aislelens.operators.baskets_sql import COMMODITY_BODY
from aislelens.operators.promotion_sql import WINDOWS_CTE
from aislelens.operators.rfm_sql import LINES_CTE

# One row for every campaign and household, buyer or not.
CHANGES_CTE = WINDOWS_CTE + """,
rivals AS (
  SELECT DISTINCT c.campaign, r.product_id
  FROM cprod c JOIN product p USING (product_id) JOIN product r ON r.commodity_desc = p.commodity_desc
  WHERE NOT EXISTS (FROM cprod x WHERE x.campaign = c.campaign AND x.product_id = r.product_id)
),
goods AS (SELECT *, 'promoted' AS kind FROM cprod UNION ALL SELECT *, 'rival' FROM rivals),
sold AS (
  SELECT g.kind, g.campaign, l.household_key,
         sum(CASE WHEN l.day BETWEEN w.start_day AND w.end_day THEN l.sales_value
                  WHEN l.day BETWEEN w.pre_start_day AND w.pre_end_day THEN -l.sales_value * w.pre_scale
                  ELSE 0 END::DOUBLE) AS change
  FROM lines l JOIN goods g USING (product_id) JOIN windows w USING (campaign) GROUP BY ALL
),
changes AS (
  SELECT c.campaign, b.household_key, e.household_key IS NOT NULL AS exposed,
         coalesce(p.change, 0) AS change, coalesce(r.change, 0) AS rival_change
  FROM cohorts c CROSS JOIN buyers b LEFT JOIN expo e USING (campaign, household_key)
  LEFT JOIN (FROM sold WHERE kind = 'promoted') p USING (campaign, household_key)
  LEFT JOIN (FROM sold WHERE kind = 'rival') r USING (campaign, household_key)
)"""

CAMPAIGN_EFFECT_INTERVAL_SQL = "WITH " + CHANGES_CTE + """,
effect AS (
  SELECT campaign, count(*) FILTER (exposed) AS ne, count(*) FILTER (NOT exposed) AS nc,
         ne * (avg(change) FILTER (exposed) - coalesce(avg(change) FILTER (NOT exposed), 0)) AS revenue,
         CASE WHEN ne > 1 AND nc > 1 THEN ne * sqrt(var_samp(change) FILTER (exposed) / ne
                                                    + var_samp(change) FILTER (NOT exposed) / nc) END AS error
  FROM changes GROUP BY campaign
)
SELECT campaign, round(revenue, 6) AS incremental_revenue, round(error, 6) AS standard_error,
       round(revenue - 1.96 * error, 6) AS lower_95, round(revenue + 1.96 * error, 6) AS upper_95
FROM effect"""

CAMPAIGN_SWITCHING_EFFECT_SQL = "WITH " + CHANGES_CTE + """,
effect AS (
  SELECT campaign, count(*) FILTER (exposed)
           * (avg(change) FILTER (exposed) - coalesce(avg(change) FILTER (NOT exposed), 0)) AS promoted,
         count(*) FILTER (exposed)
           * (avg(rival_change) FILTER (exposed) - coalesce(avg(rival_change) FILTER (NOT exposed), 0)) AS rival
  FROM changes GROUP BY campaign
)
SELECT campaign, (SELECT count(*) FROM rivals r WHERE r.campaign = e.campaign) AS rival_products,
       round(promoted, 6) AS promoted_incremental_revenue, round(rival, 6) AS rival_incremental_revenue,
       round(promoted + rival, 6) AS net_incremental_revenue
FROM effect e"""

# Scores of every household at every campaign's start, from the lines before it.
EARLIER_SCORES_CTE = CHANGES_CTE + """,
earlier AS (
  SELECT w.campaign, l.household_key, w.start_day - max(l.day) AS recency, count(DISTINCT basket_id) AS frequency,
         sum(sales_value) AS monetary
  FROM windows w JOIN lines l ON l.day < w.start_day GROUP BY w.campaign, l.household_key, w.start_day
),
placed AS (
  SELECT *, count(*) OVER (PARTITION BY campaign) AS n,
         row_number() OVER (PARTITION BY campaign ORDER BY recency DESC, household_key) AS kr,
         row_number() OVER (PARTITION BY campaign ORDER BY frequency, household_key) AS kf,
         row_number() OVER (PARTITION BY campaign ORDER BY monetary, household_key) AS km
  FROM earlier
),
then_scored AS (
  SELECT campaign, household_key, monetary,
         CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (kr - 1) + n - 2) // (n - 1)) END AS r,
         CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (kf - 1) + n - 2) // (n - 1)) END AS f,
         CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (km - 1) + n - 2) // (n - 1)) END AS m
  FROM placed
)"""

CAMPAIGN_MATCHED_EFFECT_SQL = "WITH " + EARLIER_SCORES_CTE + """,
people AS (
  SELECT c.*, s.f, s.m, coalesce(s.monetary, 0)::DOUBLE AS spent
  FROM changes c LEFT JOIN then_scored s USING (campaign, household_key)
),
strata AS (
  SELECT campaign, count(*) FILTER (exposed) AS ne,
         avg(change) FILTER (exposed) - avg(change) FILTER (NOT exposed) AS gain,
         avg(spent) FILTER (exposed) - avg(spent) FILTER (NOT exposed) AS gap
  FROM people GROUP BY campaign, f, m
),
matched AS (
  SELECT campaign, sum(ne)::BIGINT AS households, sum(ne * gain) AS gain, sum(ne * gap) / sum(ne) AS gap
  FROM strata WHERE gain IS NOT NULL GROUP BY campaign
)
SELECT p.campaign, coalesce(any_value(m.households), 0) AS matched_households,
       round(any_value(m.gain), 6) AS incremental_revenue,
       round(avg(spent) FILTER (exposed) - avg(spent) FILTER (NOT exposed), 6) AS spend_gap,
       round(any_value(m.gap), 6) AS matched_spend_gap
FROM people p LEFT JOIN matched m USING (campaign) GROUP BY p.campaign"""

TARGETING_AT_CAMPAIGN_START_SQL = "WITH " + EARLIER_SCORES_CTE + """,
then_segmented AS (
  SELECT campaign, household_key, e.household_key IS NOT NULL AS exposed,
         CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
              WHEN r >= 3 AND f >= 4 THEN 'Loyal Customers'
              WHEN r >= 4 AND f IN (2, 3) THEN 'Potential Loyalists'
              WHEN r = 5 AND f <= 2 THEN 'New or Recent'
              WHEN m = 5 AND f <= 3 THEN 'Big Spenders'
              WHEN r <= 2 AND (f >= 4 OR m >= 4) THEN 'At Risk High Value'
              WHEN r <= 2 AND f <= 2 THEN 'Hibernating'
              ELSE 'Needs Attention' END AS segment
  FROM then_scored LEFT JOIN expo e USING (campaign, household_key)
  WHERE campaign IN (SELECT campaign FROM cprod)
),
spent AS (
  SELECT w.campaign, l.household_key,
         sum(l.sales_value) FILTER (l.day BETWEEN w.start_day AND w.end_day)::DOUBLE AS during,
         sum(l.sales_value) FILTER (l.day BETWEEN w.pre_start_day AND w.pre_end_day)::DOUBLE AS pre
  FROM lines l JOIN cprod USING (product_id) JOIN windows w USING (campaign) GROUP BY ALL
),
cells AS (
  SELECT segment, campaign, count(*) AS households, count(*) FILTER (exposed) AS ne, households - ne AS nc,
         coalesce(sum(during) FILTER (exposed), 0) / ne AS t, coalesce(sum(pre) FILTER (exposed), 0) / ne AS t0,
         coalesce(sum(during) FILTER (NOT exposed), 0) / nc AS c, coalesce(sum(pre) FILTER (NOT exposed), 0) / nc AS c0,
         count(during) FILTER (exposed) / ne AS t_buyers, count(during) FILTER (NOT exposed) / nc AS c_buyers
  FROM then_segmented LEFT JOIN spent USING (campaign, household_key)
  GROUP BY ALL HAVING ne >= 15 AND nc > 0
),
effect AS (
  SELECT *, CASE WHEN c > 0 THEN (t - c) / c * 100 ELSE 0 END AS lift,
         ne * (t - t0 * pre_scale - (c - c0 * pre_scale)) AS gain
  FROM cells JOIN windows USING (campaign)
)
SELECT segment, campaign, households AS segment_households, ne AS exposed_households, nc AS control_households,
       round(lift, 6) AS lift_pct, round(gain, 6) AS estimated_incremental_revenue,
       gain > 0 AND lift > 0 AND t_buyers >= c_buyers AS targeting_opportunity_flag
FROM effect"""

HOUSEHOLD_CROSS_SELL_OFFERS_SQL = "WITH " + LINES_CTE + "," + COMMODITY_BODY + """,
bought AS (
  SELECT DISTINCT household_key, coalesce(commodity_desc, 'UNKNOWN') AS commodity
  FROM lines LEFT JOIN product USING (product_id)
),
fitting AS (
  SELECT household_key, recommended_item, anchor_item AS because_of, recommendation_confidence AS confidence
  FROM bought b JOIN report r ON r.anchor_item = b.commodity
  WHERE 'UNKNOWN' NOT IN (anchor_item, recommended_item)
    AND NOT EXISTS (FROM bought x WHERE x.household_key = b.household_key AND x.commodity = r.recommended_item)
  QUALIFY row_number() OVER (PARTITION BY household_key, recommended_item ORDER BY confidence DESC, because_of) = 1
)
SELECT *, row_number() OVER (PARTITION BY household_key ORDER BY confidence DESC, recommended_item)::INT AS offer_rank
FROM fitting"""

BASKET_RULES_MULTI_ITEM_SQL = "WITH RECURSIVE " + LINES_CTE + "," + COMMODITY_BODY + """,
found AS (
  SELECT [item] AS items, list(basket_id) AS baskets FROM members GROUP BY item HAVING count(*) >= 75
  UNION ALL
  SELECT list_append(f.items, m.item), list(m.basket_id)
  FROM (SELECT items, unnest(baskets) AS basket_id FROM found) f JOIN members m ON m.basket_id = f.basket_id AND m.item > f.items[-1]
  GROUP BY f.items, m.item HAVING count(*) >= 75
),
counted AS (SELECT items, len(baskets) AS n FROM found),
sided AS (SELECT items, n, unnest(items) AS item FROM counted WHERE len(items) > 2)
SELECT a.items AS anchor_items, r.item AS recommended_item, t.n AS basket_count, r.n AS rule_basket_count,
       r.n / t.n AS support, r.n / a.n AS confidence, r.n / a.n / (i.n / t.n) AS lift
FROM (SELECT count(*) AS n FROM kept) t CROSS JOIN sided r JOIN counted a ON a.items = list_filter(r.items, lambda x: x != r.item) JOIN counted i ON i.items = [r.item]"""

PURCHASE_SEQUENCES_SQL = "WITH RECURSIVE " + LINES_CTE + """,
bought AS (
  SELECT DISTINCT household_key, day, coalesce(commodity_desc, 'UNKNOWN') AS commodity
  FROM lines LEFT JOIN product USING (product_id)
),
followed AS (
  SELECT household_key, [commodity] AS sequence, day FROM bought
  UNION
  SELECT household_key, list_append(f.sequence, b.commodity), b.day
  FROM followed f JOIN bought b USING (household_key)
  WHERE b.day BETWEEN f.day + 1 AND f.day + 30 AND len(f.sequence) < 4
),
counted AS (SELECT sequence, count(DISTINCT household_key) AS households FROM followed GROUP BY sequence)
SELECT c.sequence, len(c.sequence)::INT AS steps, c.households, c.households / p.households AS follow_rate
FROM counted c JOIN counted p ON p.sequence = c.sequence[:-2]
WHERE len(c.sequence) > 1 AND 10 * c.households >= (SELECT count(DISTINCT household_key) FROM lines)"""

HOUSEHOLD_RETENTION_COHORTS_SQL = "WITH " + LINES_CTE + """,
dated AS (SELECT household_key, sales_value, (day - (SELECT min(day) FROM lines)) // 30 AS period FROM lines),
members AS (SELECT household_key, min(period) AS cohort FROM dated GROUP BY ALL),
sizes AS (SELECT cohort, count(*) AS households FROM members GROUP BY ALL)
SELECT s.cohort::INT AS cohort, p.period::INT AS period, s.households AS cohort_households,
       count(DISTINCT d.household_key) AS active_households, active_households / s.households AS retention_rate,
       coalesce(sum(d.sales_value), 0)::DECIMAL(28, 2) AS sales
FROM sizes s JOIN (SELECT unnest(range((SELECT max(period) FROM dated) + 1)) AS period) p ON p.period >= s.cohort
LEFT JOIN (dated JOIN members USING (household_key)) d ON d.cohort = s.cohort AND d.period = p.period
GROUP BY s.cohort, p.period, s.households"""


STREAMING_LAPSE_ALERTS_SQL = "WITH " + LINES_CTE + """,
visits AS (SELECT DISTINCT household_key, day FROM lines),
gaps AS (
  SELECT household_key, day, day - lag(day) OVER w AS gap, lead(day) OVER w AS returned_day
  FROM visits WINDOW w AS (PARTITION BY household_key ORDER BY day)
),
longest AS (SELECT *, max(gap) OVER (PARTITION BY household_key ORDER BY day) AS longest_gap FROM gaps)
SELECT household_key, day AS last_purchase_day, longest_gap, day + longest_gap + 1 AS alert_day, returned_day
FROM longest
WHERE alert_day <= (SELECT max(day) FROM lines) AND (returned_day IS NULL OR returned_day > alert_day)"""
