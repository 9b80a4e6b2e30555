"""DuckDB statements that state what the promotion and targeting queries return."""

from aislelens.operators.rfm_sql import LINES_CTE, SCORES_CTE

WINDOWS_BODY = """
camp AS (
  SELECT campaign, description AS promotion_type, start_day, end_day
  FROM (SELECT *, row_number() OVER (PARTITION BY campaign ORDER BY start_day, end_day, description) AS rn
        FROM campaign_desc WHERE campaign IS NOT NULL)
  WHERE rn = 1
),
bounds AS (SELECT min(day) AS min_day, max(day) AS max_day FROM lines),
w1 AS (
  SELECT c.campaign, c.promotion_type, c.start_day, least(c.end_day, b.max_day) AS end_day,
         least(c.end_day, b.max_day) - c.start_day + 1 AS window_days, b.min_day
  FROM camp c CROSS JOIN bounds b WHERE c.start_day <= b.max_day
),
w2 AS (
  SELECT *, greatest(min_day, start_day - window_days) AS ps, start_day - 1 AS pe,
         greatest(start_day - 1 - greatest(min_day, start_day - window_days) + 1, 0) AS pre_days
  FROM w1
),
windows AS (
  SELECT campaign, promotion_type, start_day, end_day::INT AS end_day, window_days::INT AS window_days,
         CASE WHEN pre_days > 0 THEN ps END::INT AS pre_start_day,
         CASE WHEN pre_days > 0 THEN pe END::INT AS pre_end_day,
         pre_days::INT AS pre_days,
         CASE WHEN pre_days = 0 THEN 0.0 ELSE window_days::DOUBLE / pre_days END AS pre_scale
  FROM w2
),
buyers AS (SELECT DISTINCT household_key FROM lines),
expo AS (SELECT DISTINCT campaign, household_key FROM campaign_table
         WHERE campaign IS NOT NULL AND household_key IS NOT NULL),
expo_buy AS (SELECT * FROM expo WHERE household_key IN (SELECT household_key FROM buyers)),
cprod AS (SELECT DISTINCT campaign, product_id FROM coupon WHERE campaign IS NOT NULL AND product_id IS NOT NULL),
cohorts AS (
  SELECT w.campaign, (SELECT count(*) FROM buyers) AS all_households, x.exposed_households,
         (SELECT count(*) FROM buyers) - x.exposed_households AS control_households, p.campaign_products
  FROM windows w
  JOIN (SELECT campaign, count(*) AS campaign_products FROM cprod GROUP BY campaign) p USING (campaign)
  JOIN (SELECT campaign, count(*) AS exposed_households FROM expo_buy GROUP BY campaign) x USING (campaign)
)"""

WINDOWS_CTE = LINES_CTE + "," + WINDOWS_BODY

CELLS = """(VALUES ('treatment', 'during'), ('treatment', 'pre'), ('control', 'during'), ('control', 'pre'))
           AS k(cohort, period)"""

PERIOD_BODY = """
promoted AS (
  SELECT w.campaign, l.household_key, l.basket_id, l.day, l.sales_value,
         abs(l.retail_disc + l.coupon_disc + l.coupon_match_disc) AS disc,
         CASE WHEN l.day BETWEEN w.start_day AND w.end_day THEN 'during' ELSE 'pre' END AS period
  FROM lines l JOIN cprod p ON l.product_id = p.product_id JOIN windows w ON w.campaign = p.campaign
  WHERE (l.day BETWEEN w.start_day AND w.end_day OR l.day BETWEEN w.pre_start_day AND w.pre_end_day)
),
labelled AS (
  SELECT pr.*, CASE WHEN e.household_key IS NOT NULL THEN 'treatment' ELSE 'control' END AS cohort
  FROM promoted pr LEFT JOIN expo e ON e.campaign = pr.campaign AND e.household_key = pr.household_key
),
agg AS (
  SELECT campaign, cohort, period, sum(sales_value)::DOUBLE AS revenue, count(DISTINCT household_key) AS buyers,
         count(DISTINCT basket_id) AS baskets, sum(disc)::DOUBLE AS discount_abs
  FROM labelled GROUP BY ALL
),
grid AS (
  SELECT c.campaign, k.cohort, k.period,
         CASE WHEN k.cohort = 'treatment' THEN c.exposed_households ELSE c.control_households END AS cohort_households
  FROM cohorts c CROSS JOIN """ + CELLS + """
),
pm AS (
  SELECT g.campaign, g.cohort, g.period, coalesce(a.revenue, 0.0) AS revenue, coalesce(a.buyers, 0) AS buyers,
         coalesce(a.baskets, 0) AS baskets, coalesce(a.discount_abs, 0.0) AS discount_abs, g.cohort_households,
         CASE WHEN g.cohort_households = 0 THEN 0.0 ELSE coalesce(a.revenue, 0.0) / g.cohort_households END
           AS revenue_per_household,
         CASE WHEN g.cohort_households = 0 THEN 0.0 ELSE coalesce(a.buyers, 0)::DOUBLE / g.cohort_households END
           AS buyer_rate
  FROM grid g LEFT JOIN agg a USING (campaign, cohort, period)
),
piv AS (
  SELECT campaign,
    max(CASE WHEN cohort = 'treatment' AND period = 'during' THEN revenue END) AS treatment_revenue,
    max(CASE WHEN cohort = 'control' AND period = 'during' THEN revenue END) AS control_revenue,
    max(CASE WHEN cohort = 'treatment' AND period = 'during' THEN revenue_per_household END) AS t,
    max(CASE WHEN cohort = 'control' AND period = 'during' THEN revenue_per_household END) AS c,
    max(CASE WHEN cohort = 'treatment' AND period = 'pre' THEN revenue_per_household END) AS t_pre,
    max(CASE WHEN cohort = 'control' AND period = 'pre' THEN revenue_per_household END) AS c_pre,
    max(CASE WHEN cohort = 'treatment' AND period = 'during' THEN buyer_rate END) AS treatment_buyer_rate,
    max(CASE WHEN cohort = 'control' AND period = 'during' THEN buyer_rate END) AS control_buyer_rate,
    max(CASE WHEN cohort = 'treatment' AND period = 'during' THEN discount_abs END) AS discount_investment
  FROM pm GROUP BY campaign
),
inc AS (
  SELECT p.campaign, p.treatment_revenue, p.control_revenue, p.t AS treatment_revenue_per_household,
         p.c AS control_revenue_per_household,
         p.t_pre * w.pre_scale AS treatment_pre_revenue_per_household_scaled,
         p.c_pre * w.pre_scale AS control_pre_revenue_per_household_scaled,
         CASE WHEN p.c > 0 THEN (p.t - p.c) / p.c * 100.0 ELSE 0.0 END AS lift_pct,
         (p.t - p.t_pre * w.pre_scale - (p.c - p.c_pre * w.pre_scale)) * co.exposed_households AS incremental_revenue
  FROM piv p JOIN windows w USING (campaign) JOIN cohorts co USING (campaign)
),
redeem AS (SELECT DISTINCT campaign, household_key FROM coupon_redempt
           WHERE campaign IS NOT NULL AND household_key IS NOT NULL),
rr AS (
  SELECT c.campaign, c.exposed_households, coalesce(r.n, 0) AS coupon_redeeming_households,
         coalesce(r.n, 0)::DOUBLE / c.exposed_households AS coupon_redemption_rate
  FROM cohorts c LEFT JOIN (SELECT campaign, count(*) AS n FROM redeem JOIN expo_buy USING (campaign, household_key)
                            GROUP BY campaign) r USING (campaign)
),
droi AS (
  SELECT i.campaign, i.incremental_revenue, i.lift_pct, p.discount_investment,
         CASE WHEN p.discount_investment = 0 THEN 0.0 ELSE i.incremental_revenue / p.discount_investment END
           AS observed_roi,
         p.treatment_buyer_rate, p.control_buyer_rate,
         (i.incremental_revenue > 0 AND i.lift_pct > 0 AND p.treatment_buyer_rate >= p.control_buyer_rate)
           AS true_incremental_flag
  FROM inc i JOIN piv p USING (campaign)
)"""

PERIOD_METRICS_CTE = WINDOWS_CTE + "," + PERIOD_BODY

CAMPAIGN_REFERENCE_INGEST_SQL = "WITH " + WINDOWS_CTE + "\nSELECT * FROM camp"
CAMPAIGN_WINDOWS_SQL = "WITH " + WINDOWS_CTE + "\nSELECT * FROM windows"
CAMPAIGN_COHORTS_SQL = "WITH " + WINDOWS_CTE + "\nSELECT * FROM cohorts"
CAMPAIGN_PERIOD_METRICS_SQL = "WITH " + PERIOD_METRICS_CTE + "\nSELECT * FROM pm"
CAMPAIGN_INCREMENTALITY_SQL = "WITH " + PERIOD_METRICS_CTE + "\nSELECT * FROM inc"
CAMPAIGN_REDEMPTION_RATE_SQL = "WITH " + PERIOD_METRICS_CTE + "\nSELECT * FROM rr"
CAMPAIGN_DISCOUNT_ROI_SQL = "WITH " + PERIOD_METRICS_CTE + "\nSELECT * FROM droi"

CAMPAIGN_LEADERBOARD_SQL = "WITH " + PERIOD_METRICS_CTE + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY d.incremental_revenue DESC, d.campaign)::INT AS rank, d.campaign,
         w.promotion_type, d.incremental_revenue, d.lift_pct, d.true_incremental_flag
  FROM droi d JOIN windows w USING (campaign))
WHERE rank <= 10"""

PROMOTED_PRODUCT_SALES_BY_DAY_SQL = "WITH " + WINDOWS_CTE + """,
days AS (
  SELECT campaign, unnest(range(start_day, end_day + 1)) AS day
  FROM windows WHERE campaign IN (SELECT campaign FROM cohorts)
),
dur AS (
  SELECT w.campaign, l.day, l.household_key, l.sales_value, (e.household_key IS NOT NULL) AS exposed
  FROM lines l JOIN cprod p ON l.product_id = p.product_id
  JOIN windows w ON w.campaign = p.campaign AND l.day BETWEEN w.start_day AND w.end_day
  LEFT JOIN expo e ON e.campaign = w.campaign AND e.household_key = l.household_key
),
daily AS (
  SELECT campaign, day,
         sum(CASE WHEN exposed THEN sales_value END)::DOUBLE AS es,
         sum(CASE WHEN NOT exposed THEN sales_value END)::DOUBLE AS cs,
         count(DISTINCT CASE WHEN exposed THEN household_key END) AS eb,
         count(DISTINCT CASE WHEN NOT exposed THEN household_key END) AS cb
  FROM dur GROUP BY ALL
)
SELECT d.campaign, d.day::INT AS day, coalesce(es, 0.0) AS exposed_sales, coalesce(cs, 0.0) AS control_sales,
       coalesce(eb, 0) AS exposed_buyers, coalesce(cb, 0) AS control_buyers
FROM days d LEFT JOIN daily USING (campaign, day)"""

CAMPAIGN_WEEKLY_LIFT_SQL = "WITH " + WINDOWS_CTE + """,
dur AS (
  SELECT w.campaign, (l.day - w.start_day) // 7 + 1 AS week, l.sales_value,
         (e.household_key IS NOT NULL) AS exposed
  FROM lines l JOIN cprod p ON l.product_id = p.product_id
  JOIN windows w ON w.campaign = p.campaign AND l.day BETWEEN w.start_day AND w.end_day
  LEFT JOIN expo e ON e.campaign = w.campaign AND e.household_key = l.household_key
),
weeks AS (
  SELECT w.campaign, (d.day - w.start_day) // 7 + 1 AS week, min(d.day) AS first_day, max(d.day) AS last_day
  FROM windows w, LATERAL (SELECT unnest(range(w.start_day, w.end_day + 1)) AS day) d
  WHERE w.campaign IN (SELECT campaign FROM cohorts)
  GROUP BY ALL
),
sums AS (
  SELECT campaign, week, coalesce(sum(sales_value) FILTER (WHERE exposed), 0)::DOUBLE AS es,
         coalesce(sum(sales_value) FILTER (WHERE NOT exposed), 0)::DOUBLE AS cs
  FROM dur GROUP BY ALL
),
per_hh AS (
  SELECT k.campaign, k.week::INT AS week, k.first_day::INT AS first_day, k.last_day::INT AS last_day,
         coalesce(s.es, 0.0) AS exposed_sales, coalesce(s.cs, 0.0) AS control_sales,
         CASE WHEN c.exposed_households = 0 THEN 0.0 ELSE coalesce(s.es, 0.0) / c.exposed_households END AS t,
         CASE WHEN c.control_households = 0 THEN 0.0 ELSE coalesce(s.cs, 0.0) / c.control_households END AS c
  FROM weeks k JOIN cohorts c USING (campaign) LEFT JOIN sums s USING (campaign, week)
)
SELECT campaign, week, first_day, last_day, exposed_sales, control_sales, t AS exposed_sales_per_household,
       c AS control_sales_per_household, CASE WHEN c > 0 THEN (t - c) / c * 100.0 ELSE 0.0 END AS lift_pct
FROM per_hh"""

SEGMENT_COHORTS_CTE = SCORES_CTE + "," + WINDOWS_BODY + """,
seg_sizes AS (SELECT segment, count(*) AS segment_households FROM segments GROUP BY segment),
seg_expo AS (SELECT e.campaign, s.segment, count(*) AS exposed_households
             FROM expo e JOIN segments s USING (household_key) GROUP BY ALL),
seg_cohorts AS (
  SELECT x.segment, x.campaign, z.segment_households, x.exposed_households,
         z.segment_households - x.exposed_households AS control_households, p.campaign_products
  FROM seg_expo x JOIN seg_sizes z USING (segment)
  JOIN windows w ON w.campaign = x.campaign
  JOIN (SELECT campaign, count(*) AS campaign_products FROM cprod GROUP BY campaign) p ON p.campaign = x.campaign
  WHERE x.exposed_households >= 15 AND z.segment_households - x.exposed_households > 0
)"""

SEGMENT_INCREMENTALITY_CTE = SEGMENT_COHORTS_CTE + """,
s_promoted AS (
  SELECT w.campaign, s.segment, l.household_key, l.basket_id, l.sales_value,
         CASE WHEN l.day BETWEEN w.start_day AND w.end_day THEN 'during' ELSE 'pre' END AS period
  FROM lines l JOIN cprod p ON l.product_id = p.product_id JOIN windows w ON w.campaign = p.campaign
  JOIN segments s ON s.household_key = l.household_key
  WHERE (l.day BETWEEN w.start_day AND w.end_day OR l.day BETWEEN w.pre_start_day AND w.pre_end_day)
),
s_labelled AS (
  SELECT pr.*, CASE WHEN e.household_key IS NOT NULL THEN 'treatment' ELSE 'control' END AS cohort
  FROM s_promoted pr LEFT JOIN expo e ON e.campaign = pr.campaign AND e.household_key = pr.household_key
),
s_agg AS (
  SELECT segment, campaign, cohort, period, sum(sales_value)::DOUBLE AS revenue,
         count(DISTINCT household_key) AS buyers
  FROM s_labelled GROUP BY ALL
),
s_grid AS (
  SELECT c.segment, c.campaign, k.cohort, k.period,
         CASE WHEN k.cohort = 'treatment' THEN c.exposed_households ELSE c.control_households END AS n
  FROM seg_cohorts c CROSS JOIN """ + CELLS + """
),
s_pm AS (
  SELECT g.segment, g.campaign, g.cohort, g.period,
         CASE WHEN g.n = 0 THEN 0.0 ELSE coalesce(a.revenue, 0.0) / g.n END AS rph,
         CASE WHEN g.n = 0 THEN 0.0 ELSE coalesce(a.buyers, 0)::DOUBLE / g.n END AS br
  FROM s_grid g LEFT JOIN s_agg a USING (segment, campaign, cohort, period)
),
s_piv AS (
  SELECT segment, campaign,
    max(CASE WHEN cohort = 'treatment' AND period = 'during' THEN rph END) AS t,
    max(CASE WHEN cohort = 'control' AND period = 'during' THEN rph END) AS c,
    max(CASE WHEN cohort = 'treatment' AND period = 'pre' THEN rph END) AS t_pre,
    max(CASE WHEN cohort = 'control' AND period = 'pre' THEN rph END) AS c_pre,
    max(CASE WHEN cohort = 'treatment' AND period = 'during' THEN br END) AS treatment_buyer_rate,
    max(CASE WHEN cohort = 'control' AND period = 'during' THEN br END) AS control_buyer_rate
  FROM s_pm GROUP BY ALL
),
s_redeem AS (
  SELECT e.campaign, s.segment, count(*) AS n
  FROM (SELECT DISTINCT campaign, household_key FROM coupon_redempt
        WHERE campaign IS NOT NULL AND household_key IS NOT NULL) r
  JOIN expo e USING (campaign, household_key) JOIN segments s USING (household_key)
  GROUP BY ALL
),
s_inc AS (
  SELECT p.segment, p.campaign, w.promotion_type, p.t AS treatment_revenue_per_household,
         p.c AS control_revenue_per_household,
         p.t_pre * w.pre_scale AS treatment_pre_revenue_per_household_scaled,
         p.c_pre * w.pre_scale AS control_pre_revenue_per_household_scaled,
         p.treatment_buyer_rate, p.control_buyer_rate,
         CASE WHEN p.c > 0 THEN (p.t - p.c) / p.c * 100.0 ELSE 0.0 END AS lift_pct,
         p.t - p.t_pre * w.pre_scale - (p.c - p.c_pre * w.pre_scale) AS incremental_per_household,
         (p.t - p.t_pre * w.pre_scale - (p.c - p.c_pre * w.pre_scale)) * c.exposed_households
           AS estimated_incremental_revenue,
         coalesce(r.n, 0)::DOUBLE / c.exposed_households AS coupon_redemption_rate
  FROM s_piv p JOIN seg_cohorts c USING (segment, campaign) JOIN windows w ON w.campaign = p.campaign
  LEFT JOIN s_redeem r ON r.segment = p.segment AND r.campaign = p.campaign
),
s_rec AS (
  SELECT segment, campaign, estimated_incremental_revenue, lift_pct,
         (estimated_incremental_revenue > 0 AND lift_pct > 0 AND treatment_buyer_rate >= control_buyer_rate)
           AS targeting_opportunity_flag,
         CASE WHEN estimated_incremental_revenue > 0 AND lift_pct > 0 AND treatment_buyer_rate >= control_buyer_rate
                   AND lift_pct > 20 AND coupon_redemption_rate > 0 THEN 'High'
              WHEN estimated_incremental_revenue > 0 AND lift_pct > 0 AND treatment_buyer_rate >= control_buyer_rate
                   THEN 'Medium'
              ELSE 'Low' END AS recommendation_strength,
         CASE WHEN estimated_incremental_revenue > 0 AND lift_pct > 0 AND treatment_buyer_rate >= control_buyer_rate
              THEN 'Target ' || segment || ' with ' || promotion_type || ' style offers'
              ELSE 'Do not prioritize ' || segment || ' for ' || promotion_type || ' style offers' END
           AS targeting_recommendation
  FROM s_inc
)"""

SEGMENT_CAMPAIGN_COHORTS_SQL = "WITH " + SEGMENT_COHORTS_CTE + "\nSELECT * FROM seg_cohorts"
SEGMENT_CAMPAIGN_INCREMENTALITY_SQL = "WITH " + SEGMENT_INCREMENTALITY_CTE + "\nSELECT * FROM s_inc"
TARGETING_RECOMMENDATIONS_SQL = "WITH " + SEGMENT_INCREMENTALITY_CTE + "\nSELECT * FROM s_rec"

TARGETING_REVENUE_BY_SEGMENT_SQL = "WITH " + SEGMENT_INCREMENTALITY_CTE + """
SELECT segment, count(*) AS cells, count(*) FILTER (WHERE targeting_opportunity_flag) AS flagged_cells,
       sum(estimated_incremental_revenue) AS estimated_incremental_revenue,
       coalesce(sum(estimated_incremental_revenue) FILTER (WHERE targeting_opportunity_flag), 0.0) AS flagged_revenue
FROM s_rec GROUP BY segment"""
