"""DuckDB statements that state what the coupon dependency queries return."""

from aislelens.operators.rfm_sql import LINES_CTE, SCORES_CTE

CLASSES_BODY = """
classes AS (
  SELECT household_key, basket_id, day, product_id, sales_value,
         (abs(coupon_disc) + abs(coupon_match_disc))::DECIMAL(18,2) AS coupon_discount_abs,
         (-least(retail_disc, 0) - least(coupon_disc, 0) - least(coupon_match_disc, 0))::DECIMAL(18,2)
           AS deal_discount_abs
  FROM lines
),
flagged AS (
  SELECT *, coupon_discount_abs > 0 AS is_coupon_line, deal_discount_abs > 0 AS is_deal_line,
         deal_discount_abs = 0 AS is_full_price_line
  FROM classes
),
profile AS (
  SELECT household_key, sum(sales_value)::DOUBLE AS total_sales, count(DISTINCT basket_id) AS total_baskets,
         count(DISTINCT day) AS total_purchase_days, min(day)::INT AS first_purchase_day,
         max(day)::INT AS last_purchase_day, sum(coupon_discount_abs)::DOUBLE AS coupon_discount_abs,
         sum(deal_discount_abs)::DOUBLE AS deal_discount_abs,
         coalesce(sum(sales_value) FILTER (WHERE is_coupon_line), 0)::DOUBLE AS coupon_sales,
         coalesce(sum(sales_value) FILTER (WHERE is_deal_line), 0)::DOUBLE AS deal_sales,
         count(DISTINCT basket_id) FILTER (WHERE is_coupon_line) AS coupon_baskets,
         count(DISTINCT basket_id) FILTER (WHERE is_deal_line) AS deal_baskets
  FROM flagged GROUP BY household_key
),
profile2 AS (
  SELECT *, CASE WHEN total_sales = 0 THEN 0.0 ELSE coupon_sales / total_sales END AS coupon_dependency_ratio,
         CASE WHEN total_sales = 0 THEN 0.0 ELSE deal_sales / total_sales END AS deal_dependency_ratio
  FROM profile
),
history AS (
  SELECT household_key, min(day)::INT AS first_coupon_day, max(day)::INT AS last_coupon_day,
         count(coupon_upc) AS coupon_redemptions, count(DISTINCT campaign) AS redeemed_campaigns,
         count(coupon_upc) > 0 AS coupon_user_flag
  FROM coupon_redempt WHERE household_key IS NOT NULL GROUP BY household_key
),
near AS (
  SELECT f.*, f.day - h.first_coupon_day AS off
  FROM flagged f JOIN history h USING (household_key)
  WHERE h.coupon_user_flag AND f.day - h.first_coupon_day BETWEEN -90 AND 90 AND f.day <> h.first_coupon_day
),
win AS (
  SELECT household_key,
         sum(sales_value) FILTER (WHERE off BETWEEN -90 AND -1) AS pre,
         sum(sales_value) FILTER (WHERE off BETWEEN 1 AND 30) AS s30,
         count(DISTINCT basket_id) FILTER (WHERE off BETWEEN 1 AND 30) AS b30,
         sum(sales_value) FILTER (WHERE off BETWEEN 1 AND 60) AS s60,
         count(DISTINCT basket_id) FILTER (WHERE off BETWEEN 1 AND 60) AS b60,
         sum(sales_value) FILTER (WHERE off BETWEEN 1 AND 90) AS s90,
         count(DISTINCT basket_id) FILTER (WHERE off BETWEEN 1 AND 90) AS b90,
         sum(sales_value) FILTER (WHERE off BETWEEN 1 AND 90 AND is_full_price_line) AS fp,
         sum(sales_value) FILTER (WHERE off BETWEEN 1 AND 90 AND is_deal_line) AS deal
  FROM near GROUP BY household_key
),
post_windows AS (
  SELECT p.household_key, coalesce(w.pre, 0)::DOUBLE AS pre_90d_sales,
         coalesce(w.s30, 0)::DOUBLE AS post_30d_sales, coalesce(w.b30, 0) AS post_30d_baskets,
         coalesce(w.s60, 0)::DOUBLE AS post_60d_sales, coalesce(w.b60, 0) AS post_60d_baskets,
         coalesce(w.s90, 0)::DOUBLE AS post_90d_sales, coalesce(w.b90, 0) AS post_90d_baskets,
         coalesce(w.fp, 0)::DOUBLE AS full_price_post_90d_sales, coalesce(w.deal, 0)::DOUBLE AS deal_post_90d_sales
  FROM profile p LEFT JOIN win w USING (household_key)
),
flags AS (
  SELECT p.household_key, coalesce(h.coupon_user_flag, false) AS coupon_user_flag,
         (CASE WHEN coalesce(h.coupon_user_flag, false) THEN (SELECT max(day) FROM lines) - h.first_coupon_day
               ELSE 0 END)::INT AS available_post_days,
         w.post_90d_baskets > 0 AS post_coupon_repeat_flag,
         w.full_price_post_90d_sales > 0 AS full_price_after_coupon_flag,
         (w.post_90d_baskets > 0 AND NOT w.full_price_post_90d_sales > 0 AND w.deal_post_90d_sales > 0)
           AS deal_only_after_coupon_flag,
         w.post_90d_sales - w.pre_90d_sales AS post_90d_incremental_vs_pre_90d,
         CASE WHEN p.coupon_discount_abs = 0 THEN 0.0
              ELSE (w.post_90d_sales - w.pre_90d_sales) / p.coupon_discount_abs END AS subsidy_efficiency
  FROM profile p LEFT JOIN history h USING (household_key) JOIN post_windows w USING (household_key)
)"""

STRATEGY_BODY = """
strategy AS (
  SELECT p.household_key, s.segment, f.coupon_user_flag,
         CASE WHEN NOT f.coupon_user_flag AND s.segment IN ('Hibernating', 'At Risk High Value') THEN 'Winback Test'
              WHEN NOT f.coupon_user_flag THEN 'No Deal Needed'
              WHEN f.available_post_days < 30 THEN 'Insufficient Post Window'
              WHEN w.post_90d_baskets = 0 THEN 'Stop Subsidy'
              WHEN w.full_price_post_90d_sales > 0 AND w.post_90d_sales >= w.pre_90d_sales
                   AND p.coupon_dependency_ratio <= 0.5 THEN 'Keep Deal'
              WHEN w.full_price_post_90d_sales > 0 AND w.post_90d_sales >= w.pre_90d_sales THEN 'Reduce Deal'
              WHEN f.deal_only_after_coupon_flag OR p.deal_dependency_ratio >= 0.8 THEN 'Reduce Deal'
              WHEN w.post_90d_sales < 0.5 * w.pre_90d_sales THEN 'Stop Subsidy'
              ELSE 'Test Smaller Deal' END AS deal_strategy_recommendation,
         w.post_30d_baskets, w.post_60d_baskets, w.post_90d_baskets, f.full_price_after_coupon_flag,
         f.deal_only_after_coupon_flag, f.post_90d_incremental_vs_pre_90d, f.subsidy_efficiency
  FROM profile2 p JOIN post_windows w USING (household_key) JOIN flags f USING (household_key)
  LEFT JOIN segments s USING (household_key)
),
mix AS (
  SELECT g.segment, k.strategy, coalesce(c.n, 0) AS households
  FROM (SELECT DISTINCT segment FROM strategy) g
  CROSS JOIN (VALUES ('Insufficient Post Window'), ('Keep Deal'), ('No Deal Needed'), ('Reduce Deal'),
                     ('Stop Subsidy'), ('Test Smaller Deal'), ('Winback Test')) AS k(strategy)
  LEFT JOIN (SELECT segment, deal_strategy_recommendation AS strategy, count(*) AS n FROM strategy GROUP BY ALL) c
    ON c.segment = g.segment AND c.strategy = k.strategy
),
seg_users AS (
  SELECT segment, count(*) AS households, count(*) FILTER (WHERE coupon_user_flag) AS coupon_households,
         count(*) FILTER (WHERE coupon_user_flag AND post_30d_baskets > 0) AS r30,
         count(*) FILTER (WHERE coupon_user_flag AND post_60d_baskets > 0) AS r60,
         count(*) FILTER (WHERE coupon_user_flag AND post_90d_baskets > 0) AS r90,
         count(*) FILTER (WHERE coupon_user_flag AND full_price_after_coupon_flag) AS fp,
         count(*) FILTER (WHERE coupon_user_flag AND deal_only_after_coupon_flag) AS dealonly
  FROM strategy GROUP BY segment
)"""

STRATEGY_CTE = SCORES_CTE + "," + CLASSES_BODY + "," + STRATEGY_BODY

_WITH_CLASSES = "WITH " + LINES_CTE + "," + CLASSES_BODY

COUPON_LINE_CLASSES_SQL = _WITH_CLASSES + "\nSELECT * FROM flagged"
HOUSEHOLD_DEAL_PROFILE_SQL = _WITH_CLASSES + "\nSELECT * FROM profile2"
REDEMPTION_HISTORY_SQL = _WITH_CLASSES + "\nSELECT * FROM history"
STREAMING_REDEMPTION_HISTORY_SQL = REDEMPTION_HISTORY_SQL
POST_COUPON_WINDOWS_SQL = _WITH_CLASSES + "\nSELECT * FROM post_windows"
COUPON_RETENTION_FLAGS_SQL = _WITH_CLASSES + "\nSELECT * FROM flags"

HOUSEHOLD_DEAL_STRATEGY_SQL = "WITH " + STRATEGY_CTE + """
SELECT household_key, segment, coupon_user_flag, deal_strategy_recommendation FROM strategy"""

COUPON_STRATEGY_MIX_SQL = "WITH " + STRATEGY_CTE + "\nSELECT * FROM mix"

COUPON_SEGMENT_STRATEGY_SQL = "WITH " + STRATEGY_CTE + """,
wide AS (
  SELECT segment,
         sum(households) FILTER (WHERE strategy = 'Winback Test') AS w,
         sum(households) FILTER (WHERE strategy = 'Stop Subsidy') AS s,
         sum(households) FILTER (WHERE strategy = 'Keep Deal') AS k,
         sum(households) FILTER (WHERE strategy = 'Reduce Deal') AS r,
         sum(households) FILTER (WHERE strategy = 'Test Smaller Deal') AS t
  FROM mix GROUP BY segment
)
SELECT u.segment, u.households, u.coupon_households,
       CASE WHEN w >= 0.35 * u.households THEN 'Run controlled winback test'
            WHEN u.coupon_households = 0 THEN 'No coupon readout yet'
            WHEN s >= 0.35 * u.coupon_households THEN 'Reduce or stop broad couponing'
            WHEN k >= 0.35 * u.coupon_households THEN 'Continue targeted deals'
            WHEN r + t >= 0.35 * u.coupon_households THEN 'Use smaller or less frequent deals'
            ELSE 'Maintain selective testing' END AS segment_coupon_strategy
FROM seg_users u JOIN wide USING (segment)"""

COUPON_SEGMENT_REPEAT_RATES_SQL = "WITH " + STRATEGY_CTE + """
SELECT segment, households, coupon_households, r30 AS post_30d_repeat_households,
       r60 AS post_60d_repeat_households, r90 AS post_90d_repeat_households,
       fp AS full_price_post_90d_households, dealonly AS deal_only_after_coupon_households,
       CASE WHEN coupon_households = 0 THEN 0.0 ELSE r30::DOUBLE / coupon_households END AS post_30d_repeat_rate,
       CASE WHEN coupon_households = 0 THEN 0.0 ELSE r60::DOUBLE / coupon_households END AS post_60d_repeat_rate,
       CASE WHEN coupon_households = 0 THEN 0.0 ELSE r90::DOUBLE / coupon_households END AS post_90d_repeat_rate,
       CASE WHEN coupon_households = 0 THEN 0.0 ELSE fp::DOUBLE / coupon_households END AS full_price_post_90d_rate,
       CASE WHEN coupon_households = 0 THEN 0.0 ELSE dealonly::DOUBLE / coupon_households END
         AS deal_only_after_coupon_rate,
       coupon_households::DOUBLE / households AS coupon_user_rate,
       CASE WHEN sum(coupon_households) OVER () = 0 THEN 0.0
            ELSE coupon_households::DOUBLE / sum(coupon_households) OVER () END AS coupon_user_share
FROM seg_users"""

COUPON_USER_LEADERBOARD_SQL = "WITH " + STRATEGY_CTE + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY post_90d_incremental_vs_pre_90d DESC, household_key)::INT AS rank,
         household_key, segment, post_90d_incremental_vs_pre_90d, subsidy_efficiency, deal_strategy_recommendation
  FROM strategy WHERE coupon_user_flag)
WHERE rank <= 25"""
