"""DuckDB statements for question routing, ingest, quality and the streaming roll-ups."""

from aislelens.operators.questions import FALLBACK_TOPIC, TOPIC_KEYWORDS
from aislelens.operators.baskets_sql import COMMODITY_BODY
from aislelens.operators.coupons_sql import CLASSES_BODY, STRATEGY_BODY
from aislelens.operators.promotion_sql import PERIOD_BODY, PERIOD_METRICS_CTE, SEGMENT_INCREMENTALITY_CTE
from aislelens.operators.rfm_sql import LINES_CTE, PROFILES_CTE, SCORES_CTE


def _topic_case() -> str:
    arms = []
    for topic, words in TOPIC_KEYWORDS:
        cond = " OR ".join(f"contains(lower(question), '{w}')" for w in words)
        arms.append(f"WHEN {cond} THEN '{topic}'")
    return "CASE " + " ".join(arms) + f" ELSE '{FALLBACK_TOPIC}' END"


QUESTION_ROUTING_SQL = f"SELECT question_id, coalesce({_topic_case()}, '{FALLBACK_TOPIC}') AS topic " \
                       "FROM analyst_questions"
STREAMING_QUESTION_ROUTING_SQL = QUESTION_ROUTING_SQL

RAW_LINE_INGEST_SQL = """
SELECT household_key, basket_id, day, product_id, coalesce(quantity, 0) AS quantity,
       coalesce(sales_value, 0)::DECIMAL(18,2) AS sales_value, coalesce(retail_disc, 0)::DECIMAL(18,2) AS retail_disc,
       coalesce(coupon_disc, 0)::DECIMAL(18,2) AS coupon_disc,
       coalesce(coupon_match_disc, 0)::DECIMAL(18,2) AS coupon_match_disc
FROM transaction_data
WHERE household_key IS NOT NULL AND basket_id IS NOT NULL AND day IS NOT NULL AND product_id IS NOT NULL"""
STREAMING_LINE_INGEST_SQL = RAW_LINE_INGEST_SQL

STREAMING_DAILY_SALES_SQL = "WITH " + LINES_CTE + """
SELECT day, count(*) AS lines, count(DISTINCT basket_id) AS baskets, count(DISTINCT household_key) AS households,
       sum(sales_value)::DECIMAL(28,2) AS sales,
       count(*) FILTER (WHERE coupon_disc <> 0 OR coupon_match_disc <> 0) AS coupon_lines
FROM lines GROUP BY day"""

STREAMING_CAMPAIGN_REDEMPTIONS_SQL = """
SELECT campaign, count(*) AS redemptions, count(coupon_upc) AS coded_redemptions,
       count(DISTINCT household_key) AS households, min(day)::INT AS first_day, max(day)::INT AS last_day
FROM coupon_redempt WHERE household_key IS NOT NULL GROUP BY campaign"""

_NULL_KEYS = [("transaction_data", "household_key"), ("product", "product_id"), ("hh_demographic", "household_key"),
              ("campaign_desc", "campaign"), ("campaign_table", "household_key"), ("coupon", "product_id"),
              ("coupon_redempt", "household_key")]
_REFS = [("transaction_data", "unknown_product", "product_id", "product"),
         ("coupon", "unknown_product", "product_id", "product"),
         ("campaign_table", "unknown_campaign", "campaign", "campaign_desc"),
         ("coupon", "unknown_campaign", "campaign", "campaign_desc"),
         ("coupon_redempt", "unknown_campaign", "campaign", "campaign_desc"),
         ("campaign_table", "household_without_lines", "household_key", "transaction_data"),
         ("coupon_redempt", "household_without_lines", "household_key", "transaction_data")]


def _quality_sql() -> str:
    parts = []
    for t, key in _NULL_KEYS:
        parts.append(f"SELECT '{t}' AS table_name, 'rows' AS check_name, count(*) AS count FROM {t}")
        parts.append(f"SELECT '{t}', 'repeated_rows', (SELECT count(*) FROM {t}) - "
                     f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))")
        parts.append(f"SELECT '{t}', 'null_keys', count(*) FILTER (WHERE {key} IS NULL) FROM {t}")
    for t, check, key, target in _REFS:
        parts.append(f"SELECT '{t}', '{check}', count(*) FROM {t} x "
                     f"WHERE NOT EXISTS (SELECT 1 FROM {target} y WHERE y.{key} = x.{key})")
    return "\nUNION ALL\n".join(parts)


RAW_INPUT_QUALITY_REPORT_SQL = _quality_sql()


KPI_SUMMARY_SQL = "WITH " + SEGMENT_INCREMENTALITY_CTE + "," + PERIOD_BODY + "," + CLASSES_BODY + "," + STRATEGY_BODY + """
SELECT (SELECT count(DISTINCT household_key) FROM lines) AS households,
       (SELECT count(DISTINCT basket_id) FROM lines) AS baskets,
       (SELECT sum(sales_value)::DECIMAL(28,2) FROM lines) AS total_sales,
       (SELECT count(*) FROM droi WHERE true_incremental_flag) AS positive_campaigns,
       (SELECT count(*) FROM s_rec WHERE targeting_opportunity_flag) AS targeting_opportunities,
       (SELECT count(*) FROM strategy WHERE deal_strategy_recommendation = 'Stop Subsidy') AS stop_subsidy_households"""


def _r(expr: str, digits: int = 6) -> str:
    """Half-even rounding of a double at ``digits`` decimals, as the report tables round."""
    scale = f"1e{digits}"
    return f"(round_even(({expr}) * {scale}, 0) / {scale} + 0.0)"


INSIGHT_SCORES_SQL = ("WITH " + SEGMENT_INCREMENTALITY_CTE + "," + PERIOD_BODY + "," + CLASSES_BODY + ","
                      + STRATEGY_BODY + "," + COMMODITY_BODY + f""",
seg_tot AS (
  SELECT s.segment, count(*) AS households, {_r("sum(m.monetary_sales)::DOUBLE", 4)} AS total_sales
  FROM metrics m JOIN segments s USING (household_key) GROUP BY s.segment
),
c1 AS (
  SELECT 1 AS so, row_number() OVER (ORDER BY total_sales DESC, households DESC, segment) AS ro,
         'Customer Segmentation' AS source, segment AS subject, total_sales AS score
  FROM seg_tot
),
c2 AS (
  SELECT 2 AS so, row_number() OVER (ORDER BY r DESC, campaign) AS ro, 'Promotion ROI' AS source,
         campaign::VARCHAR AS subject, greatest(r, 0.0) AS score
  FROM (SELECT campaign, {_r("incremental_revenue")} AS r FROM inc)
),
c3 AS (
  SELECT 3 AS so, ro, 'Basket Analysis' AS source, item_a || ' + ' || item_b AS subject,
         lift * pair_basket_count AS score
  FROM (SELECT *, row_number() OVER (ORDER BY lift DESC, pair_basket_count DESC, item_a, item_b) AS ro FROM report)
  WHERE ro <= 25
),
c4 AS (
  SELECT 4 AS so,
         row_number() OVER (ORDER BY targeting_opportunity_flag DESC, e DESC, l DESC, segment, campaign) AS ro,
         'Campaign Targeting' AS source, segment || ' / ' || campaign::VARCHAR AS subject, greatest(e, 0.0) AS score
  FROM (SELECT *, {_r("estimated_incremental_revenue")} AS e, {_r("lift_pct")} AS l FROM s_rec)
),
coupon_mix AS (
  SELECT segment,
         sum(households) FILTER (WHERE strategy = 'Stop Subsidy') AS stop_n,
         sum(households) FILTER (WHERE strategy = 'Reduce Deal') AS reduce_n,
         sum(households) FILTER (WHERE strategy = 'Keep Deal') AS keep_n
  FROM mix GROUP BY segment
),
c5 AS (
  SELECT 5 AS so, row_number() OVER (ORDER BY x.t DESC, u.coupon_households DESC, u.segment) AS ro,
         'Coupon Dependency' AS source, u.segment AS subject,
         greatest(x.t, 0.0) + 100.0 * (k.stop_n + k.reduce_n + k.keep_n) AS score
  FROM (SELECT segment, {_r("sum(post_90d_incremental_vs_pre_90d)")} AS t FROM strategy GROUP BY segment) x
  JOIN seg_users u USING (segment) JOIN coupon_mix k USING (segment)
),
candidates AS (
  SELECT * FROM c1 UNION ALL SELECT * FROM c2 UNION ALL SELECT * FROM c3
  UNION ALL SELECT * FROM c4 UNION ALL SELECT * FROM c5
)
SELECT rank::INT AS rank, source, subject, score FROM (
  SELECT *, row_number() OVER (ORDER BY score DESC, so, ro) AS rank FROM candidates)
WHERE rank <= 30""")


PROMOTION_ROI_REPORT_SQL = "WITH " + PERIOD_METRICS_CTE + f"""
SELECT w.campaign, w.promotion_type, w.start_day, w.end_day, w.window_days, w.pre_start_day, w.pre_end_day,
       c.all_households, c.exposed_households, c.control_households, c.campaign_products,
       {_r("i.treatment_revenue")} AS treatment_revenue, {_r("i.control_revenue")} AS control_revenue,
       {_r("i.treatment_revenue_per_household")} AS treatment_revenue_per_household,
       {_r("i.control_revenue_per_household")} AS control_revenue_per_household,
       {_r("d.treatment_buyer_rate")} AS treatment_buyer_rate, {_r("d.control_buyer_rate")} AS control_buyer_rate,
       {_r("i.treatment_pre_revenue_per_household_scaled")} AS treatment_pre_revenue_per_household_scaled,
       {_r("i.control_pre_revenue_per_household_scaled")} AS control_pre_revenue_per_household_scaled,
       {_r("i.lift_pct")} AS lift_pct, {_r("i.incremental_revenue")} AS incremental_revenue,
       {_r("d.discount_investment")} AS discount_investment, {_r("d.observed_roi")} AS observed_roi,
       r.coupon_redeeming_households, {_r("r.coupon_redemption_rate")} AS coupon_redemption_rate,
       d.true_incremental_flag
FROM windows w JOIN cohorts c USING (campaign) JOIN inc i USING (campaign) JOIN droi d USING (campaign)
JOIN rr r USING (campaign)"""

TARGETING_RECOMMENDATION_REPORT_SQL = "WITH " + SEGMENT_INCREMENTALITY_CTE + f"""
SELECT c.segment, c.campaign, i.promotion_type, c.segment_households, c.exposed_households, c.control_households,
       c.campaign_products,
       {_r("i.treatment_revenue_per_household")} AS treatment_revenue_per_household,
       {_r("i.control_revenue_per_household")} AS control_revenue_per_household,
       {_r("i.treatment_pre_revenue_per_household_scaled")} AS treatment_pre_revenue_per_household_scaled,
       {_r("i.control_pre_revenue_per_household_scaled")} AS control_pre_revenue_per_household_scaled,
       {_r("i.treatment_buyer_rate")} AS treatment_buyer_rate, {_r("i.control_buyer_rate")} AS control_buyer_rate,
       {_r("i.lift_pct")} AS lift_pct, {_r("i.incremental_per_household")} AS incremental_per_household,
       {_r("i.estimated_incremental_revenue")} AS estimated_incremental_revenue,
       {_r("i.coupon_redemption_rate")} AS coupon_redemption_rate,
       r.targeting_opportunity_flag, r.recommendation_strength, r.targeting_recommendation
FROM seg_cohorts c JOIN s_inc i USING (segment, campaign) JOIN s_rec r USING (segment, campaign)"""

DASHBOARD_SERIES_SQL = ("WITH " + SEGMENT_INCREMENTALITY_CTE + "," + PERIOD_BODY + "," + CLASSES_BODY + ","
                        + STRATEGY_BODY + "," + COMMODITY_BODY + f""",
camp_r AS (SELECT campaign::VARCHAR AS dimension, {_r("incremental_revenue")} AS value FROM inc),
rule_r AS (SELECT category_affinity AS dimension, lift AS value FROM report),
targ_r AS (SELECT segment, segment || ' / ' || campaign::VARCHAR AS dimension,
                  {_r("estimated_incremental_revenue")} AS value FROM s_rec),
sums AS (
  SELECT 'households_by_segment' AS v, segment AS dimension, count(*)::DOUBLE AS value FROM segments GROUP BY segment
  UNION ALL SELECT 'incremental_revenue_by_campaign', dimension, sum(value) FROM camp_r GROUP BY dimension
  UNION ALL SELECT 'lift_by_pair', dimension, sum(value) FROM rule_r GROUP BY dimension
  UNION ALL SELECT 'targeting_revenue_by_segment', segment, sum(value) FROM targ_r GROUP BY segment
  UNION ALL SELECT 'coupon_users_by_segment', segment, coupon_households::DOUBLE FROM seg_users
),
cuts AS (
  SELECT 'top_campaigns' AS v, dimension, value, 12 AS k FROM camp_r
  UNION ALL SELECT 'top_rules', dimension, value, 10 FROM rule_r
  UNION ALL SELECT 'top_targeting', dimension, value, 10 FROM targ_r
)
SELECT v AS "view", dimension, value, rank::INT AS rank FROM (
  SELECT v, dimension, value, row_number() OVER (PARTITION BY v ORDER BY value DESC, dimension) AS rank FROM sums)
UNION ALL
SELECT v, dimension, value, rank::INT FROM (
  SELECT v, dimension, value, k, row_number() OVER (PARTITION BY v ORDER BY value DESC, dimension) AS rank FROM cuts)
WHERE rank <= k""")

EVIDENCE_LEADERS_SQL = ("WITH " + SEGMENT_INCREMENTALITY_CTE + "," + PERIOD_BODY + "," + CLASSES_BODY + ","
                        + STRATEGY_BODY + "," + COMMODITY_BODY + f""",
camp_r AS (
  SELECT i.campaign, w.promotion_type, {_r("i.incremental_revenue")} AS incremental_revenue, {_r("i.lift_pct")} AS lift_pct
  FROM inc i JOIN windows w USING (campaign)
),
targ_r AS (
  SELECT segment, campaign, targeting_opportunity_flag, targeting_recommendation,
         {_r("estimated_incremental_revenue")} AS e, {_r("lift_pct")} AS l
  FROM s_rec
),
wide AS (
  SELECT segment,
         sum(households) FILTER (WHERE strategy = 'Winback Test') AS w_n,
         sum(households) FILTER (WHERE strategy = 'Stop Subsidy') AS s_n,
         sum(households) FILTER (WHERE strategy = 'Keep Deal') AS k_n,
         sum(households) FILTER (WHERE strategy = 'Reduce Deal') AS r_n,
         sum(households) FILTER (WHERE strategy = 'Test Smaller Deal') AS t_n
  FROM mix GROUP BY segment
),
coupon_seg AS (
  SELECT u.segment, u.coupon_households, {_r("x.total")} AS total,
         CASE WHEN w_n >= 0.35 * u.households THEN 'Run controlled winback test'
              WHEN u.coupon_households = 0 THEN 'No coupon readout yet'
              WHEN s_n >= 0.35 * u.coupon_households THEN 'Reduce or stop broad couponing'
              WHEN k_n >= 0.35 * u.coupon_households THEN 'Continue targeted deals'
              WHEN r_n + t_n >= 0.35 * u.coupon_households THEN 'Use smaller or less frequent deals'
              ELSE 'Maintain selective testing' END AS strategy_text
  FROM seg_users u JOIN wide USING (segment)
  JOIN (SELECT segment, sum(post_90d_incremental_vs_pre_90d) AS total FROM strategy GROUP BY segment) x USING (segment)
),
lists AS (
  SELECT 'top_campaigns' AS list, row_number() OVER (ORDER BY incremental_revenue DESC, campaign) AS rank,
         campaign::VARCHAR AS subject, incremental_revenue AS value,
         printf('%s, lift %.1f%%', promotion_type, lift_pct) AS detail, 10 AS k
  FROM camp_r
  UNION ALL
  SELECT 'top_rules_by_lift', row_number() OVER (ORDER BY lift DESC, pair_basket_count DESC, item_a, item_b),
         category_affinity, lift, cross_sell_opportunity, 25 FROM report
  UNION ALL
  SELECT 'top_rules_by_support', row_number() OVER (ORDER BY support DESC, pair_basket_count DESC, item_a, item_b),
         category_affinity, support, cross_sell_opportunity, 25 FROM report
  UNION ALL
  SELECT 'top_targeting',
         row_number() OVER (ORDER BY targeting_opportunity_flag DESC, e DESC, l DESC, segment, campaign),
         segment || ' / ' || campaign::VARCHAR, e, targeting_recommendation, 25 FROM targ_r
  UNION ALL
  SELECT 'top_coupon_segments', row_number() OVER (ORDER BY total DESC, coupon_households DESC, segment),
         segment, total, strategy_text, 10 FROM coupon_seg
  UNION ALL
  SELECT 'top_coupon_households', row_number() OVER (ORDER BY g DESC, household_key),
         household_key::VARCHAR, g, deal_strategy_recommendation, 25
  FROM (SELECT *, {_r("post_90d_incremental_vs_pre_90d")} AS g FROM strategy WHERE coupon_user_flag)
)
SELECT list, rank::INT AS rank, subject, value, detail FROM lists WHERE rank <= k""")

_ATTRIBUTES = ["classification_1", "classification_2", "classification_3", "classification_4", "classification_5",
               "homeowner_desc", "kid_category_desc"]

RFM_SEGMENT_REPORT_SQL = ("WITH " + PROFILES_CTE + f""",
summary AS (
  SELECT s.segment, count(*) AS households,
         avg(m.recency_days::DOUBLE) AS a_r, median(m.recency_days::DOUBLE) AS m_r,
         avg(m.frequency_baskets::DOUBLE) AS a_f, median(m.frequency_baskets::DOUBLE) AS m_f,
         avg(m.monetary_sales::DOUBLE) AS a_m, median(m.monetary_sales::DOUBLE) AS m_m,
         sum(m.monetary_sales)::DOUBLE AS total, avg(m.avg_basket_value) AS abv, avg(m.discount_to_sales) AS ads,
         100.0 * count(*) / sum(count(*)) OVER () AS share
  FROM metrics m JOIN segments s USING (household_key) GROUP BY s.segment
),
stacked AS (
  SELECT segment, lower(attribute) AS attribute, coalesce(value, 'Unknown') AS value FROM profiles
  UNPIVOT INCLUDE NULLS (value FOR attribute IN ({", ".join(_ATTRIBUTES)}))
),
counts AS (SELECT segment, attribute, value, count(*) AS n FROM stacked GROUP BY ALL),
sizes AS (SELECT segment, count(*) AS total_n FROM profiles GROUP BY segment),
top3 AS (
  SELECT * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.segment, c.attribute ORDER BY c.n DESC, c.value) AS rank,
           round_even(100.0 * c.n / z.total_n * 10, 0) / 10 + 0.0 AS pct
    FROM counts c JOIN sizes z USING (segment))
  WHERE rank <= 3
),
dist AS (
  SELECT segment, attribute,
         '{{' || string_agg(to_json(value)::VARCHAR || ': ' || pct::VARCHAR, ', ' ORDER BY rank) || '}}' AS text
  FROM top3 GROUP BY segment, attribute
)
SELECT s.segment, s.households, {_r("a_r", 4)} AS avg_recency_days, {_r("m_r", 4)} AS median_recency_days,
       {_r("a_f", 4)} AS avg_frequency_baskets, {_r("m_f", 4)} AS median_frequency_baskets,
       {_r("a_m", 4)} AS avg_monetary_sales, {_r("m_m", 4)} AS median_monetary_sales,
       {_r("total", 4)} AS total_sales, {_r("abv", 4)} AS avg_basket_value, {_r("ads", 4)} AS avg_discount_to_sales,
       {_r("share", 4)} AS household_share_pct,
       """ + ",\n       ".join(f"max(CASE WHEN d.attribute = '{a}' THEN d.text END) AS top_{a}_distribution"
                             for a in _ATTRIBUTES) + """
FROM summary s LEFT JOIN dist d USING (segment)
GROUP BY ALL""")

_STRATEGIES = ["Insufficient Post Window", "Keep Deal", "No Deal Needed", "Reduce Deal", "Stop Subsidy",
               "Test Smaller Deal", "Winback Test"]
_MEANS = [("avg_total_sales", "total_sales"), ("avg_coupon_dependency_ratio", "coupon_dependency_ratio"),
          ("avg_deal_dependency_ratio", "deal_dependency_ratio"), ("avg_coupon_discount_abs", "coupon_discount_abs"),
          ("avg_pre_90d_sales", "pre_90d_sales"), ("avg_post_30d_sales", "post_30d_sales"),
          ("avg_post_60d_sales", "post_60d_sales"), ("avg_post_90d_sales", "post_90d_sales")]
_RATES = [("post_30d_repeat_rate_among_coupon_users", "r30"), ("post_60d_repeat_rate_among_coupon_users", "r60"),
          ("post_90d_repeat_rate_among_coupon_users", "r90"), ("full_price_post_90d_rate_among_coupon_users", "fp"),
          ("deal_only_after_coupon_rate", "dealonly")]

COUPON_DEPENDENCY_REPORT_SQL = ("WITH " + SCORES_CTE + "," + CLASSES_BODY + "," + STRATEGY_BODY + f""",
hhc AS (
  SELECT p.*, w.pre_90d_sales, w.post_30d_sales, w.post_60d_sales, w.post_90d_sales, f.coupon_user_flag,
         f.post_90d_incremental_vs_pre_90d, f.subsidy_efficiency, s.segment
  FROM profile2 p JOIN post_windows w USING (household_key) JOIN flags f USING (household_key)
  LEFT JOIN segments s USING (household_key)
),
means AS (
  SELECT segment, {", ".join(f"avg({src}) AS {name}" for name, src in _MEANS)},
         avg(post_90d_incremental_vs_pre_90d) AS avg_post_90d_incremental_vs_pre_90d,
         sum(post_90d_incremental_vs_pre_90d) AS total_post_90d_incremental_vs_pre_90d,
         avg(subsidy_efficiency) AS avg_subsidy_efficiency
  FROM hhc GROUP BY segment
),
wide AS (
  SELECT segment, {", ".join(f"sum(households) FILTER (WHERE strategy = '{s}') AS {s.lower().replace(' ', '_')}"
                             for s in _STRATEGIES)}
  FROM mix GROUP BY segment
),
seg AS (
  SELECT u.*, m.*, w.*,
         CASE WHEN w.winback_test >= 0.35 * u.households THEN 'Run controlled winback test'
              WHEN u.coupon_households = 0 THEN 'No coupon readout yet'
              WHEN w.stop_subsidy >= 0.35 * u.coupon_households THEN 'Reduce or stop broad couponing'
              WHEN w.keep_deal >= 0.35 * u.coupon_households THEN 'Continue targeted deals'
              WHEN w.reduce_deal + w.test_smaller_deal >= 0.35 * u.coupon_households
                   THEN 'Use smaller or less frequent deals'
              ELSE 'Maintain selective testing' END AS segment_coupon_strategy,
         sum(u.coupon_households) OVER () AS all_users
  FROM seg_users u JOIN means m USING (segment) JOIN wide w USING (segment)
)
SELECT segment, households, coupon_households,
       {", ".join(f'{_r(name)} AS {name}' for name, _ in _MEANS)},
       r30 AS post_30d_repeat_households, r60 AS post_60d_repeat_households, r90 AS post_90d_repeat_households,
       fp AS full_price_post_90d_households, dealonly AS deal_only_after_coupon_households,
       {_r("avg_post_90d_incremental_vs_pre_90d")} AS avg_post_90d_incremental_vs_pre_90d,
       {_r("total_post_90d_incremental_vs_pre_90d")} AS total_post_90d_incremental_vs_pre_90d,
       {_r("avg_subsidy_efficiency")} AS avg_subsidy_efficiency,
       {_r("CASE WHEN households = 0 THEN 0.0 ELSE coupon_households::DOUBLE / households END")} AS coupon_user_rate,
       {", ".join(_r(f"CASE WHEN coupon_households = 0 THEN 0.0 ELSE {c}::DOUBLE / coupon_households END")
                  + f" AS {name}" for name, c in _RATES)},
       {_r("CASE WHEN all_users = 0 THEN 0.0 ELSE coupon_households::DOUBLE / all_users END")} AS coupon_user_share,
       {", ".join(s.lower().replace(' ', '_') for s in _STRATEGIES)}, segment_coupon_strategy
FROM seg""")

COUPON_HOUSEHOLD_REPORT_SQL = ("WITH " + SCORES_CTE + "," + CLASSES_BODY + "," + STRATEGY_BODY + f"""
SELECT p.household_key, {_r("p.total_sales")} AS total_sales, p.total_baskets, p.total_purchase_days,
       p.first_purchase_day, p.last_purchase_day, {_r("p.coupon_discount_abs")} AS coupon_discount_abs,
       {_r("p.deal_discount_abs")} AS deal_discount_abs, {_r("p.coupon_sales")} AS coupon_sales,
       {_r("p.deal_sales")} AS deal_sales, p.coupon_baskets, p.deal_baskets, h.first_coupon_day, h.last_coupon_day,
       coalesce(h.coupon_redemptions, 0) AS coupon_redemptions, coalesce(h.redeemed_campaigns, 0) AS redeemed_campaigns,
       f.coupon_user_flag, {_r("p.coupon_dependency_ratio")} AS coupon_dependency_ratio,
       {_r("p.deal_dependency_ratio")} AS deal_dependency_ratio, {_r("w.pre_90d_sales")} AS pre_90d_sales,
       {_r("w.post_30d_sales")} AS post_30d_sales, w.post_30d_baskets, {_r("w.post_60d_sales")} AS post_60d_sales,
       w.post_60d_baskets, {_r("w.post_90d_sales")} AS post_90d_sales, w.post_90d_baskets,
       {_r("w.full_price_post_90d_sales")} AS full_price_post_90d_sales,
       {_r("w.deal_post_90d_sales")} AS deal_post_90d_sales, f.available_post_days, f.post_coupon_repeat_flag,
       f.full_price_after_coupon_flag, f.deal_only_after_coupon_flag,
       {_r("f.post_90d_incremental_vs_pre_90d")} AS post_90d_incremental_vs_pre_90d,
       {_r("f.subsidy_efficiency")} AS subsidy_efficiency, s.segment, m.recency_days, m.frequency_baskets,
       {_r("m.monetary_sales::DOUBLE")} AS monetary_sales, {_r("m.avg_basket_value")} AS avg_basket_value,
       st.deal_strategy_recommendation
FROM profile2 p JOIN post_windows w USING (household_key) JOIN flags f USING (household_key)
LEFT JOIN history h USING (household_key) LEFT JOIN segments s USING (household_key)
LEFT JOIN metrics m USING (household_key) JOIN strategy st USING (household_key)""")
