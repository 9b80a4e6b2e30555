"""DuckDB statements that state what the segmentation queries return.

They run over the raw tables registered as views under their own names and
serve as independent checks of the Spark plans. The ``*_CTE`` fragments are
shared building blocks; each ``*_SQL`` constant is one complete statement.
"""

LINES_CTE = """
lines AS (
  SELECT household_key, basket_id, day, product_id, week_no,
         coalesce(quantity, 0) AS quantity,
         coalesce(sales_value, 0)::DECIMAL(18,2) AS sales_value,
         coalesce(retail_disc, 0)::DECIMAL(18,2) AS retail_disc,
         coalesce(coupon_disc, 0)::DECIMAL(18,2) AS coupon_disc,
         coalesce(coupon_match_disc, 0)::DECIMAL(18,2) AS coupon_match_disc
  FROM transaction_data
  WHERE household_key IS NOT NULL AND basket_id IS NOT NULL AND day IS NOT NULL AND product_id IS NOT NULL
)"""

METRICS_CTE = LINES_CTE + """,
hh AS (
  SELECT household_key, min(day) AS first_day, max(day) AS last_day,
         count(DISTINCT basket_id) AS frequency_baskets,
         sum(sales_value)::DECIMAL(28,2) AS monetary_sales, sum(quantity)::BIGINT AS units,
         sum(retail_disc)::DECIMAL(28,2) AS retail_disc, sum(coupon_disc)::DECIMAL(28,2) AS coupon_disc,
         sum(coupon_match_disc)::DECIMAL(28,2) AS coupon_match_disc
  FROM lines GROUP BY household_key
),
metrics AS (
  SELECT household_key, first_day, last_day, frequency_baskets, monetary_sales, units,
         retail_disc, coupon_disc, coupon_match_disc,
         (SELECT max(day) FROM lines) - last_day AS recency_days,
         last_day - first_day + 1 AS tenure_days,
         monetary_sales::DOUBLE / frequency_baskets AS avg_basket_value,
         abs(retail_disc + coupon_disc + coupon_match_disc)::DECIMAL(28,2) AS total_discount_abs,
         CASE WHEN monetary_sales = 0 THEN NULL
              ELSE abs(retail_disc + coupon_disc + coupon_match_disc)::DOUBLE / monetary_sales::DOUBLE END
           AS discount_to_sales
  FROM hh
)"""

SCORES_CTE = METRICS_CTE + """,
ranked AS (
  SELECT household_key, recency_days, frequency_baskets, monetary_sales,
         row_number() OVER (ORDER BY recency_days DESC, household_key) AS k_r,
         row_number() OVER (ORDER BY frequency_baskets, household_key) AS k_f,
         row_number() OVER (ORDER BY monetary_sales, household_key) AS k_m,
         count(*) OVER () AS n
  FROM metrics
),
scores AS (
  SELECT household_key, recency_days, frequency_baskets, monetary_sales,
         CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (k_r - 1) + n - 2) // (n - 1)) END::INT AS r_score,
         CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (k_f - 1) + n - 2) // (n - 1)) END::INT AS f_score,
         CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (k_m - 1) + n - 2) // (n - 1)) END::INT AS m_score
  FROM ranked
),
segments AS (
  SELECT household_key, r_score, f_score, m_score,
         r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS rfm_code,
         CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
              WHEN r_score >= 3 AND f_score >= 4 THEN 'Loyal Customers'
              WHEN r_score >= 4 AND f_score IN (2, 3) THEN 'Potential Loyalists'
              WHEN r_score = 5 AND f_score <= 2 THEN 'New or Recent'
              WHEN m_score = 5 AND f_score <= 3 THEN 'Big Spenders'
              WHEN r_score <= 2 AND (f_score >= 4 OR m_score >= 4) THEN 'At Risk High Value'
              WHEN r_score <= 2 AND f_score <= 2 THEN 'Hibernating'
              ELSE 'Needs Attention' END AS segment
  FROM scores
)"""

PROFILES_CTE = SCORES_CTE + """,
demo AS (
  SELECT household_key, classification_1, classification_2, classification_3, classification_4,
         classification_5, homeowner_desc, kid_category_desc
  FROM (SELECT *, row_number() OVER (PARTITION BY household_key ORDER BY
          classification_1 NULLS FIRST, classification_2 NULLS FIRST, classification_3 NULLS FIRST,
          classification_4 NULLS FIRST, classification_5 NULLS FIRST, homeowner_desc NULLS FIRST,
          kid_category_desc NULLS FIRST) AS rn
        FROM hh_demographic WHERE household_key IS NOT NULL)
  WHERE rn = 1
),
profiles AS (
  SELECT s.household_key, s.segment, d.classification_1, d.classification_2, d.classification_3,
         d.classification_4, d.classification_5, d.homeowner_desc, d.kid_category_desc
  FROM segments s LEFT JOIN demo d USING (household_key)
)"""

ANALYSIS_SCOPE_SQL = "WITH " + LINES_CTE + """
SELECT count(DISTINCT household_key) AS households, count(DISTINCT basket_id) AS baskets,
       count(DISTINCT product_id) AS products_purchased, min(day)::INT AS min_day, max(day)::INT AS max_day,
       sum(sales_value)::DECIMAL(28,2) AS total_sales
FROM lines"""

HOUSEHOLD_RFM_METRICS_SQL = "WITH " + METRICS_CTE + "\nSELECT * FROM metrics"

RFM_QUINTILE_SCORES_SQL = "WITH " + SCORES_CTE + """
SELECT household_key, recency_days, frequency_baskets, monetary_sales, r_score, f_score, m_score,
       r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS rfm_code
FROM scores"""

HOUSEHOLD_RFM_SEGMENTS_SQL = "WITH " + SCORES_CTE + "\nSELECT * FROM segments"

HOUSEHOLD_PROFILES_SQL = "WITH " + PROFILES_CTE + "\nSELECT * FROM profiles"

SEGMENT_SUMMARY_SQL = "WITH " + SCORES_CTE + """
SELECT s.segment, count(*) AS households,
       avg(m.recency_days::DOUBLE) AS avg_recency_days, median(m.recency_days::DOUBLE) AS median_recency_days,
       avg(m.frequency_baskets::DOUBLE) AS avg_frequency_baskets,
       median(m.frequency_baskets::DOUBLE) AS median_frequency_baskets,
       avg(m.monetary_sales::DOUBLE) AS avg_monetary_sales, median(m.monetary_sales::DOUBLE) AS median_monetary_sales,
       sum(m.monetary_sales)::DOUBLE AS total_sales, avg(m.avg_basket_value) AS avg_basket_value,
       avg(m.discount_to_sales) AS avg_discount_to_sales,
       100.0 * count(*) / sum(count(*)) OVER () AS household_share_pct
FROM metrics m JOIN segments s USING (household_key)
GROUP BY s.segment"""

SEGMENT_DEMOGRAPHICS_SQL = "WITH " + PROFILES_CTE + """,
stacked AS (
  SELECT segment, lower(attribute) AS attribute, coalesce(value, 'Unknown') AS value FROM profiles
  UNPIVOT INCLUDE NULLS (value FOR attribute IN (classification_1, classification_2, classification_3,
                                                 classification_4, classification_5, homeowner_desc,
                                                 kid_category_desc))
),
counts AS (SELECT segment, attribute, value, count(*) AS households FROM stacked GROUP BY ALL),
sizes AS (SELECT segment, count(*) AS n FROM profiles GROUP BY segment),
value_ranks AS (
  SELECT *, row_number() OVER (PARTITION BY segment, attribute ORDER BY households DESC, value) AS rank
  FROM counts
)
SELECT r.segment, r.attribute, r.rank::INT AS rank, r.value, r.households,
       round_even(100.0 * r.households / s.n * 10, 0) / 10 + 0.0 AS pct
FROM value_ranks r JOIN sizes s USING (segment)
WHERE r.rank <= 3"""

SEGMENT_REFRESH_UPSERT_SQL = HOUSEHOLD_RFM_SEGMENTS_SQL

HOUSEHOLD_METRICS_UPSERT_SQL = "WITH " + METRICS_CTE + """
SELECT household_key, first_day, last_day, frequency_baskets, monetary_sales, units, retail_disc, coupon_disc,
       coupon_match_disc
FROM metrics"""

RESULT_TABLE_EXPORT_SQL = ANALYSIS_SCOPE_SQL
