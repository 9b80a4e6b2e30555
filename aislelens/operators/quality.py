"""Input checks: row counts, exact repeats, missing keys and unresolved references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislelens.sources.tables import RetailTables

# Key column checked for nulls per table.
NULL_KEY = {
    "transaction_data": "household_key", "hh_demographic": "household_key", "campaign_table": "household_key",
    "coupon_redempt": "household_key", "product": "product_id", "coupon": "product_id", "campaign_desc": "campaign",
}
TABLES = ["transaction_data", "product", "hh_demographic", "campaign_desc", "campaign_table", "coupon",
          "coupon_redempt"]


def _row(table: str, check: str, count_df: DataFrame) -> DataFrame:
    return count_df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                           F.col("n").cast("bigint").alias("count"))


def _row_checks(table: str, raw: DataFrame) -> DataFrame:
    """Rows, exact repeats and missing keys of one table, from a single grouping of equal rows.

    Few rows repeat, so grouping them before the shuffle would only hold a whole input split in memory.
    """
    times = F.col("_times")
    keyless = F.col(NULL_KEY[table]).try_cast("bigint").isNull()
    counts = raw.repartition(*raw.columns).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_times")).agg(
        F.sum(times).alias("rows"), (F.sum(times) - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(F.when(keyless, times)).alias("null_keys"))
    checks = F.array(*(F.struct(F.lit(c).alias("check_name"), F.coalesce(c, F.lit(0)).cast("bigint").alias("count"))
                       for c in counts.columns))
    return counts.select(F.lit(table).alias("table_name"), F.explode(checks).alias("x")).select("table_name", "x.*")


def _unresolved(rows: DataFrame, key: str, targets: DataFrame) -> DataFrame:
    return rows.join(targets.select(key).distinct(), key, "left_anti").agg(F.count(F.lit(1)).alias("n"))


def raw_input_quality_report(tables: RetailTables) -> DataFrame:
    """One row per (table, check) with its count."""
    parts = [_row_checks(t, tables.raw(t)) for t in TABLES]
    products = tables.typed("product", ["product_id"])
    campaigns = tables.typed("campaign_desc", ["campaign"])
    buyers = tables.typed("transaction_data", ["household_key"])
    refs = [
        ("transaction_data", "unknown_product", "product_id", products),
        ("coupon", "unknown_product", "product_id", products),
        ("campaign_table", "unknown_campaign", "campaign", campaigns),
        ("coupon", "unknown_campaign", "campaign", campaigns),
        ("coupon_redempt", "unknown_campaign", "campaign", campaigns),
        ("campaign_table", "household_without_lines", "household_key", buyers),
        ("coupon_redempt", "household_without_lines", "household_key", buyers),
    ]
    for t, check, key, target in refs:
        parts.append(_row(t, check, _unresolved(tables.typed(t, [key]), key, target)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
