"""Ingest of raw extracts into typed tables, with keyless lines quarantined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislelens.sources.tables import clean_lines, select_by_name

LINE_COLUMNS = ["household_key", "basket_id", "day", "product_id", "quantity", "sales_value",
                "retail_disc", "coupon_disc", "coupon_match_disc"]
LINE_KEYS = ["household_key", "basket_id", "day", "product_id"]


def has_line_keys() -> Column:
    cond = None
    for k in LINE_KEYS:
        c = F.col(k).isNotNull()
        cond = c if cond is None else (cond & c)
    return cond


def typed_lines(raw: DataFrame) -> DataFrame:
    """Raw basket lines to the typed line columns, blank amounts as zero (keys untouched)."""
    return clean_lines(select_by_name(raw, "transaction_data", LINE_COLUMNS)).select(*LINE_COLUMNS)


def split_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined): lines with all four keys, and the rest, each line in exactly one."""
    typed = typed_lines(raw).withColumn("_keyed", F.coalesce(has_line_keys(), F.lit(False)))
    return (typed.filter("_keyed").drop("_keyed"), typed.filter(~F.col("_keyed")).drop("_keyed"))


def write_line_tables(raw: DataFrame, accepted_path: str, quarantine_path: str) -> tuple[str, str]:
    """Write the typed line table and the quarantine table as Parquet."""
    accepted, quarantined = split_lines(raw)
    accepted.write.mode("overwrite").parquet(accepted_path)
    quarantined.write.mode("overwrite").parquet(quarantine_path)
    return accepted_path, quarantine_path
