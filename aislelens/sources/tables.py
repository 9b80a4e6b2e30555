"""Typed reads of the seven retail extracts and the analyst question log.

Every table is read by column name, matched without regard to case, so files
may carry extra columns in any order. Columns come out in lower snake case
with declared types; nothing is inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Declared input schemas: (raw column name, our name, Spark type).
SCHEMAS: dict[str, list[tuple[str, str, str]]] = {
    "transaction_data": [
        ("household_key", "household_key", "bigint"),
        ("BASKET_ID", "basket_id", "bigint"),
        ("DAY", "day", "int"),
        ("PRODUCT_ID", "product_id", "bigint"),
        ("QUANTITY", "quantity", "bigint"),
        ("SALES_VALUE", "sales_value", MONEY),
        ("STORE_ID", "store_id", "bigint"),
        ("RETAIL_DISC", "retail_disc", MONEY),
        ("TRANS_TIME", "trans_time", "int"),
        ("WEEK_NO", "week_no", "int"),
        ("COUPON_DISC", "coupon_disc", MONEY),
        ("COUPON_MATCH_DISC", "coupon_match_disc", MONEY),
    ],
    "product": [
        ("PRODUCT_ID", "product_id", "bigint"),
        ("MANUFACTURER", "manufacturer", "bigint"),
        ("DEPARTMENT", "department", "string"),
        ("BRAND", "brand", "string"),
        ("COMMODITY_DESC", "commodity_desc", "string"),
        ("SUB_COMMODITY_DESC", "sub_commodity_desc", "string"),
        ("CURR_SIZE_OF_PRODUCT", "curr_size_of_product", "string"),
    ],
    "hh_demographic": [
        ("household_key", "household_key", "bigint"),
        ("classification_1", "classification_1", "string"),
        ("classification_2", "classification_2", "string"),
        ("classification_3", "classification_3", "string"),
        ("classification_4", "classification_4", "string"),
        ("classification_5", "classification_5", "string"),
        ("HOMEOWNER_DESC", "homeowner_desc", "string"),
        ("KID_CATEGORY_DESC", "kid_category_desc", "string"),
    ],
    "campaign_desc": [
        ("CAMPAIGN", "campaign", "int"),
        ("DESCRIPTION", "description", "string"),
        ("START_DAY", "start_day", "int"),
        ("END_DAY", "end_day", "int"),
    ],
    "campaign_table": [
        ("CAMPAIGN", "campaign", "int"),
        ("household_key", "household_key", "bigint"),
        ("DESCRIPTION", "description", "string"),
    ],
    "coupon": [
        ("CAMPAIGN", "campaign", "int"),
        ("COUPON_UPC", "coupon_upc", "bigint"),
        ("PRODUCT_ID", "product_id", "bigint"),
    ],
    "coupon_redempt": [
        ("household_key", "household_key", "bigint"),
        ("DAY", "day", "int"),
        ("COUPON_UPC", "coupon_upc", "bigint"),
        ("CAMPAIGN", "campaign", "int"),
    ],
    "analyst_questions": [
        ("question_id", "question_id", "bigint"),
        ("asked_at", "asked_at", "timestamp"),
        ("question", "question", "string"),
    ],
}

# The demographic attributes, in the order the segment table lists them.
DEMOGRAPHIC_ATTRIBUTES = [
    "classification_1", "classification_2", "classification_3", "classification_4",
    "classification_5", "homeowner_desc", "kid_category_desc",
]

# Columns without which a table cannot be used.
KEY_COLUMNS = {
    "transaction_data": ["household_key", "basket_id", "day", "product_id"],
    "product": ["product_id"],
    "hh_demographic": ["household_key"],
    "campaign_desc": ["campaign"],
    "campaign_table": ["campaign", "household_key"],
    "coupon": ["campaign", "product_id"],
    "coupon_redempt": ["campaign", "household_key", "day"],
    "analyst_questions": ["question_id"],
}

LINE_DISCOUNTS = ["retail_disc", "coupon_disc", "coupon_match_disc"]


def table_path(base: str, table: str, fmt: str = "parquet") -> str:
    """Where a table lives under ``base``: ``{base}/{table}.{fmt}`` (a file or folder)."""
    return os.path.join(base, f"{table}.{fmt}")


def select_by_name(df: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """Pick and cast a table's declared columns by name, ignoring case.

    Declared columns missing from the file come out as typed nulls, so a
    partial extract still has the full schema. Missing key columns are an error.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [raw for raw, ours, _ in SCHEMAS[table] if ours in KEY_COLUMNS[table] and raw.lower() not in present]
    if missing:
        raise ValueError(f"{table} has no column {', '.join(missing)}")
    wanted = SCHEMAS[table]
    if columns is not None:
        keep = set(columns)
        wanted = [w for w in wanted if w[1] in keep]
    exprs = []
    for raw, ours, dtype in wanted:
        src = present.get(raw.lower())
        if src is None:
            exprs.append(F.lit(None).cast(dtype).alias(ours))
        else:
            exprs.append(F.col(f"`{src}`").cast(dtype).alias(ours))
    return df.select(*exprs)


def read_raw(spark: SparkSession, base: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Scan a table as stored (CSV with a header, Parquet or JSON)."""
    path = table_path(base, table, fmt)
    if fmt == "csv":
        # Lines hold no text, so their files can be split; text in other tables may hold line breaks.
        return spark.read.options(header=True, escape='"', multiLine=table != "transaction_data").csv(path)
    if fmt == "json":
        return spark.read.json(path)
    return spark.read.parquet(path)


def read_table(spark: SparkSession, base: str, table: str, fmt: str = "parquet",
               columns: list[str] | None = None) -> DataFrame:
    """Read one input table by column name into its declared types."""
    return select_by_name(read_raw(spark, base, table, fmt), table, columns)


def clean_lines(typed: DataFrame) -> DataFrame:
    """Blank quantities, sales and discounts become zero; other values are kept."""
    fills = {c: F.coalesce(F.col(c), F.lit(0).cast(MONEY)) for c in ["sales_value", *LINE_DISCOUNTS]
             if c in typed.columns}
    if "quantity" in typed.columns:
        fills["quantity"] = F.coalesce(F.col("quantity"), F.lit(0).cast("bigint"))
    return typed.withColumns(fills)


class RetailTables:
    """The inputs of one analysis run, read lazily from ``base``.

    Each accessor returns a fresh DataFrame plan, so Catalyst prunes columns
    and pushes filters into every scan separately.
    """

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet"):
        self.spark = spark
        self.base = base
        self.fmt = fmt

    def raw(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.base, table, self.fmt)

    def typed(self, table: str, columns: list[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.base, table, self.fmt, columns)

    def lines(self) -> DataFrame:
        """Basket lines with blank amounts as zero and keyless lines left out."""
        typed = self.typed("transaction_data")
        keyed = typed.filter(F.col("household_key").isNotNull() & F.col("basket_id").isNotNull()
                             & F.col("day").isNotNull() & F.col("product_id").isNotNull())
        return clean_lines(keyed)

    def products(self) -> DataFrame:
        return self.typed("product")

    def demographics(self) -> DataFrame:
        return self.typed("hh_demographic")

    def campaign_rows(self) -> DataFrame:
        return self.typed("campaign_desc")

    def exposures(self) -> DataFrame:
        """Distinct (campaign, household) exposure pairs."""
        return (self.typed("campaign_table", ["campaign", "household_key"])
                .filter(F.col("campaign").isNotNull() & F.col("household_key").isNotNull())
                .distinct())

    def coupon_products(self) -> DataFrame:
        """Distinct (campaign, product) pairs promoted by coupons."""
        return (self.typed("coupon", ["campaign", "product_id"])
                .filter(F.col("campaign").isNotNull() & F.col("product_id").isNotNull())
                .distinct())

    def redemptions(self) -> DataFrame:
        return self.typed("coupon_redempt")

    def questions(self) -> DataFrame:
        return self.typed("analyst_questions")


def struct_of(spec: str):
    """A StructType from ``"name type, name type"`` (bigint, int, string, boolean, double, decimal(p,s))."""
    import re

    from pyspark.sql import types as T

    simple = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
              "boolean": T.BooleanType(), "double": T.DoubleType(), "timestamp": T.TimestampType()}
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec.strip()):
        name, dtype = part.split(None, 1)
        m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", dtype.strip())
        fields.append(T.StructField(name, T.DecimalType(int(m[1]), int(m[2])) if m else simple[dtype.strip()]))
    return T.StructType(fields)
