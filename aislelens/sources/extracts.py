"""Loading raw CSV extracts into typed tables, with a profile of what arrived."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from aislelens.sources.tables import SCHEMAS

# An empty field is missing; every other text is kept as it stands, with its blanks, quotes and line breaks.
READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": "", "mode": "FAILFAST"}


def read_extract(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One headered CSV extract (a file, or a folder of files) as the declared columns of ``table``.

    Columns are found by name in any order and letter case. A missing or doubly named column, a file with
    another header than the first one, or a value that is not of its column's type stops the load.
    Lines may end in LF or CR LF; in the latter case, a CR LF inside a text comes back as LF.
    """
    # Only text can hold line breaks; files without text columns are read in splits.
    has_text = any(dtype == "string" for *_, dtype in SCHEMAS[table])
    reader = spark.read.options(**READ_OPTIONS, multiLine=has_text)
    header = reader.csv(path).columns
    found = {}
    for raw, *_ in SCHEMAS[table]:
        named = [c for c in header if c.strip().lower() == raw.lower()]
        if len(named) != 1:
            raise ValueError(f"{table}: {len(named) or 'no'} column{'s' * (len(named) > 1)} named {raw} in {path}")
        found[raw] = named[0]
    text = StructType([StructField(c, StringType()) for c in header])
    rows = reader.option("enforceSchema", "false").schema(text).csv(path)
    typed = []
    for raw, _, dtype in SCHEMAS[table]:
        value = F.nullif(F.col(f"`{found[raw]}`"), F.lit(""))
        if dtype != "string":
            bad = F.raise_error(F.concat(F.lit(f"{table}.{raw} holds no {dtype}: "), value))
            value = F.when(value.isNull(), None).otherwise(F.coalesce(value.try_cast(dtype), bad.cast(dtype)))
        typed.append(value.alias(raw))
    return rows.select(*typed)


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: rows, missing values and different values, in one pass over the table.

    Values are counted in groups first, so a frequent value is one row in the shuffle.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns])
    values = df.select(F.explode(cells).alias("cell")).groupBy("cell.column_name", "cell.value").agg(
        F.count(F.lit(1)).alias("rows"))
    counted = values.groupBy("column_name").agg(
        F.sum("rows").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(0)).alias("missing"),
        F.count("value").alias("distinct_values"))
    # A table without rows still has its columns.
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(counted, "column_name", "left").fillna(0)


def load_extracts(spark: SparkSession, extracts: str, target: str, tables: list[str]) -> DataFrame:
    """Write the typed table of every ``{extracts}/{table}.csv`` as Parquet under ``target`` and profile their columns."""
    typed = {table: read_extract(spark, f"{extracts}/{table}.csv", table) for table in tables}
    profiles = []
    for table, rows in typed.items():
        rows.write.parquet(f"{target}/{table}.parquet")
        stored = spark.read.parquet(f"{target}/{table}.parquet")
        profiles.append(profile_columns(stored).select(F.lit(table).alias("table_name"), "column_name", "row_count",
                                                       "missing", "distinct_values"))
    return reduce(DataFrame.union, profiles)
