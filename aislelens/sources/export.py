"""Result-table sinks: sorted, headered CSV (plus Parquet and JSON) that read back exactly."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aislelens.session import checkpoint_root

# Blanks at the edges of a text stay, and null (\\N) stays apart from empty text.
CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "multiLine": "true", "nullValue": "\\N",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_table(df: DataFrame, path: str, fmt: str = "csv", order: list | None = None,
                single_file: bool = False) -> str:
    """Write ``df`` sorted by ``order`` to ``path`` (a folder of part files).

    Part files are numbered in sort order, so reading them back in name order
    gives the rows in order. ``single_file`` is for small result tables only.
    """
    out = df.orderBy(*order) if order else df
    if single_file:
        out = out.coalesce(1)
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.parquet(path)
    return path


def read_back(spark: SparkSession, path: str, schema: StructType, fmt: str = "csv") -> DataFrame:
    """Read a written result table with its declared schema (no inference)."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS).csv(path)
    if fmt == "json":
        return reader.json(path)
    return reader.parquet(path)


def fresh_output_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A new folder for this run's output under ``root`` (default: the shared checkpoint folder)."""
    base = root or os.path.join(checkpoint_root(spark), "results")
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def stored_table(df: DataFrame, name: str, order: list) -> DataFrame:
    """Write a result table as sorted CSV under a new folder and return it as read back."""
    path = write_table(df, fresh_output_dir(df.sparkSession, name), "csv", order)
    return read_back(df.sparkSession, path, df.schema, "csv")


def export_and_verify(df: DataFrame, path: str, order: list | None = None) -> DataFrame:
    """Write ``df`` as headered CSV, read it back with the same schema and check both agree.

    Raises ``ValueError`` when the rows read back differ from the rows written.
    """
    write_table(df, path, "csv", order)
    back = read_back(df.sparkSession, path, df.schema, "csv")
    missing = df.exceptAll(back).limit(1).count()
    extra = back.exceptAll(df).limit(1).count()
    if missing or extra:
        raise ValueError(f"round trip through {path} changed the rows")
    return back
