"""Keyed tables kept current by micro-batch upserts, without a table format.

Each micro-batch writes the rows it changes to its own ``epoch=N`` folder,
overwriting that folder if the batch is replayed after a restart, so a
replay never doubles anything. The current table is the newest row per key
across epochs. Only keys a batch touches are written by it.

``compact(epoch)`` snapshots the current table as of ``epoch`` into the
hidden folder ``_compacted/base=N``; later reads start from the newest
snapshot and scan only the epochs after it, so a long-running stream does not
re-read its whole history. Nothing is deleted, and a replayed batch still
only overwrites its own epoch folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def hadoop_path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def hadoop_is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


class Changelog:
    """A keyed table stored as per-epoch Parquet folders under ``path``."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema

    def write(self, rows: DataFrame, epoch: int) -> None:
        """Record ``rows`` (full new values of the keys they hold) as epoch ``epoch``."""
        typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        typed.write.mode("overwrite").parquet(
            os.path.join(self.path, f"epoch={epoch}"))

    def _all(self) -> DataFrame | None:
        if not hadoop_path_exists(self.spark, self.path):
            return None
        schema = StructType([*self.schema.fields, StructField("epoch", LongType())])
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(self.path)

    def _bases(self) -> list[int]:
        """Epochs that have a compacted snapshot, ascending."""
        folder = os.path.join(self.path, "_compacted")
        if not hadoop_path_exists(self.spark, folder):
            return []
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(folder)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in fs.listStatus(hpath)]
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("base="))

    def compact(self, epoch: int) -> None:
        """Snapshot the current table as of ``epoch`` (inclusive) for later reads to start from."""
        snapshot = self.current(before_epoch=epoch + 1)
        snapshot.write.mode("overwrite").parquet(os.path.join(self.path, "_compacted", f"base={epoch}"))

    def current(self, before_epoch: int | None = None) -> DataFrame:
        """The newest row per key, optionally only from epochs before ``before_epoch``."""
        rows = self._all()
        if rows is None:
            return self.spark.createDataFrame([], self.schema)
        if before_epoch is not None:
            rows = rows.filter(F.col("epoch") < before_epoch)
        bases = [b for b in self._bases() if before_epoch is None or b < before_epoch]
        if bases:
            base = bases[-1]
            snapshot = (self.spark.read.schema(self.schema)
                        .parquet(os.path.join(self.path, "_compacted", f"base={base}"))
                        .withColumn("epoch", F.lit(base).cast("long")))
            rows = rows.filter(F.col("epoch") > base).unionByName(snapshot)
        newest = Window.partitionBy(*self.keys).orderBy(F.col("epoch").desc())
        return (rows.withColumn("_n", F.row_number().over(newest)).filter(F.col("_n") == 1)
                .select(*self.schema.fieldNames()))

    def changes(self, epoch: int) -> DataFrame:
        rows = self._all()
        if rows is None:
            return self.spark.createDataFrame([], self.schema)
        return rows.filter(F.col("epoch") == epoch).select(*self.schema.fieldNames())
