"""Segment refresh: recompute scores over all lines, rewrite only changed households."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislelens.sources.tables import struct_of
from aislelens.streaming.changelog import Changelog

SEGMENT_SCHEMA = struct_of(
    "household_key bigint, r_score int, f_score int, m_score int, rfm_code string, segment string")
_COMPARED = ["r_score", "f_score", "m_score", "rfm_code", "segment"]


def refresh_segments(spark: SparkSession, segments: DataFrame, table_path: str,
                     epoch: int) -> tuple[DataFrame, DataFrame]:
    """Merge freshly computed ``segments`` into the segment table at ``table_path``.

    Scores are relative, so they are recomputed over all households; only
    households whose scores, code or segment differ from the table (or that
    are new) are written, as refresh ``epoch``. Returns the current table and
    the households whose segment changed (previous and new segment; previous
    is null for new households).
    """
    log = Changelog(spark, table_path, ["household_key"], SEGMENT_SCHEMA)
    previous = log.current(before_epoch=epoch)
    new = segments.select(*SEGMENT_SCHEMA.fieldNames())
    old = previous.select("household_key", *[F.col(c).alias(f"_old_{c}") for c in _COMPARED])
    joined = new.join(old, "household_key", "left")
    differs = None
    for c in _COMPARED:
        d = ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        differs = d if differs is None else (differs | d)
    log.write(joined.filter(differs).select(*SEGMENT_SCHEMA.fieldNames()), epoch)
    moved = (log.changes(epoch).join(old, "household_key", "left")
             .filter(~F.col("segment").eqNullSafe(F.col("_old_segment")))
             .select("household_key", F.col("_old_segment").alias("previous_segment"), "segment"))
    return log.current(), moved
