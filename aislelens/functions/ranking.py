"""Exact ranks, equal-count scores and medians without a single-task window.

An unpartitioned ``row_number()`` window moves every row to one task. Here
rows are range-partitioned on the full sort order instead (the range
boundaries are sampled on (group, value, key), so a value shared by a third
of all rows still splits across partitions on the key), sorted inside each
partition, and numbered by position. A small table of per-partition counts
then turns positions into global ranks.

Range boundaries are sampled from the input, so the input must come back the
same, in the same order, if a lost executor forces a recomputation. Callers
pass a checkpointed (or otherwise file-backed) frame, or let ``exact_rank``
checkpoint its narrow input to the shared checkpoint folder first;
``stable_input`` does that once for several rankings of the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislelens.session import checkpoint_root

_POSITION_MASK = (1 << 33) - 1


def stable_input(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back (cuts the lineage)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def exact_rank(df: DataFrame, keys: list[str], order: list[tuple[str, bool]],
               groups: list[str] | None = None, rank_col: str = "rank",
               size_col: str = "group_size", partitions: int | None = None,
               input_is_stable: bool = False) -> DataFrame:
    """Unique 1-based rank within ``groups`` by ``order``, ties broken by ``keys`` ascending.

    ``df`` must hold one row per ``keys``. ``order`` lists (column, ascending).
    Returns ``groups + keys + [rank_col, size_col]``. Unless
    ``input_is_stable``, the narrow input is checkpointed first.
    """
    groups = list(groups or [])
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_exprs = ([F.col(g).asc_nulls_first() for g in groups]
                  + [F.col(c).asc_nulls_first() if asc else F.col(c).desc_nulls_last() for c, asc in order]
                  + [F.col(k).asc_nulls_first() for k in keys])
    narrow = df.select(*dict.fromkeys(groups + [c for c, _ in order] + keys))
    if not input_is_stable:
        narrow = stable_input(narrow)
    # Both uses below must see the same range boundaries, which are sampled anew each time the sort runs.
    tagged = stable_input(
        narrow.repartitionByRange(n_parts, *sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .select("*", F.spark_partition_id().alias("_rk_part"),
                F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_MASK)).alias("_rk_pos")))
    part_stats = tagged.groupBy("_rk_part", *groups).agg(
        F.count(F.lit(1)).alias("_rk_n"), F.min("_rk_pos").alias("_rk_first"))
    # At most partitions + groups - 1 rows: each partition holds a contiguous key range.
    by_group = Window.partitionBy(*groups).orderBy("_rk_part")
    offsets = part_stats.select(
        "_rk_part", *groups, "_rk_first",
        F.coalesce(F.sum("_rk_n").over(by_group.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_rk_before"),
        F.sum("_rk_n").over(Window.partitionBy(*groups)).alias(size_col))
    ranked = tagged.join(offsets, ["_rk_part", *groups], "inner")
    return ranked.select(
        *groups, *keys,
        (F.col("_rk_before") + F.col("_rk_pos") - F.col("_rk_first") + 1).cast("bigint").alias(rank_col),
        F.col(size_col).cast("bigint").alias(size_col))


def quintile_score(rank, size, buckets: int = 5):
    """Equal-count score 1..buckets from a unique rank k of n.

    ``max(1, (b*(k-1) + n - 2) div (n - 1))`` gives each score floor or ceil
    of n/b members (for 5 buckets and 7 rows: 1 1 2 3 4 5 5); a single row
    scores 1.
    """
    k = F.col(rank) if isinstance(rank, str) else rank
    n = F.col(size) if isinstance(size, str) else size
    raw = F.floor((F.lit(buckets) * (k - 1) + n - 2) / F.greatest(n - 1, F.lit(1)))
    return F.when(n <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), raw)).cast("int")


def exact_medians(df: DataFrame, key: str, group: str, measures: list[str]) -> DataFrame:
    """Exact per-group medians (mean of the two middle values for even counts).

    Each measure is ranked within its group with ``exact_rank`` and the one or
    two middle rows are averaged, so no group's values are buffered in one task.
    Returns ``group`` and ``median_{measure}`` columns.
    """
    result = None
    values = stable_input(df.select(group, key, *measures))
    for m in measures:
        ranked = exact_rank(values, [key], [(m, True)], groups=[group], rank_col="_md_rank", size_col="_md_n",
                            input_is_stable=True)
        mids = (ranked.filter((F.col("_md_rank") == F.floor((F.col("_md_n") + 1) / 2))
                              | (F.col("_md_rank") == F.floor(F.col("_md_n") / 2) + 1))
                .join(values.select(group, key, m), [group, key])
                .groupBy(group).agg(F.avg(F.col(m).cast("double")).alias(f"median_{m}")))
        result = mids if result is None else result.join(mids, group, "full")
    return result
