"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by a hash of their text, then by a hash of their doc_id.
Splitters of that order are searched by counting: each round counts the exact
bytes below 1,024 evenly spaced probes around every open splitter, and goes on
between the two probes that enclose the wanted share. A splitter is settled
once a probe is within ``tolerance`` of a shard's size. Then all rows move once.

Equal texts are neighbours in that order and stay in one shard, unless a group
is so large that a boundary beside it would be more than ``group_tolerance`` of
a shard off; such a group is cut by doc_id. The size of a document is the UTF-8
bytes of its text plus one, so null and empty texts count too. Rows with equal
text and equal doc_id cannot be told apart and share a shard. An empty table
gives an empty result.

Slots number the documents of a shard from 0 without gaps, in an order mixed by
doc_id. They are numbered inside small cells whose offsets come from a count,
so no task sorts a whole shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislelens.llm.corpus import read_table, settle

# The order is a number of 120 bits: 60 of the text's hash, then 60 of the doc_id's. Ten are settled in a round.
KEY_BITS, STEP = 60, 10
CELL_ROWS = 50_000


def text_place() -> Column:
    """The first half of a document's place in the order."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 64 - KEY_BITS)


def id_place() -> Column:
    """The second half of a document's place in the order."""
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - KEY_BITS)


def text_size() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1


@dataclass
class Splitter:
    """The search for one boundary: ``below`` bytes lie before the range that starts with ``prefix``."""

    wanted: float
    prefix: int = 0
    below: int = 0
    settled: int | None = None


def _in_prefix(text_key: Column, id_key: Column, depth: int, prefix: int) -> Column:
    """Whether a key starts with the first ``depth`` bits ``prefix``."""
    if depth <= KEY_BITS:
        return F.shiftright(text_key, KEY_BITS - depth) == prefix
    rest = depth - KEY_BITS
    return (text_key == prefix >> rest) & (F.shiftright(id_key, KEY_BITS - rest) == prefix & (1 << rest) - 1)


def find_splitters(keys: DataFrame, shards: int, tolerance: float, group_tolerance: float) -> list[int]:
    """``shards - 1`` positions in the order of ``text_key, id_key`` that cut ``size`` evenly."""
    total = keys.agg(F.sum("size")).first()[0] or 0
    share = total / shards
    splitters = [Splitter(share * i) for i in range(1, shards)]
    for depth in range(0, 2 * KEY_BITS, STEP):
        searched = sorted({s.prefix for s in splitters if s.settled is None})
        if not searched or not total:
            break
        key = F.col("text_key") if depth < KEY_BITS else F.col("id_key")
        probe = F.shiftright(key, KEY_BITS - STEP - depth % KEY_BITS).bitwiseAND((1 << STEP) - 1)
        branch = F.lit(None)
        for i, prefix in enumerate(searched):
            branch = F.when(_in_prefix(F.col("text_key"), F.col("id_key"), depth, prefix), i).otherwise(branch)
        counts: dict[int, dict[int, int]] = {}
        for row in (keys.select(branch.alias("branch"), probe.alias("probe"), "size").where("branch is not null")
                    .groupBy("branch", "probe").agg(F.sum("size").alias("size")).collect()):
            counts.setdefault(searched[row.branch], {})[row.probe] = row.size
        width = 2 * KEY_BITS - STEP - depth
        allowed = share * (group_tolerance if depth + STEP == KEY_BITS else tolerance)
        for s in (s for s in splitters if s.settled is None):
            below = s.below
            for probe_value, size in sorted(counts[s.prefix].items()):
                if below + size >= s.wanted:
                    break
                below += size
            low, high = (s.prefix << STEP) + probe_value, (s.prefix << STEP) + probe_value + 1
            after = s.wanted - below > below + size - s.wanted
            off = min(s.wanted - below, below + size - s.wanted)
            if off <= allowed or width == 0:
                s.settled = (high if after else low) << width
            s.prefix, s.below = low, below
    return [s.settled or 0 for s in splitters]


def shard_of(text_key: Column, id_key: Column, splitters: list[int]) -> Column:
    """The number of splitters at or before a key."""
    shard = F.lit(0)
    for s in splitters:
        text_part, id_part = s >> KEY_BITS, s & (1 << KEY_BITS) - 1
        past = (text_key > text_part) | (text_key == text_part) & (id_key >= id_part)
        shard = shard + past.cast("int")
    return shard


def histogram_shards(docs: DataFrame, shards: int = 16, tolerance: float = 0.005,
                     group_tolerance: float = 0.05) -> DataFrame:
    """All documents with their ``shard`` and ``slot``; columns of those names are replaced."""
    keys = settle(docs.select(text_place().alias("text_key"), id_place().alias("id_key"), text_size().alias("size")))
    splitters = find_splitters(keys, shards, tolerance, group_tolerance)
    cells = 1 + keys.count() // (shards * CELL_ROWS)
    in_cell = F.pmod(id_place(), F.lit(cells))
    counts = (keys.groupBy(shard_of(F.col("text_key"), F.col("id_key"), splitters).alias("shard"),
                           F.pmod("id_key", F.lit(cells)).alias("_cell")).agg(F.count(F.lit(1)).alias("_rows")))
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_cell", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    placed = docs.select(*columns, shard_of(text_place(), id_place(), splitters).alias("shard"), in_cell.alias("_cell"),
                         id_place().alias("_id_key"))
    place = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy("_id_key"))
    return (placed.withColumn("_place", place).join(offsets, ["shard", "_cell"])
            .select(*columns, "shard", (F.col("_offset") + F.col("_place") - 1).alias("slot")))


def equal_byte_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard and slot of every document, with its size and the checksum of its text."""
    docs = read_table(spark, base, "documents").select(
        "doc_id", "text", text_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return histogram_shards(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                         F.lit(None).cast("int").alias("grown_shard"))
