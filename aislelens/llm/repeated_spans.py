"""Removing long passages that occur more than once, with an index of suffixes that grows in levels.

A byte is removed if it lies in a string of 200 bytes that also starts anywhere else, in the same text or in
another one. Strings are judged on the input.

Indexing every suffix would take many times the size of the text. So the index samples them: every
200-byte window is represented by the suffix at its rarest 40-byte gram, the one with the smallest hash.
Equal windows pick equal suffixes wherever they stand. Neighbouring windows mostly share their suffix
and form a run, which is indexed by the hash of its gram and the hash of the whole string it spans.

Texts come in batches. Each batch becomes a suffix array: its suffixes in the order of their grams. It is scanned
against itself and all existing levels for grams that occur again, and then joins them; levels of equal size are merged,
so every suffix is merged a logarithmic number of times. Only runs around repeated grams go on. Where the whole
string of a run occurs again, all of it is removed. Where only the gram does, the windows of the different strings
around it are compared. The result is exact, up to collisions of 64-bit hashes.

Null counts as empty text; texts under 200 bytes keep all their bytes. Repeated rows repeat each other,
so their bytes go. Rows are told apart by doc_id; rows with equal doc_id and text get equal results.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislelens.llm.corpus import read_table, store
from aislelens.llm.words import BYTE_VALUES, LONGEST, mix, power_tables, text_bytes

LENGTH = 200
GRAM = 40
BATCHES = 4
# Strings whose windows are compared in one task at once; a gram with more different strings is spread over all tasks.
GROUP_ROWS = 5_000
_PLACE = np.uint64((1 << 24) - 1)


def string_hashes(piece: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the strings between ``starts`` and ``ends`` in a piece of at most ``LONGEST`` bytes."""
    power, inverse = power_tables(LONGEST)
    sums = np.zeros(len(piece) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[piece] * power[:len(piece)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def rarest_grams(grams: np.ndarray) -> np.ndarray:
    """For each window, the place of its smallest gram hash, the first one in a tie."""
    best = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64)
    width, count = 1, LENGTH - GRAM + 1
    while 2 * width <= count:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    rest = count - width
    return ((np.minimum(best[:-rest], best[rest:]) if rest else best) & _PLACE).astype(np.int64)


def window_runs(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """First window, last window, gram and whole string of every run, as places in ``data`` and hashes."""
    found = [[np.zeros(0, kind)] for kind in (np.int64, np.int64, np.uint64, np.uint64)]
    step = LONGEST - LENGTH
    for at in range(int(bounds[0]), int(bounds[-1]) - LENGTH + 1, step):
        piece = data[at:min(at + step + LENGTH - 1, int(bounds[-1]))]
        place = np.arange(len(piece) - GRAM + 1)
        grams = string_hashes(piece, place, place + GRAM)
        chosen = rarest_grams(grams)
        starts = np.arange(len(chosen)) + at
        text = np.searchsorted(bounds, starts, "right")
        inside = np.flatnonzero(starts + LENGTH <= bounds[text])
        new = np.ones(len(inside), bool)
        new[1:] = (chosen[inside[1:]] != chosen[inside[:-1]]) | (np.diff(inside) > 1) | (np.diff(text[inside]) > 0)
        first = inside[new]
        last = inside[np.append(np.flatnonzero(new)[1:] - 1, len(inside) - 1)] if len(inside) else first
        for all_found, values in zip(found, (first + at, last + at, grams[chosen[first]],
                                             string_hashes(piece, first, last + LENGTH))):
            all_found.append(values)
    return [np.concatenate(x) for x in found]


RUN = T.StructType([T.StructField(c, T.LongType()) for c in ("first", "last", "gram", "string")])
RANGES = T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("start", "end")]))
ARROW_RANGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


@F.arrow_udf(T.ArrayType(RUN))
def suffix_runs(texts: pa.Array) -> pa.Array:
    """The runs of windows of each text."""
    data, bounds = text_bytes(texts)
    first, last, gram, string = window_runs(data, bounds)
    cuts = np.searchsorted(first, bounds)
    own = np.repeat(bounds[:-1], np.diff(cuts))
    columns = [pa.array(x) for x in (first - own, last - own, gram.view(np.int64), string.view(np.int64))]
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(columns, RUN.names))


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def run_strings(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """The whole strings of the given runs of each text."""
    data, bounds = text_bytes(texts)
    return pa.array([[data[start + run["first"]:start + run["last"] + LENGTH].tobytes() for run in own]
                     for start, own in zip(bounds, runs.to_pylist())], pa.list_(pa.binary()))


def _window_hashes(text: bytes) -> np.ndarray:
    piece = np.frombuffer(text, np.uint8)
    place = np.arange(max(0, len(piece) - LENGTH + 1))
    return string_hashes(piece, place, place + LENGTH)


@F.arrow_udf(T.ArrayType(T.LongType()))
def window_hashes(texts: pa.Array) -> pa.Array:
    """The hashes of all windows of each string."""
    return pa.array([_window_hashes(t.as_py()).view(np.int64) for t in texts], pa.list_(pa.int64()))


def repeated_windows(strings: pa.Table) -> pa.Table:
    """For different strings around the same grams, the ranges of bytes whose windows occur in another one."""
    hashes = [_window_hashes(text.as_py()) for text in strings["text"]]
    _, which, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    again, ends = times[which] > 1, np.cumsum([0, *map(len, hashes)])
    ranges = []
    for a, b, first in zip(ends, ends[1:], strings["first"].to_pylist()):
        edges = np.flatnonzero(np.diff(np.concatenate(([0], again[a:b].view(np.int8), [0]))))
        ranges.append([{"start": first + int(x), "end": first + int(y) - 1 + LENGTH} for x, y in zip(edges[::2], edges[1::2])])
    return pa.table({"doc_id": strings["doc_id"], "ranges": pa.array(ranges, ARROW_RANGES)})


def repeated_in_crowds(strings: DataFrame) -> DataFrame:
    """As ``repeated_windows``, for grams with very many strings: windows are counted by their hash in all tasks."""
    windows = strings.select("doc_id", "first", F.posexplode(window_hashes("text")).alias("at", "window"))
    again = windows.groupBy("window").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    start = F.col("first") + F.col("at")
    return windows.join(again, "window").select("doc_id", F.array(F.struct(start.alias("start"), (start + LENGTH).alias("end")))
                                                .alias("ranges"))


class SuffixLevels:
    """Suffix arrays of doubling size, and the grams that were found to occur more than once."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []
        self.repeated: list[DataFrame] = []

    @staticmethod
    def suffix_array(rows: DataFrame) -> DataFrame:
        """One row for each gram and string, with how often it occurs, in the order of grams within each part."""
        return store(rows.groupBy("gram", "string").agg(F.sum("times").alias("times")).sortWithinPartitions("gram", "string"))

    def add(self, runs: DataFrame) -> None:
        """Scan a batch of ``gram, string`` against itself and all levels, then let it join them."""
        table, size = self.suffix_array(runs.select("gram", "string", F.lit(1).cast("bigint").alias("times"))), 1
        grams, again = table.groupBy("gram").agg(F.sum("times").alias("times")), F.col("times") > 1
        if self.levels:
            older = reduce(DataFrame.union, [level.select("gram") for _, level in self.levels])
            grams = grams.join(older.distinct().withColumn("seen", F.lit(True)), "gram", "left")
            again |= F.col("seen").isNotNull()
        self.repeated.append(store(grams.where(again).select("gram")))
        while self.levels and self.levels[-1][0] == size:
            table = self.suffix_array(self.levels.pop()[1].union(table))
            size *= 2
        self.levels.append((size, table))

    def matches(self) -> DataFrame:
        """The strings around repeated grams: how often each occurs, and how many different ones share its gram."""
        repeated = reduce(DataFrame.union, self.repeated).distinct()
        every = reduce(DataFrame.union, [table for _, table in self.levels]).join(repeated, "gram", "left_semi")
        strings = store(every.groupBy("gram", "string").agg(F.sum("times").alias("times")))
        return strings.join(strings.groupBy("gram").agg(F.count(F.lit(1)).alias("strings")), "gram")


def repeated_ranges(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``doc_id, ranges``: the byte ranges that occur elsewhere, for texts that have any."""
    runs = store(docs.select("doc_id", suffix_runs("text").alias("runs")).where(F.size("runs") > 0))
    runs = runs.select("doc_id", F.explode("runs").alias("run")).select("doc_id", "run.*")
    index = SuffixLevels()
    for i in range(batches):
        index.add(runs.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == i))
    found = store(runs.join(index.matches(), ["gram", "string"]))
    span = F.array(F.struct(F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end")))
    whole = found.where("times > 1").select("doc_id", span.alias("ranges"))

    # One place of each string is enough to compare it with the others around its gram.
    place = F.min(F.struct("doc_id", "first", "last")).alias("place")
    different = store(found.where("strings > 1").groupBy("gram", "string").agg(place, F.first("strings").alias("strings")))
    groups = 1 + different.count() // GROUP_ROWS
    asked = different.groupBy("place.doc_id").agg(F.collect_list(
        F.struct("place.first", "place.last", "gram", "strings")).alias("runs"))
    strings = (docs.join(asked, "doc_id")
               .select("doc_id", F.explode(F.arrays_zip("runs", run_strings("text", "runs").alias("text"))).alias("x"))
               .select(F.pmod("x.runs.gram", F.lit(groups)).alias("group"), "doc_id", "x.runs.first", "x.runs.strings", "x.text"))
    crowded = different.where(F.col("strings") > GROUP_ROWS).limit(1).count() > 0
    partly = strings.where(F.col("strings") <= GROUP_ROWS).groupBy("group").applyInArrow(
        repeated_windows, T.StructType().add("doc_id", docs.schema["doc_id"].dataType).add("ranges", RANGES)
        ).where(F.size("ranges") > 0)
    if crowded:
        partly = partly.union(repeated_in_crowds(strings.where(F.col("strings") > GROUP_ROWS)))
    return (whole.union(partly).groupBy("doc_id")
            .agg(F.flatten(F.collect_list("ranges")).alias("ranges")))


CUT = (T.StructType().add("n_removed", T.LongType()).add("n_spans", T.LongType()).add("kept", T.BinaryType())
       .add("kept_sha256", T.StringType()))


@F.arrow_udf(CUT)
def cut_text(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Remove byte ranges from each text: bytes and spans removed, and what is kept."""
    data, bounds = text_bytes(texts)
    rows = []
    for i, own in enumerate(ranges.to_pylist()):
        text = data[bounds[i]:bounds[i + 1]]
        change = np.zeros(len(text) + 1, np.int64)
        for r in own or ():
            change[r["start"]] += 1
            change[r["end"]] -= 1
        gone = np.cumsum(change[:-1]) > 0
        kept = text[~gone].tobytes()
        spans = np.count_nonzero(np.diff(np.concatenate(([0], gone.view(np.int8)))) == 1)
        rows.append((int(gone.sum()), spans, kept, hashlib.sha256(kept).hexdigest()))
    columns = zip(*rows) if rows else [()] * len(CUT)
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.string())
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], CUT.names)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256`` for every document."""
    # As a struct the id is never null, so both joins to the texts need the same rows and share one shuffle of them.
    own = docs.select(F.struct("doc_id").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return (own.join(repeated_ranges(own), "doc_id", "left")
            .select("doc_id.doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), cut_text("text", "ranges").alias("x"))
            .select("doc_id", "n_bytes", "x.*"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without its repeated passages."""
    return without_repeats(read_table(spark, base, "documents")).drop("kept")
