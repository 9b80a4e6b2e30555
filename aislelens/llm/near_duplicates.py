"""Near-duplicate classes of texts by DartMinHash signatures.

A text is the multiset of its five-word shingles; two texts are near
duplicates if the weighted Jaccard similarity of the multisets is 0.8 or more.

Signatures: every unit of shingle weight is a region at which hashed darts
arrive over time, at random moments and each at one of 256 coordinates. A text
keeps the earliest dart of each coordinate. Two texts keep the same dart with a
probability equal to their similarity. Only darts up to a time that fills the
coordinates are thrown, so a long text costs little more than reading it; if a
coordinate stays empty, the time doubles.

Candidates share one of 32 bands of 8 coordinates. First the members of a band
are compared with one of them, which joins large groups in linear work. Then, in
bands that still hold several classes, members outside the largest class are
compared with all members of other classes; in bands of over 16 texts this is
done block by block, and only links leave a block. So no link within a band is
lost, and the work grows with the texts of a band times those that its largest
class leaves out.
Signatures decide pairs that are clearly similar or dissimilar; whole texts
decide the others, unless their classes are joined already.

Equal texts are one node from the start, so copies cost nothing; a node is the text's 64-bit hash. Texts without
words (null, empty, blank) stay alone, one class per row. A class is named by its smallest
doc_id. Rows with equal doc_id and text share a class; one row of them counts as kept in each of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislelens.llm.components import connected_components
from aislelens.llm.corpus import read_table, settle
from aislelens.llm.words import (SHINGLE, mix, shingle_hashes, unit_similarity, weight_units, weighted_similarity,
                                  word_hashes)

SIMILARITY = 0.8
COORDINATES = 256
BANDS = 32
# Expected darts per text: enough to fill the coordinates in seven of eight texts.
DARTS = COORDINATES * (np.log(COORDINATES) + 2)
# An estimate from 256 coordinates is off by more than this once in a thousand pairs.
MARGIN = 0.08
# Members of larger bands are compared in blocks.
SMALL_BAND = 16
# Bytes of text on each side of a block of a large band.
BLOCK = 1 << 23
# Texts that are signed at once.
TEXTS = 1000
NO_DART = np.uint64(2 ** 64 - 1)
# Periods of waiting that are handled at once.
SPAN = 1 << 17

_UNIT = 2.0 ** -53


def _uniform(seeds: np.ndarray) -> np.ndarray:
    return ((seeds >> np.uint64(11)).astype(np.float64) + 0.5) * _UNIT


def _throw(units: np.ndarray, row: np.ndarray, until: np.ndarray, best: np.ndarray) -> None:
    """Throw the darts that reach ``units`` before ``until`` and keep the earliest in ``best[row]``.

    Time runs in periods of length one, each with its own darts, so that short texts, which wait
    long, take no more steps than others.
    """
    periods = np.ceil(until[row]).astype(np.int64)
    which = np.repeat(np.arange(len(units)), periods)
    period = np.arange(len(which)) - np.repeat(np.cumsum(periods) - periods, periods)
    row = row[which]
    seeds = mix(units[which] ^ mix(period.astype(np.uint64)))
    end = np.minimum(period + 1.0, until[row])
    time = period - np.log(_uniform(seeds))
    flat = best.reshape(-1)
    while len(seeds):
        live = np.flatnonzero(time < end)
        seeds, time, end, row = seeds[live], time[live], end[live], row[live]
        dart = mix(seeds ^ np.uint64(0xA5A5A5A5A5A5A5A5))
        when = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
        place = row * COORDINATES + (dart % np.uint64(COORDINATES)).astype(np.int64)
        np.minimum.at(flat, place, when | dart >> np.uint64(32))
        seeds = mix(seeds)
        time = time - np.log(_uniform(seeds))


def earliest_darts(units: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The earliest dart of each coordinate for every text; ``sizes`` are the texts' shares of ``units``, not 0."""
    until = DARTS / sizes
    best = np.full((len(sizes), COORDINATES), NO_DART)
    row = np.repeat(np.arange(len(sizes)), sizes)
    while len(row):
        steps = np.cumsum(np.ceil(until[row]))
        cuts = np.searchsorted(steps, np.arange(0, steps[-1], SPAN))
        for a, b in zip(cuts, [*cuts[1:], len(row)]):
            _throw(units[a:b], row[a:b], until, best)
        open_texts = best.max(axis=1) == NO_DART
        until[open_texts] *= 2
        units, row = units[open_texts[row]], row[open_texts[row]]
    return best


def band_keys(darts: np.ndarray) -> np.ndarray:
    """One key for each band of each text."""
    rows = darts.reshape(len(darts), BANDS, -1)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(darts), 1))
    for i in range(rows.shape[2]):
        keys = mix(keys ^ rows[:, :, i])
    return keys.view(np.int64)


@F.arrow_udf(T.StructType().add("bands", T.ArrayType(T.LongType())).add("darts", T.BinaryType()))
def sign_text(texts: pa.Array) -> pa.Array:
    """Band keys, and 16 bits of the dart of each coordinate; null for texts without words."""
    bands, darts = [None] * len(texts), [None] * len(texts)
    for first in range(0, len(texts), TEXTS):
        words, ends = word_hashes(texts.slice(first, TEXTS))
        filled = np.flatnonzero(np.diff(ends))
        if len(filled):
            units = [weight_units(shingle_hashes(words[ends[i]:ends[i + 1]], SHINGLE)) for i in filled]
            best = mix(earliest_darts(np.concatenate(units), np.array([len(u) for u in units])))
            for i, keys, own in zip(first + filled, band_keys(best), best.astype(np.uint16)):
                bands[i], darts[i] = keys, own.tobytes()
    return pa.StructArray.from_arrays([pa.array(bands, pa.list_(pa.int64())), pa.array(darts, pa.binary())],
                                      ["bands", "darts"])


@F.arrow_udf(T.DoubleType())
def estimated_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """The share of coordinates with the same dart."""
    return pa.array([float((np.frombuffer(a.as_py(), np.uint16) == np.frombuffer(b.as_py(), np.uint16)).mean())
                     for a, b in zip(left, right)], pa.float64())


@F.arrow_udf(T.DoubleType())
def text_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of the five-word shingles of whole texts."""
    result = []
    for first in range(0, len(left), TEXTS):
        a, a_ends = word_hashes(left.slice(first, TEXTS))
        b, b_ends = word_hashes(right.slice(first, TEXTS))
        result += [weighted_similarity(a[a_ends[i]:a_ends[i + 1]], b[b_ends[i]:b_ends[i + 1]])
                   for i in range(len(a_ends) - 1)]
    return pa.array(result, pa.float64())


def text_key(text: Column) -> Column:
    """A number that stands for a text, the same for equal texts."""
    return F.xxhash64(text)


def _pairs(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _with_both(pairs: DataFrame, side: DataFrame, column: str) -> DataFrame:
    """Attach ``column`` of both ends of each pair as ``left`` and ``right``."""
    left = side.select(F.col("node").alias("a"), F.col(column).alias("left"))
    right = side.select(F.col("node").alias("b"), F.col(column).alias("right"))
    return pairs.join(left, "a").join(right, "b")


def _all_roots(signed: DataFrame, roots: DataFrame) -> DataFrame:
    return signed.select("node").join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))


def _stars(roots: DataFrame) -> DataFrame:
    """One link for each member: all that later rounds need to know of the links found so far."""
    return roots.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b"))


def _block_links(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Links between the ``asking`` texts of a block and the classes of its ``asked`` texts; a text can be both.

    A text gets one link to each class that holds a text similar to it. Pairs that share several bands
    are compared in the first of them.
    """
    asking, asked, node, root = (rows[name].to_numpy() for name in ("asking", "asked", "node", "root"))
    darts = np.frombuffer(b"".join(rows["darts"].to_pylist()), np.uint16).reshape(-1, COORDINATES)
    bands = rows["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
    here = int(np.flatnonzero(bands[0] == key[0].as_py())[0])
    words, ends = word_hashes(rows["text"].combine_chunks())
    units = [weight_units(shingle_hashes(words[a:b], SHINGLE)) for a, b in zip(ends, ends[1:])]
    others = np.flatnonzero(asked)
    links = []
    for i in np.flatnonzero(asking):
        shares = (darts[others] == darts[i]).mean(axis=1)
        near = np.flatnonzero((shares >= SIMILARITY - MARGIN) & (root[others] != root[i]))
        near = near[(bands[others[near], :here] != bands[i, :here]).all(axis=1)]
        linked = set()
        for j in others[near[np.argsort(-shares[near], kind="stable")]]:
            if root[j] not in linked and unit_similarity(units[i], units[j]) >= SIMILARITY:
                linked.add(root[j])
                links.append((node[i], node[j]))
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def links_in_large_bands(rest: DataFrame, signed: DataFrame, docs: DataFrame) -> DataFrame:
    """Links ``a, b`` between classes that meet in a band; ``rest`` comes from ``_bands_of_several_classes``.

    Texts outside the largest class of a band ask all its texts. Both sides are cut into blocks by their
    bytes, so that a task never holds a whole band. A text is in as many cells as its band has blocks, so the
    cells are never broadcast.
    """
    texts = texts_of(rest.select("node"), docs).join(signed.select("node", "bands", "darts"), "node")
    own, zero = F.xxhash64("node"), F.lit(0).cast("bigint")
    x, y, outside = F.pmod(own, "asking_blocks"), F.pmod(own, "blocks"), F.col("root") != F.col("main")
    asks = F.transform(F.sequence(zero, F.col("blocks") - 1), lambda i: F.struct(
        x.alias("x"), i.alias("y"), F.lit(True).alias("asking"), (i == y).alias("asked")))
    answers = F.transform(F.sequence(zero, F.col("asking_blocks") - 1), lambda i: F.struct(
        i.alias("x"), y.alias("y"), F.lit(False).alias("asking"), F.lit(True).alias("asked")))
    cells = F.when(outside, F.concat(asks, F.filter(answers, lambda cell: cell["x"] != x))).otherwise(answers)
    return (rest.select("band", "node", "root", F.explode(cells).alias("cell")).select("band", "node", "root", "cell.*")
            .hint("merge").join(texts, "node").groupBy("band", "x", "y").applyInArrow(_block_links, "a bigint, b bigint"))


def texts_of(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """``node, text`` for the given text keys."""
    return (docs.select(text_key(F.col("text")).alias("node"), "text").join(nodes.distinct(), "node", "left_semi")
            .groupBy("node").agg(F.first("text").alias("text")))


def similar_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of text keys whose whole texts are near duplicates."""
    pairs = settle(pairs)
    texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("node")), docs)
    return _with_both(pairs, texts, "text").where(text_similarity("left", "right") >= SIMILARITY).select("a", "b")


def _bands_of_several_classes(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The members of bands that hold several classes, with their ``root`` and that of the largest class, ``main``."""
    placed = members.join(roots, "node", "left").select("band", "node", F.coalesce("root", "node").alias("root"),
                                                        "n_bytes")
    total, main = F.col("n_bytes"), F.col("main.n_bytes")
    bands = (placed.groupBy("band", "root").agg(F.count(F.lit(1)).alias("n"), F.sum("n_bytes").alias("n_bytes"))
             .groupBy("band").agg(F.max(F.struct("n", "root", "n_bytes")).alias("main"), F.sum("n").alias("size"),
                                  F.sum("n_bytes").alias("n_bytes"))
             .where("main.n < size")
             .select("band", "size", F.col("main.root").alias("main"), F.ceil(total / BLOCK).alias("blocks"),
                     F.ceil((total - main) / BLOCK).alias("asking_blocks")))
    return placed.drop("n_bytes").join(bands, "band")


def members_of_shared_bands(signed: DataFrame) -> DataFrame:
    """``band, node, n_bytes, pivot`` for every text in a band with others; ``pivot`` is one text of the band.

    Each text has 32 bands, which Spark's size estimate leaves out. Without the hint it would take the members for a
    small table and collect them all for a broadcast.
    """
    members = signed.select(F.explode("bands").alias("band"), "node", "n_bytes")
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("pivot")).where("n > 1")
    return members.hint("merge").join(shared.drop("n"), "band")


def similar_texts(docs: DataFrame) -> DataFrame:
    """``node, root`` for every text that has near duplicates; nodes are text keys."""
    signed = settle(docs.select(text_key(F.col("text")).alias("node"), sign_text("text").alias("s"),
                                F.octet_length("text").alias("n_bytes"))
                    .groupBy("node").agg(F.first("s").alias("s"), F.first("n_bytes").alias("n_bytes"))
                    # Asked before the grouping, this would sign every text twice.
                    .where("s.bands is not null")
                    .select("node", "s.*", "n_bytes"))
    crowded = settle(members_of_shared_bands(signed))

    first = crowded.where("node != pivot").select(*_pairs(F.col("node"), F.col("pivot"))).distinct()
    rated = settle(_with_both(first, signed, "darts").select("a", "b", estimated_similarity("left", "right")
                                                             .alias("similarity"))
                   .where(F.col("similarity") >= SIMILARITY - MARGIN))
    sure = rated.where(F.col("similarity") >= SIMILARITY + MARGIN).select("a", "b")
    roots = connected_components(sure)
    unsure = _with_both(rated.where(F.col("similarity") < SIMILARITY + MARGIN).select("a", "b"),
                        _all_roots(signed, roots), "root").where("left != right")
    roots = connected_components(_stars(roots).union(similar_pairs(unsure.select("a", "b"), docs)))

    rest = settle(_bands_of_several_classes(crowded.drop("pivot"), roots))
    small = rest.where(F.col("size") <= SMALL_BAND)
    others = small.select("band", F.col("node").alias("other"), F.col("root").alias("other_root"))
    second = (small.where("root != main").join(others, "band").where("root != other_root")
              .select(*_pairs(F.col("node"), F.col("other"))).distinct()
              .join(rated.select("a", "b"), ["a", "b"], "left_anti"))
    unsure = (_with_both(second, signed, "darts")
              .where(estimated_similarity("left", "right") >= SIMILARITY - MARGIN).select("a", "b"))
    large = links_in_large_bands(rest.where(F.col("size") > SMALL_BAND), signed, docs)
    return connected_components(_stars(roots).union(similar_pairs(unsure, docs)).union(large))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id, kept`` for every row; ``kept`` marks the one document of a class that stays."""
    own = docs.select("doc_id", "text")
    roots = settle(similar_texts(own))
    keyed = own.select("doc_id", F.when(F.length(F.trim(F.translate("text", "\t\n\x0b\x0c\r", " "))) > 0,
                                        text_key(F.col("text"))).alias("node"))
    placed = settle(keyed.join(roots, "node", "left").select("doc_id", "node", F.coalesce("root", "node").alias("root")))
    names = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("class_id"),
                                                                 F.count(F.lit(1)).alias("class_size"))
    return placed.join(names, "root", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without their near duplicates, with their columns unchanged."""
    dropped = near_duplicate_classes(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, base, "documents"))
