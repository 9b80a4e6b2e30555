"""Short codes for embedding vectors: product quantisation in whole numbers.

A vector's components are scaled to whole numbers and cut into equal consecutive
parts. Every part position has a codebook of up to 256 entries, and a vector is
stored as the number of the nearest entry for each of its parts. All sums are
exact, so the codes do not depend on partitions or the order of rows.

Codebooks are fitted on the distinct parts with their counts. These are sorted,
so each task holds a run of a trie whose branches are common first components.
``nearest_entries`` walks that trie depth first: the squared distances to all
entries over a common beginning are added up once and handed down to every part
that shares it. At the leaves the smallest distance gives the code, and the part,
weighted by its count, joins the sums that move the entry.

Vectors that are null, or hold null or non-finite components, get no code and no
row; nor do vectors whose length differs from that of the smallest vec_id. A length
that does not divide evenly leaves the last part shorter. Components beyond 131,072
in size count as 131,072. With fewer vectors than entries a codebook is smaller. Rows
that repeat a vec_id are coded each on its own. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislelens.llm.corpus import read_table, settle

LARGEST = 1 << 27
# Rows of one walk: each holds a distance to every entry while its siblings are visited.
WALK_ROWS = 8192


def whole_vector(vector: str, scale: int) -> Column:
    """Components times ``scale``, rounded down."""
    limit = F.lit(float(LARGEST))
    return F.transform(vector, lambda x: F.floor(
        F.least(F.greatest(x.cast("double") * scale, -limit), limit)).cast("int"))


def usable(vector: str) -> Column:
    """Whether a vector exists and all its components are finite numbers."""
    infinite = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite)), F.lit(False))


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry, and squared distance to it, for sorted distinct ``parts`` (ties: lowest number)."""
    codes, errors = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    if not parts.size:
        return codes, errors
    # Floating-point sums of whole numbers are exact up to 2 ** 53, and much faster to multiply.
    reach = int(max(np.abs(parts).max(), np.abs(entries).max()))
    exact = np.float64 if 4 * reach * reach * parts.shape[1] < 1 << 53 else np.int64
    parts, entries = parts.astype(exact), entries.astype(exact)
    branches = [(0, len(parts), 0, np.zeros(len(entries), exact))]
    while branches:
        start, end, depth, so_far = branches.pop()
        column = parts[start:end, depth]
        first = start + np.flatnonzero(np.r_[True, column[1:] != column[:-1]])
        last = np.r_[first[1:], end]
        distances = so_far + (parts[first, depth, None] - entries[:, depth]) ** 2
        leaf = last - first == 1
        rows, rest, others = first[leaf], parts[first[leaf], depth + 1:], entries[:, depth + 1:]
        full = distances[leaf] + (rest ** 2).sum(1)[:, None] + (others ** 2).sum(1) - 2 * (rest @ others.T)
        codes[rows] = full.argmin(1)
        errors[rows] = full.min(1)
        branches += [(first[i], last[i], depth + 1, distances[i]) for i in np.flatnonzero(~leaf)]
    return codes, errors


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().astype(np.int64).reshape(len(lists), width)


def _entry_sums(codebooks: list[np.ndarray]):
    """A task's sorted distinct parts, summed by position and nearest entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros(b.shape, np.int64) for b in codebooks]
        rows = [np.zeros(len(b), np.int64) for b in codebooks]
        for batch in (b.slice(i, WALK_ROWS) for b in batches for i in range(0, b.num_rows, WALK_ROWS)):
            positions = batch["position"].to_numpy()
            for i in np.unique(positions):
                here = batch.filter(pa.array(positions == i))
                parts, counts = _matrix(here["part"], codebooks[i].shape[1]), here["vectors"].to_numpy()
                codes, _ = nearest_entries(parts, codebooks[i])
                np.add.at(sums[i], codes, parts * counts[:, None])
                np.add.at(rows[i], codes, counts)
        for i, (s, n) in enumerate(zip(sums, rows)):
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), i, np.int32)), pa.array(used.astype(np.int32)), pa.array(n[used]),
                 pa.array(s[used].tolist(), pa.list_(pa.int64()))], ["position", "entry", "vectors", "sums"])

    return run


def _encode(codebooks: list[np.ndarray]):
    """Codes and squared error of whole vectors."""
    ends = np.cumsum([b.shape[1] for b in codebooks])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, WALK_ROWS) for b in batches for i in range(0, b.num_rows, WALK_ROWS)):
            vectors = _matrix(batch["vector"], int(ends[-1]))
            codes, error = [], np.zeros(len(vectors), np.int64)
            for end, book in zip(ends, codebooks):
                parts = vectors[:, end - book.shape[1]:end]
                order = np.lexsort(parts.T[::-1]) if parts.size else np.arange(len(parts))
                parts = parts[order]
                new = np.r_[True, (parts[1:] != parts[:-1]).any(1)]
                found, far = nearest_entries(parts[new], book)
                place = np.empty(len(order), np.int64)
                place[order] = np.cumsum(new) - 1
                codes.append(found[place])
                error += far[place]
            codes = pa.array(np.stack(codes, 1).astype(np.int32).tolist(), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], codes, pa.array(error)],
                                             ["vec_id", "label", "codes", "error"])

    return run


def fit_codebooks(vectors: DataFrame, length: int, parts: int, entries: int, rounds: int) -> list[np.ndarray]:
    """Codebooks for whole-number ``vector`` columns, started from the smallest vec_ids."""
    width = -(-length // parts)
    first = vectors.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).collect()
    start = np.array([r.vector for r in first], np.int64).reshape(len(first), length)
    codebooks = [start[:, i * width:(i + 1) * width] for i in range(parts)]
    pieces = F.array(*[F.slice("vector", i * width + 1, width) for i in range(parts)])
    distinct = settle(vectors.select(F.posexplode(pieces).alias("position", "part"))
                      .groupBy("position", "part").agg(F.count(F.lit(1)).alias("vectors"))
                      .repartitionByRange("position", "part").sortWithinPartitions("position", "part"))
    for _ in range(rounds):
        sums = distinct.mapInArrow(_entry_sums(codebooks),
                                   "position int, entry int, vectors bigint, sums array<bigint>")
        moved = (sums.groupBy("position", "entry")
                 .agg(F.sum("vectors").alias("vectors"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width)])
                      .alias("sums")).collect())
        codebooks = [b.copy() for b in codebooks]
        for row in moved:
            book = codebooks[row.position]
            book[row.entry] = [s // row.vectors for s in row.sums[:book.shape[1]]]
    return codebooks


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4,
                     scale: int = 1024) -> tuple[DataFrame, list[np.ndarray]]:
    """``vec_id, label, codes, error`` of every usable ``embedding``, and the codebook of each part position."""
    rows = vectors.where(usable("embedding")).select("vec_id", "label", whole_vector("embedding", scale).alias("vector"))
    shape = rows.agg(F.min_by(F.size("vector"), F.struct("vec_id", "vector")).alias("length")).first()
    length = shape.length or 0
    whole = settle(rows.where(F.size("vector") == length))
    codebooks = fit_codebooks(whole, length, parts, entries, rounds)
    types = dict(whole.dtypes)
    coded = whole.mapInArrow(_encode(codebooks), f"vec_id {types['vec_id']}, label {types['label']}, "
                                                 "codes array<int>, error bigint")
    return coded, codebooks


def compressed_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Code and error of every embedding, with the error of its label and a digest of the codebooks."""
    coded, codebooks = compress_vectors(read_table(spark, base, "embeddings"))
    digest = hashlib.sha256(",".join(str(x) for b in codebooks for x in b.ravel()).encode()).hexdigest()
    coded = settle(coded)
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    code = F.concat_ws("", F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")))
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
