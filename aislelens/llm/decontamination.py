"""Finding benchmark items inside documents by SimHash windows.

An item leaks into a document if some passage of the document has a weighted
Jaccard similarity of 0.8 or more to it, over the five-word shingles of
lower-case words without punctuation.

Documents are read once. For each length class of items, windows of that length
get a 64-bit SimHash of their words. The window length follows from the
similarity: a passage that is similar enough has a run of unchanged words at
least this long, so one of its windows has the very fingerprint of a window of the
item. Windows start a few words apart, and the item has a fingerprint for every
offset between them. Fingerprints are looked up by four blocks of 16 bits:
any two within three bits agree in a block, so every fingerprint in that radius is
found. Around each hit, the most similar passage of any length is then found exactly.

Items are handled in blocks of bounded size, which are sent to the tasks; the
documents never move. Null and empty texts hold no passage. Items of fewer than
five words have no shingle and match nothing. Repeated documents are reported
alike; repeated items each have their own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislelens.llm.corpus import read_table
from aislelens.llm.words import PUNCTUATION, SHINGLE, shingle_hashes, word_hashes

SIMILARITY = 0.8
RADIUS = 3
# Bytes of item text sent to the tasks at once.
BLOCK_BYTES = 8 << 20
# Words that get fingerprints at once.
SPAN = 1 << 14
# Windows of three steps have at most 192 words.
LONGEST_STEP = 64


def unchanged_run(words: int) -> int:
    """The longest run of unchanged words that any passage similar to an item of ``words`` words has.

    Shingles that a similar passage lacks, and 0.8 times those it adds, are at most a fifth of the item's.
    Each word missing at an edge costs one. The cheapest change inside, one more word, lacks four and adds five.
    """
    spare = int((words - SHINGLE + 1) * (1 - SIMILARITY) + 1e-9)
    change = int(SHINGLE - 1 + SIMILARITY * SHINGLE)
    return min(-(-(words - (spare - change * inner)) // (inner + 1)) for inner in range(spare // change + 1))


def step_for(run: int) -> int:
    """The step between windows of three steps' length, such that every run of ``run`` words holds a window.

    Steps grow by a third or more, so that there are few length classes.
    """
    step = 1
    while (longer := step + max(1, step // 3)) <= min((run + 1) // 4, LONGEST_STEP):
        step = longer
    return step


def fingerprints(words: np.ndarray, step: int) -> np.ndarray:
    """The SimHash of each window of ``3 * step`` words that starts at 0, ``step``, 2 ``step`` and so on."""
    steps = len(words) // step
    if steps < 3:
        return np.zeros(0, np.uint64)
    bits = np.unpackbits(words[:steps * step].view(np.uint8)).reshape(steps, step, 64)
    ones = bits[:, 0].copy()
    for i in range(1, step):
        ones += bits[:, i]
    ones = ones[:-2] + ones[1:-1] + ones[2:]
    return np.packbits(ones > 3 * step // 2, axis=1).view(np.uint64).ravel()


@dataclass
class WindowIndex:
    """The fingerprints of one length class of items, ordered by each block of 16 bits."""

    step: int
    prints: list = field(default_factory=list)
    items: list = field(default_factory=list)
    offsets: list = field(default_factory=list)

    def add(self, item: int, words: np.ndarray) -> None:
        for offset in range(self.step):
            found = fingerprints(words[offset:], self.step)
            self.prints.extend(found)
            self.items.extend([item] * len(found))
            self.offsets.extend(range(offset, offset + len(found) * self.step, self.step))

    def freeze(self) -> None:
        self.prints = np.array(self.prints, np.uint64)
        self.items, self.offsets = np.array(self.items), np.array(self.offsets)
        blocks = self.prints.view(np.uint16).reshape(-1, 4)
        self.orders = [np.argsort(blocks[:, b], kind="stable") for b in range(4)]
        self.sorted = [blocks[order, b] for b, order in enumerate(self.orders)]
        self.present = np.zeros((4, 1 << 16), bool)
        for b in range(4):
            self.present[b, blocks[:, b]] = True

    def near(self, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions in ``prints`` and in the index within the radius."""
        blocks = prints.view(np.uint16).reshape(-1, 4)
        for b in range(4):
            asked = np.flatnonzero(self.present[b][blocks[:, b]])
            low = np.searchsorted(self.sorted[b], blocks[asked, b], "left")
            count = np.searchsorted(self.sorted[b], blocks[asked, b], "right") - low
            at = np.repeat(asked, count)
            place = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
            other = self.orders[b][place]
            close = np.bitwise_count(prints[at] ^ self.prints[other]) <= RADIUS
            yield at[close], other[close]


class ItemShingles:
    """The shingles of an item, to find the passage of a text that is most like it."""

    def __init__(self, words: np.ndarray):
        self.known, self.times = np.unique(shingle_hashes(words, SHINGLE), return_counts=True)
        self.size = int(self.times.sum())
        self.longest = int(self.size / SIMILARITY + 1e-9)

    def best_passage(self, words: np.ndarray) -> tuple[float, int, int]:
        """Similarity, first word and words of the best passage; zeros if none is similar enough."""
        shingles = shingle_hashes(words, SHINGLE)
        which = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        # The best passage starts and ends with shingles of the item.
        at = np.flatnonzero(self.known[which] == shingles)
        which = which[at]
        # A shingle counts as often as the item has it: not if the passage holds that many copies before.
        order = np.argsort(which, kind="stable")
        before = np.arange(len(at)) - self.times[which[order]]
        full = (before >= 0) & (which[order[before]] == which[order])
        copy = np.full(len(at), -1)
        copy[order[full]] = at[order[before[full]]]
        stops = np.searchsorted(at, at + self.longest)
        best = (0.0, 0, 0)
        for i in np.flatnonzero(stops - np.arange(len(at)) >= SIMILARITY * self.size - 1e-9):
            common = np.cumsum(copy[i:stops[i]] < at[i])
            length = at[i:stops[i]] - at[i] + 1
            similarity = common / (self.size + length - common)
            j = int(similarity.argmax())
            if similarity[j] >= SIMILARITY and similarity[j] > best[0]:
                best = (float(similarity[j]), int(at[i]), int(length[j]) + SHINGLE - 1)
                if best[0] == 1:
                    break
        return best


class ItemBlock:
    """Benchmark items with the fingerprints of their windows."""

    def __init__(self, texts: list[str]):
        words, ends = normal_words(pa.array(texts, pa.string()))
        self.items: dict[int, ItemShingles] = {}
        classes: dict[int, WindowIndex] = {}
        for i in range(len(texts)):
            own = words[ends[i]:ends[i + 1]]
            if len(own) >= SHINGLE:
                self.items[i] = ItemShingles(own)
                step = step_for(unchanged_run(len(own)))
                classes.setdefault(step, WindowIndex(step)).add(i, own)
        self.classes = list(classes.values())
        for c in self.classes:
            c.freeze()

    def hits(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Each item that shares a window with a run of words, with the position of that window."""
        for c in self.classes:
            for start in range(0, len(words), SPAN):
                for at, other in c.near(fingerprints(words[start:start + SPAN + 4 * c.step], c.step)):
                    yield from zip(c.items[other].tolist(), (start + at * c.step).tolist())

    def stretches(self, words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Item, text, start and end of the words that any passage around a hit may cover; overlaps are joined."""
        last = None
        for item, place in sorted(set(self.hits(words))):
            text = int(np.searchsorted(ends, place, "right")) - 1
            reach = self.items[item].longest + SHINGLE - 1
            start, end = max(place - reach, int(ends[text])), min(place + reach, int(ends[text + 1]))
            if last and last[:2] == (item, text) and start <= last[3]:
                last = (*last[:3], end)
                continue
            if last:
                yield last
            last = (item, text, start, end)
        if last:
            yield last

    def matches(self, words: np.ndarray, ends: np.ndarray) -> list[dict[int, tuple[float, int, int]]]:
        """For each text, the best passage of every item it holds: similarity, first word, words."""
        found: list[dict[int, tuple[float, int, int]]] = [{} for _ in ends[1:]]
        for item, text, start, end in self.stretches(words, ends):
            similarity, first, length = self.items[item].best_passage(words[start:end])
            if similarity > found[text].get(item, (0.0,))[0]:
                found[text][item] = (similarity, start + first - int(ends[text]), length)
        return found


def normal_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in lower case and without punctuation."""
    return word_hashes(pc.utf8_lower(pc.fill_null(texts, "")), PUNCTUATION)


LEAK = (T.StructType().add("item", T.IntegerType()).add("similarity", T.DoubleType())
        .add("first_word", T.IntegerType()).add("words", T.IntegerType()))


def leak_finder(spark: SparkSession, texts: list[str]) -> Callable:
    """A column function from text to the leaked items among ``texts``."""
    block = spark.sparkContext.broadcast(ItemBlock(texts))

    @F.arrow_udf(T.ArrayType(LEAK))
    def leaks(column: pa.Array) -> pa.Array:
        found = block.value.matches(*normal_words(column))
        kind = pa.list_(pa.struct([("item", pa.int32()), ("similarity", pa.float64()),
                                   ("first_word", pa.int32()), ("words", pa.int32())]))
        return pa.array([[{"item": i, "similarity": s, "first_word": a, "words": n}
                          for i, (s, a, n) in sorted(own.items())] for own in found], kind)

    return leaks


def item_blocks(items: DataFrame) -> Iterator[list]:
    """The items with text, in lists of about ``BLOCK_BYTES``."""
    filled = items.select("item_id", "text").where("text is not null")
    blocks = 1 + (filled.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    for i in range(blocks):
        yield filled.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).collect()


def leaked_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity, first_word, words`` for each item found in a document."""
    spark, parts = docs.sparkSession, []
    for block in item_blocks(items):
        ids = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(block)],
                                    T.StructType().add("item", T.IntegerType()).add(items.schema["item_id"]))
        found = leak_finder(spark, [r.text for r in block])(docs["text"])
        parts.append(docs.select("doc_id", F.explode(found).alias("leak")).select("doc_id", "leak.*")
                     .join(F.broadcast(ids), "item").drop("item"))
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result.select("doc_id", "item_id", "similarity", "first_word", "words")


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their columns unchanged."""
    for block in item_blocks(items):
        docs = docs.where(F.size(leak_finder(docs.sparkSession, [r.text for r in block])("text")) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return leaked_items(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
