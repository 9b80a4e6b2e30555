"""What households buy next: commodities that many of them buy one after another.

Sequences grow by one commodity per pass. A sequence can only be common if it is so
without its first and without its last commodity, so each pass looks for the few
candidates that are left. They form a prefix tree, and thousands of households walk it
together with the days on which they had completed each prefix: one bit per day,
shifted by up to ``max_gap`` days to find where the next commodity fits. Tasks send
one count per candidate, and no household's sequences are ever written out.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislelens.functions.ranking import stable_input
from aislelens.operators.baskets import UNKNOWN

Sequence = tuple[str, ...]
# Households that walk the tree of candidates together.
HOUSEHOLDS = 4000


def purchase_days(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per household: each commodity it bought, with the days on which it did."""
    catalogue = products.select("product_id", "commodity_desc").where("product_id is not null")
    bought = lines.select("household_key", "product_id", "day").distinct().join(catalogue, "product_id", "left")
    days = (bought.groupBy("household_key", F.coalesce("commodity_desc", F.lit(UNKNOWN)).alias("commodity"))
            .agg(F.collect_set("day").alias("days")))
    return days.groupBy("household_key").agg(F.collect_list(F.struct("commodity", "days")).alias("bought"))


def _later(days: np.ndarray, by: int) -> np.ndarray:
    """Move the days of every household ``by`` days on; ``days`` has one row per word of 64 days."""
    words, bits = divmod(by, 64)
    moved, kept = np.zeros_like(days), max(len(days) - words, 0)
    moved[words:] = days[:kept] << np.uint64(bits)
    if bits and kept > 1:
        moved[words + 1:] |= days[:kept - 1] >> np.uint64(64 - bits)
    return moved


def following_days(days: np.ndarray, max_gap: int) -> np.ndarray:
    """The days that lie 1 to ``max_gap`` days after one of ``days``."""
    reached, width = days, 1
    while width < max_gap:
        step = min(width, max_gap - width)
        reached = reached | _later(reached, step)
        width += step
    return _later(reached, 1)


def _day_bits(bought: pa.Array, commodities: pa.Array, max_gap: int) -> np.ndarray:
    """One bit per day on which a household bought a commodity, as words of 64 days: commodity, word, household.

    Days are numbered anew for each household. Pauses of more than ``max_gap`` days, which no sequence
    can bridge, all count ``max_gap + 1`` days, so that the words needed depend on purchases, not on dates.
    """
    entries = pc.list_flatten(bought)
    days = pc.struct_field(entries, "days")
    entry = pc.list_parent_indices(days).to_numpy()
    which = pc.fill_null(pc.index_in(pc.struct_field(entries, "commodity"), value_set=commodities), -1).to_numpy()[entry]
    household = pc.list_parent_indices(bought).to_numpy()[entry]
    day = pc.list_flatten(days).to_numpy().astype(np.int64)
    wanted = which >= 0
    which, household, day = which[wanted], household[wanted], day[wanted]
    if not len(day):
        return np.zeros((len(commodities), 1, len(bought)), np.uint64)
    dates, date = np.unique((household.astype(np.int64) << 33) + (day - day.min()), return_inverse=True)
    first = np.diff(dates >> 33, prepend=-1) != 0
    number = np.cumsum(np.where(first, 0, np.minimum(np.diff(dates, prepend=0), max_gap + 1)))
    number = (number - number[first][np.cumsum(first) - 1])[date]
    bits = np.zeros((len(commodities), int(number.max()) // 64 + 1, len(bought)), np.uint64)
    np.bitwise_or.at(bits, (which, number // 64, household), np.uint64(1) << (number % 64).astype(np.uint64))
    return bits


def _count_followers(candidates: list[Sequence], max_gap: int):
    """How many households of a task follow each candidate; all candidates have the same length."""
    commodities = sorted({commodity for sequence in candidates for commodity in sequence})
    place = {commodity: i for i, commodity in enumerate(commodities)}
    tree: dict = {}
    for sequence in candidates:
        node = tree
        for commodity in sequence:
            node = node.setdefault(place[commodity], {})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        followers: Counter[tuple[int, ...]] = Counter()

        def walk(node: dict, bits: np.ndarray, households: np.ndarray, allowed: np.ndarray, prefix: tuple[int, ...]) -> None:
            for commodity, longer in node.items():
                done = np.take(bits[commodity], households, axis=1) & allowed
                follow = np.bitwise_or.reduce(done, axis=0) != 0
                if not follow.any():
                    continue
                if not longer:
                    followers[*prefix, commodity] += int(np.count_nonzero(follow))
                else:
                    walk(longer, bits, households[follow], following_days(done[:, follow], max_gap), (*prefix, commodity))

        for batch in batches:
            for start in range(0, len(batch), HOUSEHOLDS):
                bits = _day_bits(batch["bought"].slice(start, HOUSEHOLDS), pa.array(commodities, pa.string()), max_gap)
                everyone = np.arange(bits.shape[2])
                walk(tree, bits, everyone, np.full(bits.shape[1:], ~np.uint64(0)), ())
        yield pa.RecordBatch.from_arrays([pa.array([[commodities[i] for i in s] for s in followers], pa.list_(pa.string())),
                                          pa.array(followers.values(), pa.int64())], ["sequence", "households"])

    return run


def purchase_sequences(bought: DataFrame, max_steps: int = 4, max_gap: int = 30, min_share: float = 0.1) -> DataFrame:
    """Sequences of two to ``max_steps`` commodities that at least ``min_share`` of all households follow.

    ``bought`` is that of ``purchase_days``. ``follow_rate`` is the share of those households that
    went on to the last commodity after following the rest. The common sequences pass through the
    driver; their number depends on the variety of commodities, not on the number of households.
    """
    bought = stable_input(bought)
    # Rounded first, so that a tenth of 70 households is 7 and not a little more.
    spark, least = bought.sparkSession, math.ceil(round(bought.count() * min_share, 6))

    def common(candidates: list[Sequence]) -> dict[Sequence, int]:
        counts = bought.mapInArrow(_count_followers(candidates, max_gap), "sequence array<string>, households bigint")
        total = counts.groupBy("sequence").agg(F.sum("households").alias("households"))
        return {tuple(r.sequence): r.households for r in total.where(F.col("households") >= least).collect()}

    known = common([(r.commodity,) for r in bought.select(F.explode("bought.commodity").alias("commodity")).distinct().collect()])
    last, found = known, []
    for _ in range(max_steps - 1):
        endings: dict[Sequence, list[str]] = {}
        for sequence in last:
            endings.setdefault(sequence[:-1], []).append(sequence[-1])
        last = common([(*s, end) for s in last for end in endings.get(s[1:], [])]) if last else {}
        found += [(list(s), len(s), n, n / known[s[:-1]]) for s, n in last.items()]
        known |= last
    return spark.createDataFrame(found, "sequence array<string>, steps int, households bigint, follow_rate double")
