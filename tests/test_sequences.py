"""Common purchase sequences against a search of every household by hand."""

import random
from itertools import product

import numpy as np
import pyarrow as pa

from aislelens.operators import sequences


def follows(days: dict[str, list[int]], sequence: tuple[str, ...], max_gap: int) -> bool:
    reached = set(days.get(sequence[0], []))
    for commodity in sequence[1:]:
        reached = {d for d in days.get(commodity, []) if any(1 <= d - before <= max_gap for before in reached)}
    return bool(reached)


def test_households_are_counted_together_and_match_a_search_of_each(monkeypatch):
    monkeypatch.setattr(sequences, "HOUSEHOLDS", 17)
    draw = random.Random(5)
    # One household with a date far from all others, which must not cost memory.
    households = [{c: sorted(draw.sample(range(-40, 400), draw.randint(1, 9))) for c in "abcd" if draw.random() < 0.8}
                  for _ in range(60)] + [{"a": [3, 2_000_000_000], "b": [33, 2_000_000_030], "c": [64]}]
    rows = pa.array([[{"commodity": c, "days": d} for c, d in h.items()] for h in households],
                    pa.list_(pa.struct([("commodity", pa.string()), ("days", pa.list_(pa.int32()))])))
    for max_gap, steps in product((1, 30, 70), (1, 2, 3)):
        candidates = list(product("abcd", repeat=steps))
        counted = next(sequences._count_followers(candidates, max_gap)(iter([pa.record_batch([rows], ["bought"])])))
        expected = {s: sum(follows(h, s, max_gap) for h in households) for s in candidates}
        assert dict(zip(map(tuple, counted["sequence"].to_pylist()), counted["households"].to_pylist())) == {
            s: n for s, n in expected.items() if n}


def test_days_move_across_words():
    first = np.array([[1 << 63], [0], [0]], np.uint64)
    assert sequences.following_days(first, 65).ravel().tolist() == [0, 2 ** 64 - 1, 1]
