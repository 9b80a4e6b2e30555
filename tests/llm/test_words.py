"""Word hashes of long texts. All texts are made up for the tests."""

import tracemalloc

import pyarrow as pa

from aislelens.llm.words import LONGEST, PIECE, power_tables, word_hashes


def test_long_texts_are_hashed_in_little_memory():
    text = pa.array([("x" * 99 + " ") * 40_000])
    power_tables.cache_clear()
    tracemalloc.start()
    words, ends = word_hashes(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(words) == 40_000 and len(set(words)) == 1 and list(ends) == [0, 40_000]
    assert peak < 24_000_000


def test_a_word_longer_than_a_piece_stays_whole():
    for length in (PIECE - 1, PIECE, PIECE + 1, LONGEST - 1):
        alone, _ = word_hashes(pa.array(["x" * length]))
        among, ends = word_hashes(pa.array(["a b", f"a {'x' * length} b", None, "b"]))
        assert len(alone) == 1 and among[3] == alone[0]
        assert list(ends) == [0, 2, 5, 5, 6] and among[4] == among[1] == among[5]
