"""Word hashes of whole Arrow text columns, computed with numpy in bounded pieces.

A word is a run of bytes that are no separators. Its hash is a polynomial over
its bytes modulo 2**64, passed through a bit mixer, so equal words have equal
hashes in every process and on every machine.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is hashed in pieces of about this many bytes, whatever the length of a text, since hashing a piece
# takes many times its memory.
PIECE = 1 << 17
# Only a word that is longer than a piece gets a larger one; a word beyond this many bytes is cut.
LONGEST = 1 << 20
# Words in a shingle, where texts are compared.
SHINGLE = 5

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SMALL = np.arange(256)


def byte_set(characters: str) -> np.ndarray:
    """A table of 256 booleans that is true at the given ASCII characters."""
    table = np.zeros(256, bool)
    table[list(characters.encode("ascii"))] = True
    return table


WHITESPACE = byte_set(" \t\n\x0b\x0c\r")
# Everything in ASCII but letters and digits.
PUNCTUATION = (_SMALL < 128) & ~byte_set("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers (the finalizer of SplitMix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, length: int) -> np.ndarray:
    steps = np.full(length + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


BYTE_VALUES = mix(_SMALL.astype(np.uint64))


@cache
def power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse for pieces of up to ``length`` bytes, made on first use in each process."""
    return _powers(_BASE, length), _powers(_INVERSE, length)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes behind a text column and its row boundaries; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), bounds


def _piece_end(data: np.ndarray, bounds: np.ndarray, at: int, separators: np.ndarray) -> int:
    """Where the piece from ``at`` ends: between words, unless one word fills the longest piece."""
    for size in (PIECE, LONGEST):
        stop = min(int(bounds[-1]), at + size)
        if stop == bounds[-1]:
            return stop
        gaps = np.flatnonzero(separators[data[at:stop]])
        cut = max(at + int(gaps[-1]) + 1 if gaps.size else at,
                  int(bounds[np.searchsorted(bounds, stop, "right") - 1]))
        if cut > at:
            return cut
    return stop


def word_hashes(column: pa.Array, separators: np.ndarray = WHITESPACE) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of a text column in order, and each row's boundaries among them."""
    data, bounds = text_bytes(column)
    hashes, places = [], []
    at = int(bounds[0])
    while at < bounds[-1]:
        stop = _piece_end(data, bounds, at, separators)
        piece = data[at:stop]
        power, inverse = power_tables(PIECE if len(piece) <= PIECE else LONGEST)
        inside = ~separators[piece]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        rows = bounds[np.searchsorted(bounds, at, "right"):np.searchsorted(bounds, stop)] - at
        first[rows] = inside[rows]
        last[rows - 1] = inside[rows - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[piece] * power[:len(piece)], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * inverse[starts]))
        places.append(starts + at)
        at = stop
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), bounds)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words of one text; shorter texts have one run of all words."""
    if not len(words):
        return words
    count = max(1, len(words) - width + 1)
    total = np.zeros(count, np.uint64)
    for i in range(min(width, len(words))):
        total = mix(total ^ words[i:i + count])
    return total


def weight_units(shingles: np.ndarray) -> np.ndarray:
    """One hash for each unit of weight: the n-th copy of a shingle is an element of its own."""
    ordered = np.sort(shingles)
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    first = np.maximum.accumulate(np.where(new, np.arange(len(ordered)), 0))
    return mix(ordered + (np.arange(len(ordered)) - first).astype(np.uint64) * np.uint64(0xD1342543DE82EF95))


def unit_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two texts, given the units of their shingles."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / max(1, len(a) + len(b) - common)


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two texts, given their word hashes."""
    return unit_similarity(*(weight_units(shingle_hashes(x, SHINGLE)) for x in (a, b)))
