"""Full licence texts, recognised by the cosine of TF-IDF vectors that count repeated words.

The complete texts of common licences are kept in the folder ``license_texts``. Rarity is counted
over these, so words that all licences share weigh little and words that none has weigh most.
Licences that differ from a kept text in a few words only are told apart by the name they give themselves.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from functools import cache
from importlib.resources import files

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql import types as T

# What every licence or notice speaks of.
SUBJECT = "licen[sc]e|copyright|all rights reserved|public domain"
SIMILARITY = 0.5
# Shorter pieces of a page are notices; whole pages are compared at any length.
LONG = 50

WORD = re.compile(r"[^\W_]+")
TAG = re.compile(r"<[^<>]*>")
CODE = re.compile(r"(?i)<(/?)(?:script|style)\b[^<>]*>")
AFFERO = re.compile(r"(?i)GNU Affero General Public License\s+Version 3, 19 November 2007")
COMMONS = re.compile(r"(?i)Creative\s+Commons\s+(Attribution[a-z-]*)\s+4\.0\s+International\s+Public\s+License")
COMMONS_PARTS = {"attribution": "BY", "noncommercial": "NC", "noderivatives": "ND", "sharealike": "SA"}


def words(text: str) -> Counter:
    return Counter(WORD.findall(text.lower()))


@cache
def models() -> tuple[dict[str, float], float, dict[str, dict[str, float]]]:
    """The rarity of each word, that of unknown words, and the unit vector of each kept text."""
    folder = files(__package__) / "license_texts"
    counts = {f.name.removesuffix(".txt"): words(f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt")}
    holders = Counter(word for text in counts.values() for word in text)
    rarity = {word: math.log((len(counts) + 1) / n) for word, n in holders.items()}
    vectors = {}
    for name, text in counts.items():
        length = math.sqrt(sum((n * rarity[word]) ** 2 for word, n in text.items()))
        vectors[name] = {word: n * rarity[word] / length for word, n in text.items()}
    return rarity, math.log(len(counts) + 1), vectors


def own_name(license: str, text: str) -> str:
    """The licence that a text like that of ``license`` says it is."""
    if license == "GPL-3.0" and AFFERO.search(text):
        return "AGPL-3.0"
    if license == "CC-BY-SA-4.0" and (said := COMMONS.search(text)):
        parts = [COMMONS_PARTS[p] for p in said[1].lower().split("-") if p in COMMONS_PARTS]
        return "-".join(["CC", *parts, "4.0"])
    return license


def nearest_license(text: str) -> tuple[float, str]:
    """The cosine and name of the kept licence text that is most like ``text``."""
    rarity, unknown, vectors = models()
    weights = {word: n * rarity.get(word, unknown) for word, n in words(text).items()}
    length = math.sqrt(sum(w * w for w in weights.values()))
    if not length:
        return 0.0, ""
    best, name = max((sum(w * vector.get(word, 0.0) for word, w in weights.items()) / length, name)
                     for name, vector in vectors.items())
    return best, own_name(name, text)


def visible_pieces(page: str) -> list[str]:
    """The texts between the tags of a page, without scripts and styles."""
    parts = CODE.split(page)
    shown = [parts[0], *(text for closing, text in zip(parts[1::2], parts[2::2]) if closing)]
    return [html.unescape(piece) for part in shown for piece in TAG.split(part)]


FOUND = T.StructType([T.StructField("license", T.StringType()), T.StructField("similarity", T.DoubleType())])


@F.arrow_udf(FOUND)
def full_license(pages: pa.Array) -> pa.Array:
    """The licence whose full text a page is or holds; null if there is none."""
    rows = []
    for page, hinted in zip(pages, pc.fill_null(pc.match_substring_regex(pages, f"(?i){SUBJECT}"), False).to_pylist()):
        pieces = visible_pieces(page.as_py()) if hinted else []
        long = (piece for piece in pieces if sum(words(piece).values()) >= LONG)
        similarity, license = max(map(nearest_license, (" ".join(pieces), *long)))
        rows.append({"license": license, "similarity": similarity} if similarity >= SIMILARITY else None)
    return pa.array(rows, pa.struct([("license", pa.string()), ("similarity", pa.float64())]))
