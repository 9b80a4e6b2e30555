"""Quality rules whose cutoffs are certified on labelled documents.

Each rule measures one share of a text (symbols, repeated lines, repeated words, capitals,
exclamation marks, bad terms) and rejects texts above a cutoff. Labelled documents are split in two parts.

The first part, two thirds, teaches what bad texts look like. Bad terms are words found mostly in bad texts, in
whatever language. For each language and rule, a cutoff is as sharp as the share of bad texts above it
is larger than that of good ones. Asking for less and less sharpness (``SHARPNESS``) gives steps from a
lenient set of cutoffs to a strict one.

The second part certifies the steps, each as the joint verdict of all rules. Going from lenient to
strict, a step is certified while an exact binomial test shows that it rejects at most
``max_false_rejection`` of all good texts of the language. The tests of a language stop at the first
failure, and their level is divided by the number of languages, so with probability ``1 - error`` every
certified step keeps its promise. The certified step that best separates good from bad is used.
Languages with few labels are judged together; where nothing can be certified, only the base rule
rejects.

Null and empty texts have no words and fail the fixed base rule (at least 50 words, at most half of
them inside repeated three-word runs). A null language is a language of its own. Repeated rows are
judged alike. Without labels only the base rule rejects.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislelens.llm.corpus import read_table, settle
from aislelens.llm.words import PUNCTUATION, WHITESPACE, byte_set, shingle_hashes, text_bytes, word_hashes

SYMBOLS = byte_set("#*$%&|<>")
CAPITALS = byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
EXCLAMATIONS = byte_set("!")
BLANKS = " \t\n\x0b\x0c\r"

# Words are counted by hash, so that the table of bad terms has a fixed size.
TERMS = 1 << 20
# Texts that are read at once.
TEXTS = 1000
SEPARATORS = WHITESPACE | PUNCTUATION
# A bad term is in a share of bad texts so many times that of good ones.
TERM_SHARPNESS = 10
# Terms in fewer texts are not tested. Of the terms found, at most this share is expected to be there by chance.
MIN_TEXTS = 5
CHANCE_TERMS = 0.1

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_capitals", "n_exclamations", "n_bad_terms")

# Rule name: counted things, and what they are a share of.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "exclamations": ("n_exclamations", "n_words"),
    "bad_terms": ("n_bad_terms", "n_words"),
}
# From lenient to strict.
CUTOFFS = (0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02, 0.01, 0.005, 0.002, 0.0)
# How many times larger the rejected share of bad texts has to be than that of good ones.
SHARPNESS = (100, 50, 30, 20, 15, 10, 7, 5, 3, 2)
NEARLY = 0.99
REST = "(all other languages)"
# No share reaches this cutoff.
NEVER = 1e18


def repeated_words(words: np.ndarray) -> int:
    """Words that lie in a three-word run found twice or more in the text."""
    if len(words) < 4:
        return 0
    runs = shingle_hashes(words, 3)
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    again = times[which] > 1
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i:i + len(runs)] |= again
    return int(covered.sum())


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The places of all words of a text column in the table of terms, and each row's boundaries among them."""
    words, ends = word_hashes(pc.utf8_lower(texts), SEPARATORS)
    return (words % np.uint64(TERMS)).astype(np.int32), ends


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def distinct_terms(texts: pa.Array) -> pa.Array:
    """The different terms of each text."""
    rows = []
    for first in range(0, len(texts), TEXTS):
        found, ends = terms(pc.fill_null(texts.slice(first, TEXTS), ""))
        rows += [np.unique(found[a:b]) for a, b in zip(ends[:-1], ends[1:])]
    return pa.array(rows, pa.list_(pa.int32()))


def count_text(text: Column, bad_terms: list[int]) -> Column:
    """Count words, symbols, lines, repetitions and bad terms of whole texts."""
    places = np.array(sorted(bad_terms), np.int32)

    def counts_of(texts: pa.Array) -> list[tuple[int, ...]]:
        texts = pc.fill_null(texts, "")
        data, bounds = text_bytes(texts)
        words, ends = word_hashes(texts)
        found_terms, term_ends = terms(texts)
        is_bad = np.zeros(TERMS, bool)
        is_bad[places] = True
        lengths = pc.utf8_length(texts).to_pylist()
        rows = []
        for i, text in enumerate(texts):
            own = data[bounds[i]:bounds[i + 1]]
            lines = [x for x in text.as_py().split("\n") if x.strip(BLANKS)]
            found = words[ends[i]:ends[i + 1]]
            blanks = sum(int(np.count_nonzero(own == ord(b))) for b in BLANKS)
            rows.append((len(found), lengths[i] - blanks, int(SYMBOLS[own].sum()), len(lines) - len(set(lines)),
                         repeated_words(found), len(lines), int(CAPITALS[own].sum()), int(EXCLAMATIONS[own].sum()),
                         int(is_bad[found_terms[term_ends[i]:term_ends[i + 1]]].sum())))
        return rows

    @F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
    def count(texts: pa.Array) -> pa.Array:
        rows = [row for first in range(0, len(texts), TEXTS) for row in counts_of(texts.slice(first, TEXTS))]
        columns = zip(*rows) if rows else [()] * len(COUNTS)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(COUNTS))

    return count(text)


def base_failed(counts: Column) -> Column:
    """Under 50 words, or more than half of the words in repeated runs."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def shares(counts: Column) -> Column:
    """What each rule measures, in the order of ``RULES``."""
    return F.array(*(F.coalesce(F.try_divide(counts[part], counts[whole]), F.lit(0.0)) for part, whole in RULES.values()))


def exceeds(measured: Column, cutoffs: Column) -> Column:
    """Whether any rule measures more than its cutoff."""
    return F.exists(F.zip_with(measured, cutoffs, lambda x, c: x > c), lambda above: above)


def by_language(values: dict[str, list], kind: str) -> Column:
    """The value of a row's language, or of ``REST``."""
    found = F.create_map(*(F.lit(x).cast(t) if t == "string" else F.from_json(F.lit(json.dumps(x)), t)
                           for pair in values.items() for x, t in zip(pair, ("string", kind))))
    return F.coalesce(F.try_element_at(found, language(F.col("lang"))), F.try_element_at(found, F.lit(REST)))


def language(lang: Column) -> Column:
    return F.coalesce(lang, F.lit("(none)"))


def false_rejection_excluded(rejected: int, total: int, rate: float, level: float) -> bool:
    """Whether so few rejections among ``total`` good texts rule out a true rate above ``rate``.

    True if a binomial count with that rate is at most ``rejected`` with probability ``level`` or less.
    """
    if total == 0:
        return False
    logs = [math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1)
            + k * math.log(rate) + (total - k) * math.log1p(-rate) for k in range(min(rejected, total) + 1)]
    top = max(logs)
    return top + math.log(sum(math.exp(x - top) for x in logs)) <= math.log(level)


def choose_step(good: list[int], bad: list[int], rate: float, level: float, good_weight: float = 10.0) -> int | None:
    """The best certified step; null if none is certified or helps.

    ``good`` and ``bad`` count labelled texts by how many of the steps reject them.
    """
    scores = []
    for i in range(len(good) - 1):
        rejecting = len(good) - 1 - i
        rejected = sum(good[rejecting:])
        if not false_rejection_excluded(rejected, sum(good), rate, level):
            break
        scores.append(sum(bad[rejecting:]) / max(1, sum(bad)) - good_weight * rejected / sum(good))
    if not scores or max(scores) <= 0:
        return None
    best = [i for i, x in enumerate(scores) if x == max(scores)]
    return best[len(best) // 2]


def sharp_cutoffs(good: dict[str, list[int]], bad: dict[str, list[int]]) -> list[list[float]]:
    """For each step, the cutoff of every rule that catches most bad texts and is sharp enough.

    Of cutoffs that catch nearly as many, the most lenient is taken, to leave room to good texts. ``good`` and ``bad``
    count the texts of each rule by how many of ``CUTOFFS`` they exceed.
    """
    def cutoff(rule: str, least: float) -> float:
        caught, rejected = ([sum(x[rule][len(CUTOFFS) - i:]) for i in range(len(CUTOFFS))] for x in (bad, good))
        sharp = [i for i, (b, g) in enumerate(zip(caught, rejected)) if (b + 0.5) * (sum(good[rule]) + 1)
                 >= least * (g + 0.5) * (sum(bad[rule]) + 1)]
        return next(c for c, b in zip(CUTOFFS, caught) if b >= NEARLY * caught[sharp[-1]]) if sharp else NEVER

    return [[cutoff(rule, least) for rule in RULES] for least in SHARPNESS]


def is_learning() -> Column:
    """Whether a labelled document belongs to the part that teaches."""
    return F.xxhash64("doc_id") % 3 != 0


def with_labels(found: DataFrame, labels: DataFrame) -> DataFrame:
    """``found`` for every labelled document, with ``good``.

    ``found`` holds what was found in the texts, not the texts, so that these never move. Labels grow with the
    documents and are not broadcast.
    """
    good = (F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0)
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min(good).alias("good"))
    return found.hint("merge").join(known, "doc_id")


def learn_bad_terms(docs: DataFrame, labels: DataFrame) -> list[int]:
    """Terms found mostly in bad texts; the driver receives at most ``TERMS`` numbers."""
    texts = with_labels(docs.where(is_learning()).select("doc_id", distinct_terms("text").alias("terms")), labels)
    sizes = texts.agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).first()
    found = settle(texts.select("good", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).where(F.col("good") + F.col("bad") >= MIN_TEXTS))
    sharp = (F.col("bad") + 0.5) * (sizes.good + 1) >= TERM_SHARPNESS * (F.col("good") + 0.5) * (sizes.bad + 1)
    # Against a spread over good and bad texts by their numbers; the logarithm of zero is null.
    evidence = sum(F.coalesce(2 * F.col(c) * F.log(F.col(c) * (sizes.good + sizes.bad) / ((F.col("good") + F.col("bad"))
                                                                                         * max(1, sizes[c]))), F.lit(0.0))
                   for c in ("good", "bad"))
    ranked = sorted(found.where(sharp).select("term", evidence.alias("evidence")).collect(), key=lambda r: -r.evidence)
    tested = found.count()
    # The procedure of Benjamini and Hochberg, with the likelihood ratio's bound on the probability.
    last = max((k for k, r in enumerate(ranked, 1) if tested * math.exp(-r.evidence / 2) <= CHANCE_TERMS * k), default=0)
    return [r.term for r in ranked[:last]]


def tallies(rows: DataFrame, size: int) -> dict[tuple, list[int]]:
    """Counts of ``level`` as a list of ``size`` numbers, for each value of the other columns."""
    found: dict[tuple, list[int]] = {}
    for *key, level, n in rows.groupBy(*rows.columns).count().collect():
        found.setdefault(tuple(key), [0] * size)[level] = n
    return found


def learn_rules(docs: DataFrame, labels: DataFrame, max_false_rejection: float = 0.05, error: float = 0.1,
                min_good: int = 240) -> tuple[list[int], dict[str, list[float]]]:
    """The bad terms, and the certified cutoffs of each language in the order of ``RULES``.

    The driver receives some hundred counts for each language that has ``min_good`` good labelled texts.
    """
    bad_terms = learn_bad_terms(docs, labels)
    counts = F.col("counts")
    measured = (docs.select("doc_id", "lang", count_text(F.col("text"), bad_terms).alias("counts"))
                .select("doc_id", language(F.col("lang")).alias("lang"), is_learning().alias("learning"),
                        base_failed(counts).alias("failed"), shares(counts).alias("measured")))
    # Asked before the join, whether a text failed would be found by counting it twice.
    counted = settle(with_labels(measured, labels).drop("doc_id")).where("not failed").drop("failed")
    own = [r.lang for r in counted.where("good").groupBy("lang").count().where(F.col("count") >= min_good).collect()]
    groups = counted.withColumn("lang", F.when(F.col("lang").isin(own), F.col("lang")).otherwise(REST))

    level = F.aggregate(F.array(*map(F.lit, CUTOFFS)), F.lit(0), lambda n, c: n + (F.col("x") > c).cast("int"))
    learned = tallies(groups.where("learning").select("lang", "good", F.posexplode("measured").alias("rule", "x"))
                      .select("lang", "good", "rule", level.alias("level")), len(CUTOFFS) + 1)
    none = [0] * (len(CUTOFFS) + 1)
    steps = {lang: sharp_cutoffs(*({rule: learned.get((lang, good, i), none) for i, rule in enumerate(RULES)}
                                   for good in (True, False))) for lang in [*own, REST]}

    rejecting = F.size(F.filter(by_language(steps, "array<array<double>>"), lambda cutoffs: exceeds(F.col("measured"), cutoffs)))
    judged = tallies(groups.where("not learning").select("lang", "good", rejecting.alias("level")), len(SHARPNESS) + 1)
    none = [0] * (len(SHARPNESS) + 1)
    chosen = {lang: choose_step(judged.get((lang, True), none), judged.get((lang, False), none), max_false_rejection,
                                error / len(steps)) for lang in steps}
    return bad_terms, {lang: [NEVER] * len(RULES) if i is None else steps[lang][i] for lang, i in chosen.items()}


def passes(counts: Column, cutoffs: dict[str, list[float]]) -> Column:
    """Whether a text passes the base rule and every certified cutoff of its language."""
    return ~base_failed(counts) & ~exceeds(shares(counts), by_language(cutoffs, "array<double>"))


def keep_good_text(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the rules, with their columns unchanged."""
    bad_terms, cutoffs = learn_rules(docs, labels)
    return docs.where(passes(count_text(F.col("text"), bad_terms), cutoffs))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, base, "documents")
    bad_terms, cutoffs = learn_rules(docs, read_table(spark, base, "labels"))
    counts = F.col("counts")
    counted = docs.select("doc_id", "lang", count_text(F.col("text"), bad_terms).alias("counts"))
    return counted.select("doc_id", "counts.*", base_failed(counts).alias("base_failed"), passes(counts, cutoffs).alias("kept"))
