"""Personal data in texts: fixed formats, and identifiers found by the words before them.

Emails, IP addresses, card numbers and phone numbers are found by format. They seed a search for
identifiers of other formats. The last one, two and three words before a number are its lexical
patterns (``mobile``, ``my mobile``, ``call my mobile``); the number is an instance of each. Patterns
and instances form a graph that is scored in rounds. A pattern is believed when at least ``MIN_SEEDS``
different instances of it, and a share of ``CONFIDENCE`` of all, are believed to be of one kind; its
other instances are then believed too, and may carry further patterns in the next round. Instances
with at least six digits are reported with the kind of their pattern.

Everything is a DataFrame operation, and one scan of the texts serves all formats. Matches are
positioned by adding up the lengths of the gaps and matches before them. Spans are computed once for
each text, so repeated texts share them. Null counts as empty text and has no spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislelens.llm.corpus import read_table, settle

# A word with a digit or @, and the groups of digits after it.
INSTANCE = (r"[+(]{0,2}+(?=[^\s0-9@]*+[0-9@])[\p{L}\p{N}]++(?:[@._%+/-]++[\p{L}\p{N}]++)*+"
            r"(?:\)?+[\x20./-]?+\(?+[0-9]++)*+")
# A match starts where its first run of characters starts, or right after the match before; so long runs are read once.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "context": r"(?<![\p{L}\p{N}])(?:\p{L}++[^\p{L}\p{N}+(]{1,4}+){1,3}+" + INSTANCE,
}
KINDS = ("email", "ip", "card", "phone")
# Texts without these hold no match of the kind.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){13}", "phone": r"\+[0-9]",
         "context": "[0-9@]"}

ROUNDS = 3
MIN_DIGITS = 6
MIN_SEEDS = 5
CONFIDENCE = 0.8


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a number is right."""
    def doubled(x: Column, i: Column) -> Column:
        value = F.coalesce(x.try_cast("int"), F.lit(0)) * F.when(i % 2 == 1, 2).otherwise(1)
        return F.when(value > 9, value - 9).otherwise(value)

    places = F.transform(F.split(F.reverse(digits), ""), doubled)
    return F.aggregate(places, F.lit(0), lambda a, b: a + b) % 10 == 0


def valid(kind: Column, match: Column) -> Column:
    """The rules that a match has to meet beyond its pattern."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    count = F.length(digits)
    return (F.when(kind == "ip", match.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
                                             r"(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"))
            .when(kind == "card", F.when(count.between(14, 19), passes_luhn(digits)).otherwise(False))
            .when(kind == "phone", count.between(10, 15))
            .otherwise(True))


def text_key(text: Column) -> Column:
    return F.unhex(F.md5(text))


def all_matches(docs: DataFrame) -> DataFrame:
    """``node, kind, start, end, match`` for every match of the patterns, once for each distinct text."""
    found = F.array(*(F.when(F.col("text").rlike(HINTS[kind]), F.struct(
        F.lit(kind).alias("kind"),
        F.transform(F.split("text", pattern, -1), F.length).alias("gap"),
        F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match"))) for kind, pattern in PATTERNS.items()))
    pieces = (docs.select(text_key(F.col("text")).alias("node"), F.explode(found).alias("x")).where("x is not null")
              .select("node", "x.kind", F.posexplode(F.arrays_zip("x.gap", "x.match")).alias("i", "y"))
              .where("y.match is not null").select("node", "kind", "i", "y.*").dropDuplicates(["node", "kind", "i"]))
    so_far = Window.partitionBy("node", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.length("match")).over(so_far)
    return pieces.select("node", "kind", (end - F.length("match")).alias("start"), end.alias("end"), "match")


def known_kind(value: Column) -> Column:
    """The first kind whose format a value holds, or null."""
    matches = ((kind, F.regexp_extract(value, PATTERNS[kind], 0)) for kind in KINDS)
    return F.coalesce(*(F.when((match != "") & valid(F.lit(kind), match), kind) for kind, match in matches))


def believed_patterns(contexts: DataFrame) -> DataFrame:
    """``pattern, kind`` for the words that announce personal data, from ``pattern, value, seed``.

    ``seed`` is the kind of a value that is known to be personal data, or null.
    """
    edges = contexts.groupBy("pattern", "value").agg(F.min("seed").alias("kind"))
    common = edges.groupBy("pattern").count().where(F.col("count") >= MIN_SEEDS).select("pattern")
    edges = settle(edges.join(common, "pattern"))
    for i in range(ROUNDS):
        scores = (edges.groupBy("pattern", "kind").agg(F.count(F.lit(1)).alias("n")).groupBy("pattern")
                  .agg(F.sum("n").alias("all"), F.max(F.when(F.col("kind").isNotNull(), F.struct("n", "kind"))).alias("best")))
        patterns = settle(scores.where((F.col("best.n") >= MIN_SEEDS) & (F.col("best.n") >= CONFIDENCE * F.col("all")))
                          .select("pattern", F.col("best.kind").alias("found")))
        if i < ROUNDS - 1:
            found = edges.where("kind is null").join(patterns, "pattern").groupBy("value").agg(F.min("found").alias("found"))
            edges = settle(edges.join(found, "value", "left").select("pattern", "value", F.coalesce("kind", "found")
                                                                     .alias("kind")))
    return patterns.withColumnRenamed("found", "kind")


def personal_spans(docs: DataFrame) -> DataFrame:
    """``node, kind, start, end, by_format`` for the personal data of each distinct text."""
    value = F.regexp_extract("match", r"^(?:\p{L}++[^\p{L}\p{N}+(]{1,4}+){1,3}+(.*)$", 1)
    value = F.when(F.col("kind") == "context", value)
    matches = settle(all_matches(docs.select("text")).withColumn("value", value).where(
        F.col("value").isNull() | F.col("value").contains("@")
        | (F.length(F.regexp_replace("value", "[^0-9]", "")) >= MIN_DIGITS)))
    known = matches.where("value is null").where(valid(F.col("kind"), F.col("match")))
    words = F.regexp_extract_all(F.lower(F.expr("left(match, length(match) - length(value))")), F.lit(r"\p{L}+"), F.lit(0))
    patterns = F.transform(F.sequence(F.lit(1), F.size("words")), lambda n: F.concat_ws(" ", F.slice("words", -n, n)))
    contexts = (matches.where("value is not null").withColumn("words", words)
                .select("node", (F.col("end") - F.length("value")).alias("start"), "end", "value",
                        known_kind(F.col("value")).alias("seed"), F.explode(patterns).alias("pattern")))
    new = (contexts.where("seed is null").join(believed_patterns(contexts), "pattern")
           .groupBy("node", "start", "end").agg(F.min("kind").alias("kind")))
    return (known.select("node", "kind", "start", "end", F.lit(True).alias("by_format"))
            .union(new.select("node", "kind", "start", "end", F.lit(False))))


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of sorted ``(start, order, end)``, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.concat_ws(",", F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["order"]), s["start"], s["end"])))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    order = F.array_position(F.array(*(F.lit(k) for k in KINDS)), F.col("kind")).cast("int") - 1
    span = F.struct("start", order.alias("order"), "end")
    spans = personal_spans(docs).groupBy("node").agg(
        *(F.count_if((F.col("kind") == k) & F.col("by_format")).alias(f"n_{k}") for k in KINDS),
        joined_spans(F.collect_list(F.when(F.col("by_format"), span))).alias("base"),
        joined_spans(F.collect_set(span)).alias("spans"))
    keyed = docs.select("doc_id", text_key(F.col("text")).alias("node"))
    return keyed.join(spans, "node", "left").select(
        "doc_id", *(F.coalesce(f"n_{k}", F.lit(0)).cast("bigint").alias(f"n_{k}") for k in KINDS),
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))
