"""Mixing sources to target weights by iterative proportional fitting.

Tokens are summed by (source, language, topic). The sums are raked: scaled to
the target of every source, then of every language, then of every topic, again
and again until all three sets of targets hold. The raked tokens of a cell over
its tokens are the probability with which each of its documents is drawn. Draws
depend on the doc_id and the seed alone, so a rerun draws the same documents.

The targets divide a budget of tokens, ``BUDGET`` of all tokens if none is given.
No document is drawn twice: a value or cell too small for its part is drawn whole,
and what it lacks is divided among the others. So a rare value never
lowers the number of documents drawn from the large ones.

Without explicit targets, shares are flattened: the natural share of each value
to the power ``flatten``, so large sources shrink and rare languages grow. Explicit
targets are kept exactly: unless a budget is given with them, it is lowered to
what their scarcest value can supply.

Tokens are estimated at four bytes each, one at least, so null and empty texts
count as one token. A null source, language or topic is a value of its own. Rows
with equal doc_id are drawn together. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislelens.llm.corpus import read_table, settle

MARGINS = ("source", "lang", "topic")
TOPICS = 8
# The part of all tokens that is drawn.
BUDGET = 0.75


def estimated_tokens() -> Column:
    return F.greatest(F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4), F.lit(1)).cast("bigint")


def leading_term_topic(text: Column) -> Column:
    """A stand-in for a topic label: one of eight groups of texts that open with the same long word."""
    return F.pmod(F.xxhash64(F.lower(F.regexp_extract(text, r"\p{L}{8,}", 0))), F.lit(TOPICS)).cast("int")


def flattened_targets(cells: DataFrame, margin: str, flatten: float) -> DataFrame:
    """The target share of each value of one margin."""
    sums = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(flatten)).alias("weight"))
    total = sums.agg(F.sum("weight")).first()[0]
    return sums.select(margin, (F.col("weight") / F.lit(total)).alias(f"{margin}_target"))


def token_targets(cells: DataFrame, margin: str, shares: DataFrame, budget: float) -> DataFrame:
    """The tokens to draw of each value of one margin: its share of ``budget``, but no more than it has.

    What scarce values lack is divided among the others by their shares.
    """
    supply = cells.groupBy(margin).agg(F.sum("tokens").alias("supply"))
    shares = shares.select(F.col(margin).alias("_value"), F.col(f"{margin}_target").alias("share"))
    values = settle(supply.join(shares, supply[margin].eqNullSafe(shares["_value"])).drop("_value"))
    level = 0.0
    while True:
        whole = F.col("supply") <= F.col("share") * F.lit(level)
        taken, share = values.agg(F.sum(F.when(whole, F.col("supply"))), F.sum(F.when(~whole, F.col("share")))).first()
        higher = (budget - (taken or 0)) / share if share else level
        if higher <= level * (1 + 1e-9):
            break
        level = higher
    return values.select(margin, F.least(F.col("supply").cast("double"), F.col("share") * F.lit(level)).alias(f"{margin}_target"))


def exact_budget(cells: DataFrame, margin: str, shares: DataFrame) -> float | None:
    """The most tokens that can be drawn with exactly these shares; null if no value has a share."""
    supply = cells.groupBy(margin).agg(F.sum("tokens").alias("supply"))
    shares = shares.where(F.col(f"{margin}_target") > 0).withColumnRenamed(margin, "_value")
    found = supply.join(shares, supply[margin].eqNullSafe(shares["_value"]))
    least, total = found.agg(F.min(F.col("supply") / F.col(f"{margin}_target")), F.sum(f"{margin}_target")).first()
    return None if least is None else least * total


def rake(cells: DataFrame, tolerance: float = 1e-3, max_rounds: int = 50) -> DataFrame:
    """Scale ``weight``, up to ``tokens``, until its sums by each margin match the margin's target column.

    Stops when every sum is within ``tolerance`` of its target, relatively, or after ``max_rounds``
    where targets contradict each other.
    """
    weight, target, total, whole = (F.col(c) for c in ("weight", "_target", "_total", "_whole"))
    for _ in range(max_rounds):
        error = F.lit(0.0)
        for margin in MARGINS:
            same = Window.partitionBy(margin)
            cells = cells.withColumns({
                "_target": F.col(f"{margin}_target"), "_total": F.sum("weight").over(same),
                "_whole": F.sum(F.when(weight >= F.col("tokens"), weight).otherwise(0.0)).over(same)})
            # Cells drawn whole cannot grow, so the others make up for them.
            scale = (F.when(total <= 0, 1.0).when(target <= total, target / total)
                     .when(total > whole, (target - whole) / (total - whole)).otherwise(1.0))
            cells = cells.withColumns({
                "weight": F.least(weight * scale, F.col("tokens").cast("double")),
                f"_{margin}_off": F.when(total > 0, F.abs(target / total - 1)).otherwise(0.0)}).drop("_target", "_total", "_whole")
            error = F.greatest(error, F.col(f"_{margin}_off"))
        cells = settle(cells.withColumn("_off", error).drop(*(f"_{m}_off" for m in MARGINS)))
        worst = cells.agg(F.max("_off")).first()[0]
        cells = cells.drop("_off")
        if worst is None or worst <= tolerance:
            break
    return cells


def raked_probabilities(labelled: DataFrame, flatten: float = 0.8, targets: dict[str, DataFrame] | None = None,
                        budget: int | None = None) -> DataFrame:
    """``source, lang, topic, probability`` from documents with those labels and ``tokens``.

    ``targets`` may give, by margin, a table of each value and its share (``{margin}_target``);
    ``budget`` is the number of tokens to draw.
    """
    cells = settle(labelled.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")))
    everything = cells.agg(F.sum("tokens")).first()[0] or 0
    if budget is None:
        exact = [exact_budget(cells, margin, target) for margin, target in (targets or {}).items()]
        budget = min([BUDGET * everything, *(most for most in exact if most is not None)])
    start = cells
    for margin in MARGINS:
        shares = (targets or {}).get(margin)
        shares = flattened_targets(cells, margin, flatten) if shares is None else shares
        renamed = token_targets(cells, margin, shares, budget).withColumnRenamed(margin, "_value")
        start = start.join(renamed, start[margin].eqNullSafe(renamed["_value"])).drop("_value")
    raked = rake(start.withColumn("weight", F.col("tokens") * F.lit(min(1.0, budget / max(1, everything)))))
    return raked.select(*MARGINS, (F.col("weight") / F.col("tokens")).alias("probability"))


def mixed_documents(docs: DataFrame, seed: int = 1, **options) -> DataFrame:
    """All documents with ``topic``, ``tokens``, ``probability`` and whether each is ``selected``."""
    taken = ("topic", "tokens", "probability", "selected")
    topic = F.col("topic") if "topic" in docs.columns else leading_term_topic(F.col("text"))
    labelled = docs.select(*(c for c in docs.columns if c not in taken), topic.alias("topic"), estimated_tokens().alias("tokens"))
    rates = raked_probabilities(labelled, **options).select(*(F.col(m).alias(f"_{m}") for m in MARGINS), "probability")
    matches = [labelled[m].eqNullSafe(rates[f"_{m}"]) for m in MARGINS]
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    return (labelled.join(rates, matches[0] & matches[1] & matches[2]).drop(*(f"_{m}" for m in MARGINS))
            .withColumn("selected", draw < F.col("probability")))


def draw_mixture(docs: DataFrame) -> DataFrame:
    """The documents drawn for the mixture, with their columns unchanged."""
    return mixed_documents(docs).where("selected").select(*docs.columns)


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Probability and draw of every document."""
    return mixed_documents(read_table(spark, base, "documents")).select(
        "doc_id", "source", "lang", "topic", "tokens", "probability", "selected")
