"""A quality classifier trained by co-training.

Two classifiers look at different sides of a document: one at the words and signs of its text, one at
its metadata (source, language, length, layout). Both start from the same labelled documents. In
each round both score a pool of unlabelled documents, and each hands its most confident verdicts to
the other as additional labels. At the end a held-out part of the labels calibrates the two scores
and combines them into one probability, which is computed for every document.

A good document has quality 1 and is not toxic. Training uses at most about ``fit_rows`` labelled and
``fit_rows`` pool documents, drawn by a hash of the doc_id; words count as features if one in 250 of them has the word. Scoring
covers all documents.

Null texts count as empty, a null source or language as a value of its own. Repeated rows get equal
scores. If the labels do not hold both good and bad documents, every score is the share of good ones.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislelens.llm.corpus import read_table, settle

VIEWS = ("text", "page")
FIT_ROWS = 20_000
FIT_PARTITIONS = 2
ROUNDS = 2
CONFIDENCE = 0.97


def with_parts(docs: DataFrame) -> DataFrame:
    """``doc_id, terms, page_view``: the distinct words and signs of a text, and its metadata as features."""
    text = F.coalesce("text", F.lit(""))
    size = F.length(text)
    lines = F.regexp_count(text, F.lit("\n")) + 1
    parts = docs.select(
        "doc_id", F.array_distinct(F.split(F.lower(text), r"[\s.,]+|\b")).alias("terms"),
        F.coalesce("source", F.lit("(none)")).alias("_source"), F.coalesce("lang", F.lit("(none)")).alias("_lang"),
        F.log1p(size).alias("_size"), F.log1p(size / lines).alias("_line"),
        (F.regexp_count(text, F.lit("[#*$%&|<>!]")) / (size + 1)).alias("_signs"))
    page = FeatureHasher(inputCols=["_source", "_lang", "_size", "_line", "_signs"], outputCol="page_view",
                         numFeatures=1 << 12)
    return page.transform(parts).select("doc_id", "terms", "page_view")


def drawn(docs: DataFrame, rows: int, total: int, seed: int) -> DataFrame:
    """About ``rows`` of ``total`` documents by a hash of their doc_id."""
    return docs.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < int(1e6 * min(1, rows / max(1, total))))


def fit_view(rows: DataFrame, view: str) -> LogisticRegressionModel:
    return LogisticRegression(featuresCol=f"{view}_view", labelCol="good", probabilityCol=f"{view}_p",
                              rawPredictionCol=f"{view}_raw", predictionCol=f"{view}_class", maxIter=25,
                              regParam=0.002).fit(rows)


def good_probability(view: str) -> Column:
    return vector_to_array(f"{view}_p")[1]


def train(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> PipelineModel | float:
    """The fitted views and their combination, or the share of good labels if they are all alike."""
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("double")
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min(good).alias("good"))
    known = settle(drawn(known, fit_rows, known.count(), 1))
    pool = docs.join(labels.select("doc_id"), "doc_id", "left_anti").select("doc_id")
    pool = drawn(pool, fit_rows, pool.count(), 2).withColumn("good", F.lit(None).cast("double"))
    chosen = known.union(pool).dropDuplicates(["doc_id"])
    rows = settle(with_parts(docs.join(chosen.select("doc_id"), "doc_id", "left_semi")).join(chosen, "doc_id"))
    words = CountVectorizer(inputCol="terms", outputCol="text_view", binary=True, minDF=0.004).fit(rows)
    # Every fit reads these rows dozens of times; their number is bounded, so few partitions hold them.
    rows = settle(words.transform(rows).drop("terms").repartition(FIT_PARTITIONS, "doc_id"))
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(5)) == 0
    labelled, unlabelled = rows.where("good is not null"), rows.where("good is null")
    start = labelled.where(~held_out)
    share = start.agg(F.avg("good"), F.count_distinct("good")).first()
    if share[1] < 2 or labelled.where(held_out).agg(F.count_distinct("good")).first()[0] < 2:
        return labelled.agg(F.avg("good")).first()[0] or 0.0
    models = {view: fit_view(start, view) for view in VIEWS}
    for _ in range(ROUNDS):
        given = {}
        for view in VIEWS:
            p = good_probability(view)
            sure = F.when(p >= CONFIDENCE, 1.0).when(p <= 1 - CONFIDENCE, 0.0)
            given[view] = models[view].transform(unlabelled).withColumn("good", sure).where("good is not null").select(
                *start.columns)
        models = {view: fit_view(start.union(given[other]), view) for view, other in zip(VIEWS, reversed(VIEWS))}
    logits = VectorAssembler(inputCols=["text_raw", "page_raw"], outputCol="logits")
    scored = PipelineModel([*models.values(), logits]).transform(labelled.where(held_out))
    combined = LogisticRegression(featuresCol="logits", labelCol="good", probabilityCol="good_p", rawPredictionCol="good_raw",
                                  predictionCol="good_class", regParam=0.01).fit(scored)
    return PipelineModel([words, *models.values(), logits, combined])


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, the probability of each view and of both, and whether the document is ``kept``."""
    model = train(docs, labels)
    if isinstance(model, float):
        scores = [F.lit(model).alias(c) for c in ("text_score", "page_score", "score")]
        return docs.select("doc_id", *scores).withColumn("kept", F.col("score") >= threshold)
    return model.transform(with_parts(docs)).select(
        "doc_id", good_probability("text").alias("text_score"), good_probability("page").alias("page_score"),
        good_probability("good").alias("score")).withColumn("kept", F.col("score") >= threshold)


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality scores of every document."""
    return score_documents(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
