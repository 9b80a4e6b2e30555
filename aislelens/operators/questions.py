"""Routing of analyst questions to analysis topics by keyword."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Topic keyword lists, checked in this order; the first topic with a keyword
# found in the lower-cased question wins (plain substrings, Chinese as is).
TOPIC_KEYWORDS = [
    ("Customer Segmentation", ["segment", "rfm", "customer", "household", "人口", "分群", "客户"]),
    ("Coupon Dependency", ["dependency", "retention", "post coupon", "deal only", "subsidy",
                           "coupon dependency", "用券后", "依赖", "补贴", "放弃", "少发"]),
    ("Promotion ROI", ["promotion", "campaign", "coupon", "roi", "lift", "促销", "优惠券"]),
    ("Basket Analysis", ["basket", "cross", "sell", "affinity", "association", "共购", "篮子"]),
    ("Campaign Targeting", ["target", "recommend", "sensitive", "incremental", "定向", "推荐", "敏感"]),
]
FALLBACK_TOPIC = "Evidence Packet Summary"


def topic_expr(question: str | Column = "question") -> Column:
    """The topic of a question; null or empty questions fall back to the summary topic."""
    q = F.lower(F.col(question) if isinstance(question, str) else question)
    expr = None
    for topic, words in TOPIC_KEYWORDS:
        hit = None
        for w in words:
            c = q.contains(w)
            hit = c if hit is None else (hit | c)
        expr = F.when(hit, F.lit(topic)) if expr is None else expr.when(hit, F.lit(topic))
    return F.coalesce(expr.otherwise(F.lit(FALLBACK_TOPIC)), F.lit(FALLBACK_TOPIC))


def question_routing(questions: DataFrame) -> DataFrame:
    """One row per question with its topic."""
    return questions.select("question_id", topic_expr("question").alias("topic"))


def answered_questions(questions: DataFrame, findings: DataFrame) -> DataFrame:
    """Each routed question with the headline finding of its topic.

    ``findings`` holds one row per topic (six rows), so it is broadcast.
    """
    routed = questions.select("question_id", "asked_at", "question", topic_expr("question").alias("topic"))
    answers = findings.select("topic", F.col("subject").alias("finding_subject"),
                              F.col("value").alias("finding_value"), F.col("text").alias("answer"))
    return routed.join(F.broadcast(answers), "topic", "left").select(
        "question_id", "asked_at", "question", "topic", "finding_subject", "finding_value", "answer")
