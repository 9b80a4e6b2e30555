"""Evidence jobs: the full batch build, the packet, insights, findings, KPIs and series."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislelens.operators import baskets, coupons, evidence, promotion, questions, rfm, targeting
from aislelens.plans.context import RetailAnalyses
from aislelens.functions.ranking import stable_input
from aislelens.sources.export import fresh_output_dir, read_back, stored_table, write_table

RESULT_TABLES = ["rfm_segments", "promotion_roi", "basket_affinity", "targeting_recommendation",
                 "coupon_dependency", "coupon_household_scores"]


def report_tables(ra: RetailAnalyses) -> dict[str, DataFrame]:
    """The six rounded, sorted result tables."""
    return {
        "rfm_segments": rfm.rfm_segment_report(ra.segment_summary, ra.segment_demographics),
        "promotion_roi": promotion.promotion_roi_report(ra.promotion_roi),
        "basket_affinity": baskets.basket_affinity_report(ra.basket_affinity),
        "targeting_recommendation": targeting.targeting_report(ra.targeting_table),
        "coupon_dependency": coupons.coupon_dependency_report(ra.coupon_dependency),
        "coupon_household_scores": coupons.coupon_household_report(ra.coupon_household_scores),
    }


def inputs_from(ra: RetailAnalyses, tables: dict[str, DataFrame]) -> evidence.EvidenceInputs:
    return evidence.EvidenceInputs(
        scope=ra.analysis_scope, segments=tables["rfm_segments"], segment_households=ra.household_rfm_segments,
        campaigns=tables["promotion_roi"], rules=tables["basket_affinity"],
        targeting=tables["targeting_recommendation"], coupon_segments=tables["coupon_dependency"],
        coupon_households=tables["coupon_household_scores"])


def evidence_inputs(ra: RetailAnalyses) -> evidence.EvidenceInputs:
    """The result tables, each computed once and checkpointed.

    Checkpointing keeps the evidence plans small (they read six written
    tables instead of embedding six full analysis plans) and lets the
    analyses share persisted segments, which are released afterwards.
    """
    ra.persist_segments = True
    tables = {name: stable_input(df) for name, df in report_tables(ra).items()}
    ev = inputs_from(ra, tables)
    ev.scope = stable_input(ra.analysis_scope)
    ev.segment_households = stable_input(ra.household_rfm_segments.select("household_key", "segment"))
    ra.release()
    return ev


def build_evidence(spark: SparkSession, base: str, out_dir: str | None = None, created_at: str = "",
                   fmt: str = "parquet", **params) -> DataFrame:
    """Full batch build: all analyses, six result tables and the evidence packet.

    Segments are computed once and persisted for the analyses that share
    them. The result tables are written as headered CSV under ``out_dir``;
    the packet and metrics are then built from the tables as written, so the
    facts are scanned once per analysis. Returns the evidence metrics rows.
    """
    out_dir = out_dir or fresh_output_dir(spark, "evidence")
    ra = RetailAnalyses(spark, base, fmt, persist_segments=True, **params)
    written = {}
    for name, table in report_tables(ra).items():
        path = write_table(table, os.path.join(out_dir, name), "csv")
        written[name] = read_back(spark, path, table.schema, "csv")
    scope_path = write_table(ra.analysis_scope, os.path.join(out_dir, "analysis_scope"), "csv")
    ev = inputs_from(ra, written)
    ev.scope = read_back(spark, scope_path, ra.analysis_scope.schema, "csv")
    packet = evidence.evidence_packet(ev, created_at)
    write_table(packet, os.path.join(out_dir, "evidence_packet"), "json", single_file=True)
    metrics = evidence.evidence_metrics(ev)
    metrics_path = write_table(metrics, os.path.join(out_dir, "evidence_metrics"), "csv",
                               order=[F.col("section"), F.col("metric")])
    ra.release()
    return read_back(spark, metrics_path, metrics.schema, "csv")


def retail_evidence_build(spark: SparkSession, base: str) -> DataFrame:
    return build_evidence(spark, base)


def evidence_packet_json(spark: SparkSession, base: str) -> DataFrame:
    """Write the packet as one JSON document and return it as read back from the file."""
    packet = evidence.evidence_packet(evidence_inputs(RetailAnalyses(spark, base)))
    path = write_table(packet, fresh_output_dir(spark, "evidence_packet"), "json", single_file=True)
    return spark.read.schema(packet.schema).json(path)


def evidence_leaders(spark: SparkSession, base: str) -> DataFrame:
    return evidence.evidence_leaders(evidence_inputs(RetailAnalyses(spark, base)))


def insight_scores(spark: SparkSession, base: str) -> DataFrame:
    ranked = evidence.rank_insights(evidence.insight_candidates(
        evidence_inputs(RetailAnalyses(spark, base))))
    return ranked.select("rank", "source", "subject", "score")


def insight_ranking_report(spark: SparkSession, base: str) -> DataFrame:
    ranked = evidence.rank_insights(evidence.insight_candidates(evidence_inputs(RetailAnalyses(spark, base))))
    return stored_table(ranked, "insight_ranking", ["rank"])


def headline_findings(spark: SparkSession, base: str) -> DataFrame:
    return evidence.headline_findings(evidence_inputs(RetailAnalyses(spark, base)))


def kpi_summary(spark: SparkSession, base: str) -> DataFrame:
    ra = RetailAnalyses(spark, base, persist_segments=True)
    summary = evidence.kpi_summary(ra.analysis_scope, ra.campaign_discount_roi, ra.targeting_recommendations,
                                   ra.household_deal_strategy)
    ra.release()
    return summary


def dashboard_series(spark: SparkSession, base: str) -> DataFrame:
    ev = evidence_inputs(RetailAnalyses(spark, base))
    sizes = ev.segment_households.groupBy("segment").agg(F.count(F.lit(1)).alias("households"))
    return evidence.dashboard_series(ev, sizes)


def question_routing(spark: SparkSession, base: str) -> DataFrame:
    return questions.question_routing(RetailAnalyses(spark, base).tables.questions())


def answered_questions(spark: SparkSession, base: str) -> DataFrame:
    ra = RetailAnalyses(spark, base)
    findings = evidence.headline_findings(evidence_inputs(ra))
    return questions.answered_questions(ra.tables.questions(), findings)
