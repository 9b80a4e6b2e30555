"""What was known about households when a campaign began, and campaign effects judged by that alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislelens.functions.expressions import half_even, null_div
from aislelens.functions.ranking import exact_rank, quintile_score, stable_input
from aislelens.operators import promotion
from aislelens.operators.rfm import segment_expr

CELL = ["segment", "campaign"]


def metrics_before(lines: DataFrame, days: list[int]) -> DataFrame:
    """Per given day and household: recency, baskets and sales by the lines before that day.

    Lines are reduced to baskets and days first; only those small rows are counted for every later day.
    """
    baskets = lines.groupBy("household_key", "basket_id", "day").agg(F.sum("sales_value").alias("sales"))
    first = Window.partitionBy("household_key", "basket_id").orderBy("day")
    by_day = (baskets.withColumn("new", (F.row_number().over(first) == 1).cast("int"))
              .groupBy("household_key", "day").agg(F.sum("sales").alias("sales"), F.sum("new").alias("baskets")))
    later = F.filter(F.array(*[F.lit(d) for d in sorted(set(days))]).cast("array<int>"), lambda d: d > F.col("day"))
    return by_day.select("*", F.explode(later).alias("as_of_day")).groupBy("as_of_day", "household_key").agg(
        (F.first("as_of_day") - F.max("day")).alias("recency_days"), F.sum("baskets").alias("frequency_baskets"),
        F.sum("sales").cast("decimal(28,2)").alias("monetary_sales"))


def scores_before(lines: DataFrame, days: list[int]) -> DataFrame:
    """``metrics_before`` with the scores from 1 to 5 that each household had among those known by then."""
    metrics = stable_input(metrics_before(lines, days))
    scored = metrics
    for letter, column, ascending in (("r", "recency_days", False), ("f", "frequency_baskets", True),
                                      ("m", "monetary_sales", True)):
        ranked = exact_rank(metrics, ["household_key"], [(column, ascending)], groups=["as_of_day"], input_is_stable=True)
        scored = scored.join(ranked.select("as_of_day", "household_key", quintile_score("rank", "group_size")
                                           .alias(f"{letter}_score")), ["as_of_day", "household_key"])
    return scored


def segment_history(scores: DataFrame) -> DataFrame:
    """Each household's segments with the first and last campaign start for which they held.

    ``to_day`` is the day before the segment changed; it is null for the segment that still held at the last start.
    """
    in_order = Window.partitionBy("household_key").orderBy("as_of_day")
    segments = scores.select("household_key", "as_of_day", segment_expr().alias("segment"))
    changed = segments.withColumn("before", F.lag("segment").over(in_order)).where("before is null or before != segment")
    return changed.select("household_key", "segment", F.col("as_of_day").alias("from_day"),
                          (F.lead("as_of_day").over(in_order) - 1).alias("to_day"))


def segments_at_start(history: DataFrame, windows: DataFrame) -> DataFrame:
    """The segment of every known household at each campaign's start, looked up in its history."""
    starts = windows.select("campaign", "start_day")
    holds = (F.col("start_day") >= F.col("from_day")) & (F.col("to_day").isNull() | (F.col("start_day") <= F.col("to_day")))
    return history.join(F.broadcast(starts), holds).select("campaign", "household_key", "segment")


def targeting_at_campaign_start(totals: DataFrame, segments: DataFrame, windows: DataFrame, exposures: DataFrame,
                                products: DataFrame, min_exposed_households: int = 15) -> DataFrame:
    """Per segment and campaign: the campaign's effect among households that were in the segment when it began.

    ``totals`` are the ``basket_period_totals`` of the campaigns, ``segments`` those at their starts.
    """
    flagged = exposures.select("campaign", "household_key", F.lit(True).alias("exposed"))
    sizes = (segments.join(products.select("campaign").distinct(), "campaign", "left_semi")
             .join(flagged, ["campaign", "household_key"], "left").groupBy(*CELL).agg(
                 F.count(F.lit(1)).alias("segment_households"), F.count("exposed").alias("exposed_households"))
             .withColumn("control_households", F.col("segment_households") - F.col("exposed_households"))
             .where((F.col("exposed_households") >= min_exposed_households) & (F.col("control_households") > 0)))
    sizes = stable_input(sizes)
    labelled = promotion.label_cohort(totals.join(segments, ["campaign", "household_key"]), exposures)
    metrics = promotion.fill_cells(promotion.cohort_grid(sizes, CELL), promotion.cohort_aggregates(labelled, CELL), CELL)
    cells = (promotion.did_columns(metrics, CELL).join(sizes, CELL)
             .join(windows.select("campaign", "pre_scale"), "campaign"))
    gain = F.col("t") - F.col("t_pre") * F.col("pre_scale") - (F.col("c") - F.col("c_pre") * F.col("pre_scale"))
    effects = cells.select("*", promotion.lift_expr("t", "c").alias("lift_pct"),
                           (gain * F.col("exposed_households")).alias("estimated_incremental_revenue"))
    return effects.select(
        *CELL, "segment_households", "exposed_households", "control_households", half_even("lift_pct").alias("lift_pct"),
        half_even("estimated_incremental_revenue").alias("estimated_incremental_revenue"),
        promotion.opportunity_flag("estimated_incremental_revenue").alias("targeting_opportunity_flag"))


def campaign_matched_effect(scores: DataFrame, changes: DataFrame, windows: DataFrame, cohorts: DataFrame,
                            exposures: DataFrame) -> DataFrame:
    """Per campaign: its effect when exposed households are compared with others of like earlier baskets and sales.

    ``changes`` are the ``household_changes`` of the campaigns. Households without earlier lines form a stratum of
    their own, whose size is what the cohorts have left. The two gaps tell how much more the exposed had spent
    before, overall and within strata.
    """
    known = (scores.join(windows.select("campaign", F.col("start_day").alias("as_of_day")), "as_of_day")
             .join(cohorts.select("campaign"), "campaign", "left_semi")
             .select("campaign", "household_key", "f_score", "m_score", F.col("monetary_sales").cast("double").alias("earlier")))
    flagged = exposures.select("campaign", "household_key", F.lit(True).alias("is_exposed"))
    exposed = F.col("is_exposed").isNotNull()
    rows = (known.join(changes.drop("exposed"), ["campaign", "household_key"], "full")
            .join(flagged, ["campaign", "household_key"], "left"))
    sums = {"n": F.when(F.col("f_score").isNotNull(), 1), "change": F.col("change"), "earlier": F.col("earlier")}
    cells = rows.groupBy("campaign", "f_score", "m_score").agg(*[
        F.coalesce(F.sum(F.when(group, value)), F.lit(0)).alias(f"{side}_{name}")
        for side, group in (("e", exposed), ("c", ~exposed)) for name, value in sums.items()])
    cells = stable_input(cells)
    placed = cells.groupBy("campaign").agg(F.sum("e_n").alias("e_placed"), F.sum("c_n").alias("c_placed"))
    new = (cohorts.join(placed, "campaign", "left").join(cells.where("f_score is null"), "campaign", "left").fillna(0)
           .select("campaign", (F.col("exposed_households") - F.col("e_placed")).alias("e_n"), "e_change", "e_earlier",
                   (F.col("control_households") - F.col("c_placed")).alias("c_n"), "c_change", "c_earlier"))
    strata = cells.where("f_score is not null").select(*new.columns).union(new)
    counts = (F.col("e_n") > 0) & (F.col("c_n") > 0)
    gap = lambda name: F.when(counts, F.col("e_n") * (null_div(f"e_{name}", "e_n") - null_div(f"c_{name}", "c_n")))
    matched = F.coalesce(F.sum(F.when(counts, F.col("e_n"))), F.lit(0))
    return strata.groupBy("campaign").agg(
        matched.cast("bigint").alias("matched_households"), half_even(F.sum(gap("change"))).alias("incremental_revenue"),
        half_even(null_div(F.sum("e_earlier"), F.sum("e_n")) - null_div(F.sum("c_earlier"), F.sum("c_n"))).alias("spend_gap"),
        half_even(null_div(F.sum(gap("earlier")), matched)).alias("matched_spend_gap"))
