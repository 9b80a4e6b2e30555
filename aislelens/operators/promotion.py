"""Promotion ROI: difference in differences of campaign revenue per household.

The fact table is joined once to the (campaign, product) pairs of all
campaigns together, with the day windows as a residual condition, instead of
being rescanned per campaign. Lines are reduced to (campaign, period,
household, basket) before the exposure join, so the distinct buyer and
basket counts run on that reduced table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislelens.functions.expressions import half_even, safe_div

# Pairs of campaign and product that are sent to every task; with more of them, lines are shuffled by product.
SENT_PAIRS = 1_000_000
COHORTS = ["treatment", "control"]
PERIODS = ["during", "pre"]


def campaign_reference(campaign_rows: DataFrame) -> DataFrame:
    """One row per campaign; a repeated campaign keeps its smallest (start, end, description)."""
    first = F.min(F.struct("start_day", "end_day", "description")).alias("_c")
    return (campaign_rows.filter(F.col("campaign").isNotNull())
            .groupBy("campaign").agg(first)
            .select("campaign", F.col("_c.description").alias("promotion_type"),
                    F.col("_c.start_day").alias("start_day"), F.col("_c.end_day").alias("end_day")))


def day_bounds(lines: DataFrame) -> DataFrame:
    """One row: first and last observed day."""
    return lines.agg(F.min("day").alias("min_day"), F.max("day").alias("max_day"))


def campaign_windows(campaigns: DataFrame, lines: DataFrame) -> DataFrame:
    """Campaign windows clipped to the observed days, with an equally long pre-period."""
    bounded = campaigns.crossJoin(F.broadcast(day_bounds(lines))).filter(F.col("start_day") <= F.col("max_day"))
    end = F.least(F.col("end_day"), F.col("max_day"))
    window_days = end - F.col("start_day") + 1
    pre_start = F.greatest(F.col("min_day"), F.col("start_day") - window_days)
    pre_end = F.col("start_day") - 1
    pre_days = F.greatest(pre_end - pre_start + 1, F.lit(0))
    return bounded.select(
        "campaign", "promotion_type", "start_day",
        end.cast("int").alias("end_day"),
        window_days.cast("int").alias("window_days"),
        F.when(pre_days > 0, pre_start).cast("int").alias("pre_start_day"),
        F.when(pre_days > 0, pre_end).cast("int").alias("pre_end_day"),
        pre_days.cast("int").alias("pre_days"),
        safe_div(window_days, pre_days).alias("pre_scale"))


def buying_households(lines: DataFrame) -> DataFrame:
    return lines.select("household_key").distinct()


def exposed_buyers(exposures: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct (campaign, household) exposures of households that have any line."""
    return exposures.join(buying_households(lines), "household_key", "left_semi")


def campaign_cohorts(windows: DataFrame, exposures: DataFrame, coupon_products: DataFrame,
                     lines: DataFrame) -> DataFrame:
    """Per campaign: all, exposed and control households and promoted products.

    Campaigns with no promoted product or nobody exposed are dropped.
    """
    all_households = buying_households(lines).agg(F.count(F.lit(1)).alias("all_households"))
    exposed = exposed_buyers(exposures, lines).groupBy("campaign").agg(
        F.count(F.lit(1)).alias("exposed_households"))
    products = coupon_products.groupBy("campaign").agg(F.count(F.lit(1)).alias("campaign_products"))
    return (windows.select("campaign").join(products, "campaign").join(exposed, "campaign")
            .crossJoin(F.broadcast(all_households))
            .select("campaign", "all_households", "exposed_households",
                    (F.col("all_households") - F.col("exposed_households")).alias("control_households"),
                    "campaign_products"))


def promoted_lines(lines: DataFrame, windows: DataFrame, coupon_products: DataFrame,
                   campaigns: DataFrame | None = None) -> DataFrame:
    """Lines of promoted products inside a campaign's window or pre-period.

    One line may match several campaigns.
    """
    spans = windows.select("campaign", "start_day", "end_day", "pre_start_day", "pre_end_day")
    if campaigns is not None:
        spans = spans.join(campaigns.select("campaign").distinct(), "campaign", "left_semi")
    targets = coupon_products.join(spans, "campaign")
    if coupon_products.count() <= SENT_PAIRS:
        targets = F.broadcast(targets)
    in_during = F.col("day").between(F.col("start_day"), F.col("end_day"))
    in_pre = F.col("day").between(F.col("pre_start_day"), F.col("pre_end_day"))
    line_disc = F.abs(F.col("retail_disc") + F.col("coupon_disc") + F.col("coupon_match_disc"))
    return (lines.join(targets, "product_id")
            .filter(in_during | F.coalesce(in_pre, F.lit(False)))
            .select("campaign", "household_key", "basket_id", "day",
                    F.when(in_during, F.lit("during")).otherwise(F.lit("pre")).alias("period"),
                    "sales_value", line_disc.alias("line_discount_abs")))


def basket_period_totals(promoted: DataFrame) -> DataFrame:
    """Promoted lines reduced to (campaign, period, household, basket)."""
    return promoted.groupBy("campaign", "period", "household_key", "basket_id").agg(
        F.sum("sales_value").alias("revenue"), F.sum("line_discount_abs").alias("discount_abs"))


def label_cohort(totals: DataFrame, exposures: DataFrame) -> DataFrame:
    flagged = exposures.select("campaign", "household_key", F.lit(True).alias("_exposed"))
    return (totals.join(flagged, ["campaign", "household_key"], "left")
            .withColumn("cohort", F.when(F.col("_exposed"), F.lit("treatment")).otherwise(F.lit("control")))
            .drop("_exposed"))


def cohort_aggregates(labelled: DataFrame, keys: list[str]) -> DataFrame:
    return labelled.groupBy(*keys, "cohort", "period").agg(
        F.sum("revenue").cast("double").alias("revenue"),
        F.count_distinct("household_key").alias("buyers"),
        F.count_distinct("basket_id").alias("baskets"),
        F.sum("discount_abs").cast("double").alias("discount_abs"))


def cohort_grid(sizes: DataFrame, keys: list[str]) -> DataFrame:
    """Every (keys, cohort, period) cell with its cohort size."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("cohort"), F.lit(p).alias("period"))
                                for c in COHORTS for p in PERIODS])).alias("_cell")
    return sizes.select(*keys, "exposed_households", "control_households", cells).select(
        *keys, F.col("_cell.cohort").alias("cohort"), F.col("_cell.period").alias("period"),
        F.when(F.col("_cell.cohort") == "treatment", F.col("exposed_households"))
        .otherwise(F.col("control_households")).alias("cohort_households"))


def fill_cells(grid: DataFrame, aggregates: DataFrame, keys: list[str]) -> DataFrame:
    joined = grid.join(aggregates, [*keys, "cohort", "period"], "left")
    return joined.select(
        *keys, "cohort", "period",
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        F.coalesce("baskets", F.lit(0)).cast("bigint").alias("baskets"),
        F.coalesce("discount_abs", F.lit(0.0)).alias("discount_abs"),
        F.col("cohort_households").cast("bigint").alias("cohort_households"),
        safe_div(F.coalesce("revenue", F.lit(0.0)), "cohort_households").alias("revenue_per_household"),
        safe_div(F.coalesce("buyers", F.lit(0)), "cohort_households").alias("buyer_rate"))


def totals_for(lines: DataFrame, windows: DataFrame, coupon_products: DataFrame, cohorts: DataFrame,
               totals: DataFrame | None) -> DataFrame:
    """Basket-period totals of the cohorts' campaigns, from shared ``totals`` when given."""
    if totals is None:
        return basket_period_totals(promoted_lines(lines, windows, coupon_products, cohorts))
    return totals.join(cohorts.select("campaign").distinct(), "campaign", "left_semi")


def campaign_period_metrics(lines: DataFrame, windows: DataFrame, cohorts: DataFrame,
                            exposures: DataFrame, coupon_products: DataFrame,
                            totals: DataFrame | None = None) -> DataFrame:
    """Per campaign x cohort x period: revenue, buyers, baskets, discount and per-household rates.

    ``totals`` may carry precomputed ``basket_period_totals`` of all campaigns.
    """
    reduced = totals_for(lines, windows, coupon_products, cohorts, totals)
    aggregates = cohort_aggregates(label_cohort(reduced, exposures), ["campaign"])
    return fill_cells(cohort_grid(cohorts, ["campaign"]), aggregates, ["campaign"])


def _cell(metric: str, cohort: str, period: str):
    return F.max(F.when((F.col("cohort") == cohort) & (F.col("period") == period), F.col(metric)))


def did_columns(metrics: DataFrame, keys: list[str]) -> DataFrame:
    """Pivot the four cells of each key into the difference-in-differences inputs."""
    return metrics.groupBy(*keys).agg(
        _cell("revenue", "treatment", "during").alias("treatment_revenue"),
        _cell("revenue", "control", "during").alias("control_revenue"),
        _cell("revenue_per_household", "treatment", "during").alias("t"),
        _cell("revenue_per_household", "control", "during").alias("c"),
        _cell("revenue_per_household", "treatment", "pre").alias("t_pre"),
        _cell("revenue_per_household", "control", "pre").alias("c_pre"),
        _cell("buyer_rate", "treatment", "during").alias("treatment_buyer_rate"),
        _cell("buyer_rate", "control", "during").alias("control_buyer_rate"),
        _cell("discount_abs", "treatment", "during").alias("discount_investment"))


def lift_expr(t="treatment_revenue_per_household", c="control_revenue_per_household"):
    """Lift of treatment over control in percent; 0 when control is not positive."""
    return F.when(F.col(c) > 0, (F.col(t) - F.col(c)) / F.col(c) * 100.0).otherwise(F.lit(0.0))


def campaign_incrementality(period_metrics: DataFrame, windows: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Per campaign: DiD revenue per household, incremental revenue and lift."""
    cells = did_columns(period_metrics, ["campaign"])
    joined = cells.join(windows.select("campaign", "pre_scale"), "campaign").join(
        cohorts.select("campaign", "exposed_households"), "campaign")
    t0 = F.col("t_pre") * F.col("pre_scale")
    c0 = F.col("c_pre") * F.col("pre_scale")
    did = F.col("t") - t0 - (F.col("c") - c0)
    return joined.select(
        "campaign", "treatment_revenue", "control_revenue",
        F.col("t").alias("treatment_revenue_per_household"),
        F.col("c").alias("control_revenue_per_household"),
        t0.alias("treatment_pre_revenue_per_household_scaled"),
        c0.alias("control_pre_revenue_per_household_scaled"),
        lift_expr("t", "c").alias("lift_pct"),
        (did * F.col("exposed_households")).alias("incremental_revenue"))


def redeemers(redemptions: DataFrame) -> DataFrame:
    """Distinct (campaign, household) pairs with any redemption row, coded or not."""
    return (redemptions.filter(F.col("campaign").isNotNull() & F.col("household_key").isNotNull())
            .select("campaign", "household_key").distinct())


def campaign_redemption_rate(redemptions: DataFrame, exposures: DataFrame, cohorts: DataFrame,
                             lines: DataFrame) -> DataFrame:
    """Per campaign: exposed buying households that redeemed for it, over exposed households."""
    redeeming = (redeemers(redemptions).join(exposed_buyers(exposures, lines), ["campaign", "household_key"],
                                              "left_semi")
                 .groupBy("campaign").agg(F.count(F.lit(1)).alias("coupon_redeeming_households")))
    joined = cohorts.select("campaign", "exposed_households").join(redeeming, "campaign", "left")
    n = F.coalesce("coupon_redeeming_households", F.lit(0)).cast("bigint")
    return joined.select("campaign", "exposed_households", n.alias("coupon_redeeming_households"),
                         safe_div(n, "exposed_households").alias("coupon_redemption_rate"))


def opportunity_flag(revenue: str) -> F.Column:
    return ((F.col(revenue) > 0) & (F.col("lift_pct") > 0)
            & (F.col("treatment_buyer_rate") >= F.col("control_buyer_rate")))


def campaign_discount_roi(incrementality: DataFrame, period_metrics: DataFrame) -> DataFrame:
    """Per campaign: treatment discount during the campaign, observed ROI and the flag."""
    cells = did_columns(period_metrics, ["campaign"]).select(
        "campaign", "discount_investment", "treatment_buyer_rate", "control_buyer_rate")
    joined = incrementality.select("campaign", "incremental_revenue", "lift_pct").join(cells, "campaign")
    return joined.select(
        "campaign", "incremental_revenue", "lift_pct", "discount_investment",
        safe_div("incremental_revenue", "discount_investment").alias("observed_roi"),
        "treatment_buyer_rate", "control_buyer_rate",
        opportunity_flag("incremental_revenue").alias("true_incremental_flag"))


PROMOTION_ROI_COLUMNS = [
    "campaign", "promotion_type", "start_day", "end_day", "window_days", "pre_start_day", "pre_end_day",
    "all_households", "exposed_households", "control_households", "campaign_products",
    "treatment_revenue", "control_revenue", "treatment_revenue_per_household",
    "control_revenue_per_household", "treatment_buyer_rate", "control_buyer_rate",
    "treatment_pre_revenue_per_household_scaled", "control_pre_revenue_per_household_scaled",
    "lift_pct", "incremental_revenue", "discount_investment", "observed_roi",
    "coupon_redeeming_households", "coupon_redemption_rate", "true_incremental_flag",
]


def promotion_roi(windows: DataFrame, cohorts: DataFrame, incrementality: DataFrame,
                  discount_roi: DataFrame, redemption_rate: DataFrame) -> DataFrame:
    """The campaign table, unrounded, one row per analysed campaign."""
    joined = (windows.drop("pre_days", "pre_scale")
              .join(cohorts, "campaign")
              .join(incrementality, "campaign")
              .join(discount_roi.drop("incremental_revenue", "lift_pct"), "campaign")
              .join(redemption_rate.drop("exposed_households"), "campaign"))
    return joined.select(*PROMOTION_ROI_COLUMNS)


def round_doubles(df: DataFrame, digits: int = 6) -> DataFrame:
    """Round every double column half to even at ``digits`` decimals."""
    return df.select(*[half_even(f.name, digits).alias(f.name) if f.dataType.typeName() == "double"
                       else F.col(f.name) for f in df.schema.fields])


def promotion_roi_report(roi: DataFrame) -> DataFrame:
    """The rounded campaign table in report order (incremental revenue, descending)."""
    return round_doubles(roi).orderBy(F.col("incremental_revenue").desc(), F.col("campaign"))


def campaign_leaderboard(roi: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` campaigns by incremental revenue (ties by campaign)."""
    ordered = [F.col("incremental_revenue").desc(), F.col("campaign").asc()]
    top = roi.orderBy(*ordered).limit(top_n)
    return top.select(F.row_number().over(Window.orderBy(*ordered)).cast("int").alias("rank"),
                      "campaign", "promotion_type", "incremental_revenue", "lift_pct", "true_incremental_flag")


def promoted_product_sales_by_day(lines: DataFrame, windows: DataFrame, cohorts: DataFrame,
                                  exposures: DataFrame, coupon_products: DataFrame) -> DataFrame:
    """Per campaign and window day: promoted-product sales and buyers, exposed and not."""
    during = promoted_lines(lines, windows, coupon_products, cohorts).filter(F.col("period") == "during")
    per_household = during.groupBy("campaign", "day", "household_key").agg(
        F.sum("sales_value").alias("revenue"))
    labelled = label_cohort(per_household, exposures)
    daily = labelled.groupBy("campaign", "day").agg(
        F.sum(F.when(F.col("cohort") == "treatment", F.col("revenue"))).cast("double").alias("exposed_sales"),
        F.sum(F.when(F.col("cohort") == "control", F.col("revenue"))).cast("double").alias("control_sales"),
        F.count(F.when(F.col("cohort") == "treatment", 1)).alias("exposed_buyers"),
        F.count(F.when(F.col("cohort") == "control", 1)).alias("control_buyers"))
    days = (windows.join(cohorts.select("campaign"), "campaign")
            .select("campaign", F.explode(F.sequence("start_day", "end_day")).alias("day")))
    return days.join(daily, ["campaign", "day"], "left").select(
        "campaign", F.col("day").cast("int"),
        F.coalesce("exposed_sales", F.lit(0.0)).alias("exposed_sales"),
        F.coalesce("control_sales", F.lit(0.0)).alias("control_sales"),
        F.coalesce("exposed_buyers", F.lit(0)).cast("bigint").alias("exposed_buyers"),
        F.coalesce("control_buyers", F.lit(0)).cast("bigint").alias("control_buyers"))


def campaign_weekly_lift(sales_by_day: DataFrame, windows: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Per campaign and week of its clipped window: promoted sales per household, exposed and not, and lift.

    Week 1 starts on the campaign's start day; the last week may be shorter.
    Built on ``promoted_product_sales_by_day`` (campaigns x window days), so
    it adds no pass over the line table.
    """
    weekly = (sales_by_day.join(windows.select("campaign", "start_day"), "campaign")
              .withColumn("week", (F.floor((F.col("day") - F.col("start_day")) / 7) + 1).cast("int"))
              .groupBy("campaign", "week").agg(
                  F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                  F.sum("exposed_sales").alias("exposed_sales"), F.sum("control_sales").alias("control_sales")))
    sized = weekly.join(cohorts.select("campaign", "exposed_households", "control_households"), "campaign")
    t = safe_div("exposed_sales", "exposed_households")
    c = safe_div("control_sales", "control_households")
    return sized.select(
        "campaign", "week", F.col("first_day").cast("int"), F.col("last_day").cast("int"),
        "exposed_sales", "control_sales", t.alias("exposed_sales_per_household"),
        c.alias("control_sales_per_household"),
        F.when(c > 0, (t - c) / c * 100.0).otherwise(F.lit(0.0)).alias("lift_pct"))
