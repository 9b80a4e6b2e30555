"""Coupon dependency and retention around each household's first redemption.

Lines are classified once (coupon, deal, full price) and summed up per trip, that
is per household, basket and day. Household profiles and post-coupon windows read
the trips, so distinct basket counts never copy the line table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislelens.functions.expressions import neg_part_abs, safe_div
from aislelens.operators.promotion import round_doubles
from aislelens.sources.tables import LINE_DISCOUNTS, MONEY

HOUSEHOLD_STRATEGIES = [
    "Insufficient Post Window", "Keep Deal", "No Deal Needed", "Reduce Deal",
    "Stop Subsidy", "Test Smaller Deal", "Winback Test",
]
WINBACK_SEGMENTS = ["Hibernating", "At Risk High Value"]
POST_HORIZONS = [30, 60, 90]
PRE_DAYS = 90


def with_classes(lines: DataFrame) -> DataFrame:
    """Lines with their coupon amount, deal amount and coupon / deal / full-price flags."""
    coupon_amount = F.abs("coupon_disc") + F.abs("coupon_match_disc")
    deal_amount = neg_part_abs("retail_disc") + neg_part_abs("coupon_disc") + neg_part_abs("coupon_match_disc")
    return lines.withColumns({
        "coupon_discount_abs": coupon_amount.cast("decimal(18,2)"),
        "deal_discount_abs": deal_amount.cast("decimal(18,2)"),
    }).withColumns({
        "is_coupon_line": F.col("coupon_discount_abs") > 0,
        "is_deal_line": F.col("deal_discount_abs") > 0,
        "is_full_price_line": F.col("deal_discount_abs") == 0,
    })


def coupon_line_classes(lines: DataFrame) -> DataFrame:
    """Per line: coupon amount, deal amount and coupon / deal / full-price flags."""
    return with_classes(lines).select("household_key", "basket_id", "day", "product_id", "sales_value",
                                      "coupon_discount_abs", "deal_discount_abs", "is_coupon_line", "is_deal_line",
                                      "is_full_price_line")


def household_trips(lines: DataFrame) -> DataFrame:
    """Lines summed up per household, basket and day, which is all that household tables need.

    Sums keep the names of their line columns, so whatever only adds up lines and counts households,
    baskets or days reads trips as well. Sales of a class are null on trips without such a line.
    """
    amounts = ["sales_value", *LINE_DISCOUNTS, "coupon_discount_abs", "deal_discount_abs"]
    # Whole cents add up exactly, and in half the time that decimals take.
    cents = with_classes(lines).withColumns({c: (F.col(c) * 100).cast("bigint") for c in amounts})
    classes = {"coupon_sales": "is_coupon_line", "deal_sales": "is_deal_line", "full_price_sales": "is_full_price_line"}
    sums = cents.groupBy("household_key", "basket_id", "day").agg(
        F.sum("quantity").alias("quantity"), *[F.sum(c).alias(c) for c in amounts],
        *[F.sum(F.when(F.col(flag), F.col("sales_value"))).alias(name) for name, flag in classes.items()])
    return sums.withColumns({c: (F.col(c) * F.lit(Decimal("0.01"))).cast(MONEY) for c in [*amounts, *classes]})


def household_deal_profile(trips: DataFrame) -> DataFrame:
    """Per household: spend, baskets, days, discount amounts, coupon and deal use, dependency."""
    # One row per basket makes basket counts plain row counts, and one per day makes day counts so.
    per_basket = trips.groupBy("household_key", "basket_id").agg(
        F.sum("sales_value").alias("sales"),
        F.sum("coupon_discount_abs").alias("coupon_amount"),
        F.sum("deal_discount_abs").alias("deal_amount"),
        F.sum("coupon_sales").alias("coupon_sales"),
        F.sum("deal_sales").alias("deal_sales"))
    days = trips.select("household_key", "day").distinct().groupBy("household_key").agg(
        F.count(F.lit(1)).alias("total_purchase_days"),
        F.min("day").cast("int").alias("first_purchase_day"),
        F.max("day").cast("int").alias("last_purchase_day"))
    profile = per_basket.groupBy("household_key").agg(
        F.sum("sales").cast("double").alias("total_sales"),
        F.count(F.lit(1)).alias("total_baskets"),
        F.sum("coupon_amount").cast("double").alias("coupon_discount_abs"),
        F.sum("deal_amount").cast("double").alias("deal_discount_abs"),
        F.coalesce(F.sum("coupon_sales"), F.lit(0)).cast("double").alias("coupon_sales"),
        F.coalesce(F.sum("deal_sales"), F.lit(0)).cast("double").alias("deal_sales"),
        F.count("coupon_sales").alias("coupon_baskets"),
        F.count("deal_sales").alias("deal_baskets"))
    return profile.join(days, "household_key").select(
        "household_key", "total_sales", "total_baskets", "total_purchase_days", "first_purchase_day",
        "last_purchase_day", "coupon_discount_abs", "deal_discount_abs", "coupon_sales", "deal_sales",
        "coupon_baskets", "deal_baskets", safe_div("coupon_sales", "total_sales").alias("coupon_dependency_ratio"),
        safe_div("deal_sales", "total_sales").alias("deal_dependency_ratio"))


def redemption_history(redemptions: DataFrame) -> DataFrame:
    """Per redeeming household: redemption day range, coded redemptions, campaigns, user flag."""
    return (redemptions.filter(F.col("household_key").isNotNull())
            .groupBy("household_key").agg(
                F.min("day").cast("int").alias("first_coupon_day"),
                F.max("day").cast("int").alias("last_coupon_day"),
                F.count("coupon_upc").alias("coupon_redemptions"),
                F.count_distinct("campaign").alias("redeemed_campaigns"))
            .withColumn("coupon_user_flag", F.col("coupon_redemptions") > 0))


def _in_post(n: int):
    return F.col("_off").between(1, n)


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("double")


def post_coupon_windows(trips: DataFrame, history: DataFrame, households: DataFrame) -> DataFrame:
    """Per household: sales before and after the first redemption, by horizon.

    Windows exclude the redemption day itself and are not rescaled when they
    run past the last observed day. Non-users get zeros.
    """
    users = history.filter("coupon_user_flag").select("household_key", F.col("first_coupon_day").alias("_d"))
    offset = F.col("day") - F.col("_d")
    near = (trips.join(users, "household_key")
            .withColumn("_off", offset)
            .filter(F.col("_off").between(-PRE_DAYS, max(POST_HORIZONS)) & (F.col("_off") != 0)))
    horizon = max(POST_HORIZONS)
    per_basket = near.groupBy("household_key", "basket_id").agg(
        F.sum(F.when(F.col("_off").between(-PRE_DAYS, -1), F.col("sales_value"))).alias("pre"),
        *[F.sum(F.when(_in_post(n), F.col("sales_value"))).alias(f"s{n}") for n in POST_HORIZONS],
        *[F.max(_in_post(n)).alias(f"b{n}") for n in POST_HORIZONS],
        F.sum(F.when(_in_post(horizon), F.col("full_price_sales"))).alias("fp"),
        F.sum(F.when(_in_post(horizon), F.col("deal_sales"))).alias("deal"))
    per_household = per_basket.groupBy("household_key").agg(
        F.sum("pre").alias("pre"),
        *[F.sum(f"s{n}").alias(f"s{n}") for n in POST_HORIZONS],
        *[F.count_if(F.col(f"b{n}")).alias(f"b{n}") for n in POST_HORIZONS],
        F.sum("fp").alias("fp"), F.sum("deal").alias("deal"))
    joined = households.join(per_household, "household_key", "left")
    cols = [_zero("pre").alias("pre_90d_sales")]
    for n in POST_HORIZONS:
        cols += [_zero(f"s{n}").alias(f"post_{n}d_sales"),
                 F.coalesce(F.col(f"b{n}"), F.lit(0)).cast("bigint").alias(f"post_{n}d_baskets")]
    cols += [_zero("fp").alias("full_price_post_90d_sales"), _zero("deal").alias("deal_post_90d_sales")]
    return joined.select("household_key", *cols)


def coupon_retention_flags(profile: DataFrame, history: DataFrame, windows: DataFrame,
                           lines: DataFrame) -> DataFrame:
    """Per household: observable post days, repeat / full-price / deal-only flags, gain, efficiency."""
    max_day = lines.agg(F.max("day").alias("_max_day"))
    joined = (profile.select("household_key", "coupon_discount_abs")
              .join(history.select("household_key", "first_coupon_day", "coupon_user_flag"), "household_key", "left")
              .join(windows, "household_key", "left")
              .crossJoin(F.broadcast(max_day)))
    user = F.coalesce(F.col("coupon_user_flag"), F.lit(False))
    repeat = F.col("post_90d_baskets") > 0
    full_price = F.col("full_price_post_90d_sales") > 0
    gain = F.col("post_90d_sales") - F.col("pre_90d_sales")
    return joined.select(
        "household_key", user.alias("coupon_user_flag"),
        F.when(user, F.col("_max_day") - F.col("first_coupon_day")).otherwise(F.lit(0)).cast("int")
        .alias("available_post_days"),
        repeat.alias("post_coupon_repeat_flag"),
        full_price.alias("full_price_after_coupon_flag"),
        (repeat & ~full_price & (F.col("deal_post_90d_sales") > 0)).alias("deal_only_after_coupon_flag"),
        gain.alias("post_90d_incremental_vs_pre_90d"),
        safe_div(gain, "coupon_discount_abs").alias("subsidy_efficiency"))


def deal_strategy_expr():
    """The household deal strategy; the first rule that matches wins, on unrounded values."""
    user = F.col("coupon_user_flag")
    pre, post = F.col("pre_90d_sales"), F.col("post_90d_sales")
    full_price = F.col("full_price_post_90d_sales") > 0
    return (F.when(~user & F.col("segment").isin(*WINBACK_SEGMENTS), F.lit("Winback Test"))
            .when(~user, F.lit("No Deal Needed"))
            .when(F.col("available_post_days") < 30, F.lit("Insufficient Post Window"))
            .when(F.col("post_90d_baskets") == 0, F.lit("Stop Subsidy"))
            .when(full_price & (post >= pre) & (F.col("coupon_dependency_ratio") <= 0.5), F.lit("Keep Deal"))
            .when(full_price & (post >= pre), F.lit("Reduce Deal"))
            .when(F.col("deal_only_after_coupon_flag") | (F.col("deal_dependency_ratio") >= 0.8), F.lit("Reduce Deal"))
            .when(post < 0.5 * pre, F.lit("Stop Subsidy"))
            .otherwise(F.lit("Test Smaller Deal")))


HOUSEHOLD_SCORE_COLUMNS = [
    "household_key", "total_sales", "total_baskets", "total_purchase_days", "first_purchase_day",
    "last_purchase_day", "coupon_discount_abs", "deal_discount_abs", "coupon_sales", "deal_sales",
    "coupon_baskets", "deal_baskets", "first_coupon_day", "last_coupon_day", "coupon_redemptions",
    "redeemed_campaigns", "coupon_user_flag", "coupon_dependency_ratio", "deal_dependency_ratio",
    "pre_90d_sales", "post_30d_sales", "post_30d_baskets", "post_60d_sales", "post_60d_baskets",
    "post_90d_sales", "post_90d_baskets", "full_price_post_90d_sales", "deal_post_90d_sales",
    "available_post_days", "post_coupon_repeat_flag", "full_price_after_coupon_flag",
    "deal_only_after_coupon_flag", "post_90d_incremental_vs_pre_90d", "subsidy_efficiency",
    "segment", "recency_days", "frequency_baskets", "monetary_sales", "avg_basket_value",
    "deal_strategy_recommendation",
]


def coupon_household_scores(profile: DataFrame, history: DataFrame, windows: DataFrame, flags: DataFrame,
                            segments: DataFrame, metrics: DataFrame) -> DataFrame:
    """The household coupon table: profile, history, windows, flags, RFM measures and strategy."""
    hist = history.select("household_key", "first_coupon_day", "last_coupon_day",
                          "coupon_redemptions", "redeemed_campaigns")
    rfm = metrics.select("household_key", "recency_days", "frequency_baskets",
                         F.col("monetary_sales").cast("double").alias("monetary_sales"), "avg_basket_value")
    joined = (profile.join(hist, "household_key", "left")
              .join(windows, "household_key", "left")
              .join(flags, "household_key", "left")
              .join(segments.select("household_key", "segment"), "household_key", "left")
              .join(rfm, "household_key", "left")
              .withColumns({"coupon_redemptions": F.coalesce("coupon_redemptions", F.lit(0)),
                            "redeemed_campaigns": F.coalesce("redeemed_campaigns", F.lit(0))}))
    return joined.withColumn("deal_strategy_recommendation", deal_strategy_expr()).select(*HOUSEHOLD_SCORE_COLUMNS)


def coupon_household_report(scores: DataFrame) -> DataFrame:
    """Rounded household table: coupon users first, then by post-minus-pre gain and total sales."""
    return round_doubles(scores).orderBy(F.col("coupon_user_flag").desc(),
                                         F.col("post_90d_incremental_vs_pre_90d").desc(),
                                         F.col("total_sales").desc(), F.col("household_key"))


MEAN_COLUMNS = [
    ("avg_total_sales", "total_sales"), ("avg_coupon_dependency_ratio", "coupon_dependency_ratio"),
    ("avg_deal_dependency_ratio", "deal_dependency_ratio"), ("avg_coupon_discount_abs", "coupon_discount_abs"),
    ("avg_pre_90d_sales", "pre_90d_sales"), ("avg_post_30d_sales", "post_30d_sales"),
    ("avg_post_60d_sales", "post_60d_sales"), ("avg_post_90d_sales", "post_90d_sales"),
]


def coupon_segment_metrics(scores: DataFrame) -> DataFrame:
    """Per segment: households, coupon users, means over all households, counts and rates among users."""
    user = F.col("coupon_user_flag")
    counted = [
        ("post_30d_repeat_households", user & (F.col("post_30d_baskets") > 0)),
        ("post_60d_repeat_households", user & (F.col("post_60d_baskets") > 0)),
        ("post_90d_repeat_households", user & (F.col("post_90d_baskets") > 0)),
        ("full_price_post_90d_households", user & F.col("full_price_after_coupon_flag")),
        ("deal_only_after_coupon_households", user & F.col("deal_only_after_coupon_flag")),
    ]
    agg = scores.groupBy("segment").agg(
        F.count(F.lit(1)).alias("households"),
        F.count_if(user).alias("coupon_households"),
        *[F.avg(src).alias(name) for name, src in MEAN_COLUMNS],
        *[F.count_if(cond).alias(name) for name, cond in counted],
        F.avg("post_90d_incremental_vs_pre_90d").alias("avg_post_90d_incremental_vs_pre_90d"),
        F.sum("post_90d_incremental_vs_pre_90d").alias("total_post_90d_incremental_vs_pre_90d"),
        F.avg("subsidy_efficiency").alias("avg_subsidy_efficiency"))
    all_users = F.sum("coupon_households").over(Window.partitionBy())  # at most eight rows
    rates = [
        ("post_30d_repeat_rate_among_coupon_users", "post_30d_repeat_households"),
        ("post_60d_repeat_rate_among_coupon_users", "post_60d_repeat_households"),
        ("post_90d_repeat_rate_among_coupon_users", "post_90d_repeat_households"),
        ("full_price_post_90d_rate_among_coupon_users", "full_price_post_90d_households"),
        ("deal_only_after_coupon_rate", "deal_only_after_coupon_households"),
    ]
    return agg.select(
        "segment", "households", "coupon_households", *[name for name, _ in MEAN_COLUMNS],
        *[name for name, _ in counted],
        "avg_post_90d_incremental_vs_pre_90d", "total_post_90d_incremental_vs_pre_90d", "avg_subsidy_efficiency",
        safe_div("coupon_households", "households").alias("coupon_user_rate"),
        *[safe_div(cnt, "coupon_households").alias(name) for name, cnt in rates],
        safe_div(F.col("coupon_households"), all_users).alias("coupon_user_share"))


def coupon_segment_repeat_rates(metrics: DataFrame) -> DataFrame:
    """Per segment: coupon users, 30/60/90-day repeaters and their rates among users."""
    return metrics.select(
        "segment", "households", "coupon_households", "post_30d_repeat_households",
        "post_60d_repeat_households", "post_90d_repeat_households", "full_price_post_90d_households",
        "deal_only_after_coupon_households",
        F.col("post_30d_repeat_rate_among_coupon_users").alias("post_30d_repeat_rate"),
        F.col("post_60d_repeat_rate_among_coupon_users").alias("post_60d_repeat_rate"),
        F.col("post_90d_repeat_rate_among_coupon_users").alias("post_90d_repeat_rate"),
        F.col("full_price_post_90d_rate_among_coupon_users").alias("full_price_post_90d_rate"),
        "deal_only_after_coupon_rate", "coupon_user_rate", "coupon_user_share")


def strategy_column(strategy: str) -> str:
    return strategy.lower().replace(" ", "_")


def coupon_strategy_mix(strategies: DataFrame) -> DataFrame:
    """Per (segment, strategy) household counts; all seven strategies for every segment."""
    counts = strategies.groupBy("segment", F.col("deal_strategy_recommendation").alias("strategy")).agg(
        F.count(F.lit(1)).alias("households"))
    grid = strategies.select("segment").distinct().crossJoin(
        F.broadcast(strategies.sparkSession.createDataFrame([(s,) for s in HOUSEHOLD_STRATEGIES], "strategy string")))
    return grid.join(counts, ["segment", "strategy"], "left").select(
        "segment", "strategy", F.coalesce("households", F.lit(0)).cast("bigint").alias("households"))


def strategy_counts_wide(mix: DataFrame) -> DataFrame:
    """One row per segment with one count column per strategy (snake_case names)."""
    return mix.groupBy("segment").agg(*[
        F.sum(F.when(F.col("strategy") == s, F.col("households")).otherwise(0)).cast("bigint").alias(strategy_column(s))
        for s in HOUSEHOLD_STRATEGIES])


def segment_strategy_expr():
    """The segment coupon strategy from its strategy mix; the first rule that matches wins."""
    n, u = F.col("households"), F.col("coupon_households")
    return (F.when(F.col("winback_test") >= 0.35 * n, F.lit("Run controlled winback test"))
            .when(u == 0, F.lit("No coupon readout yet"))
            .when(F.col("stop_subsidy") >= 0.35 * u, F.lit("Reduce or stop broad couponing"))
            .when(F.col("keep_deal") >= 0.35 * u, F.lit("Continue targeted deals"))
            .when(F.col("reduce_deal") + F.col("test_smaller_deal") >= 0.35 * u,
                  F.lit("Use smaller or less frequent deals"))
            .otherwise(F.lit("Maintain selective testing")))


def coupon_segment_strategy(metrics: DataFrame, mix: DataFrame) -> DataFrame:
    """Per segment: households, coupon users and one of six coupon strategies."""
    joined = metrics.select("segment", "households", "coupon_households").join(strategy_counts_wide(mix), "segment")
    return joined.select("segment", "households", "coupon_households",
                         segment_strategy_expr().alias("segment_coupon_strategy"))


def coupon_dependency_table(metrics: DataFrame, mix: DataFrame, strategy: DataFrame) -> DataFrame:
    """The segment coupon table: metrics, strategy mix and the segment strategy, unrounded."""
    return (metrics.join(strategy_counts_wide(mix), "segment")
            .join(strategy.select("segment", "segment_coupon_strategy"), "segment"))


def coupon_dependency_report(table: DataFrame) -> DataFrame:
    return round_doubles(table).orderBy(F.col("total_post_90d_incremental_vs_pre_90d").desc(),
                                        F.col("coupon_households").desc(), F.col("segment"))


def coupon_user_leaderboard(scores: DataFrame, top_n: int = 25) -> DataFrame:
    """The ``top_n`` coupon users by 90-day post-minus-pre sales (ties by household)."""
    ordered = [F.col("post_90d_incremental_vs_pre_90d").desc(), F.col("household_key").asc()]
    top = scores.filter("coupon_user_flag").orderBy(*ordered).limit(top_n)
    return top.select(F.row_number().over(Window.orderBy(*ordered)).cast("int").alias("rank"),
                      "household_key", "segment", "post_90d_incremental_vs_pre_90d", "subsidy_efficiency",
                      "deal_strategy_recommendation")
