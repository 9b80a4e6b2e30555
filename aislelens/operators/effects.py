"""How sure, how comparable and how new a campaign's gain is, from the change of every single household.

A household's change is what it spent on a campaign's products during the campaign,
less what it spent on them in the equally long period before (scaled if that was cut).
Only households that bought such products have a row; for all others the change is 0,
so means and variances need cohort sizes and sums alone, never a row per household.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislelens.functions.expressions import half_even, safe_div
from aislelens.operators.promotion import promoted_lines

# Standard errors on each side of a 95% interval.
Z_95 = 1.96


def household_changes(lines: DataFrame, windows: DataFrame, cohorts: DataFrame, exposures: DataFrame,
                      products: DataFrame) -> DataFrame:
    """Per campaign and household that bought any of its ``products``: the change, and whether it was exposed."""
    during = F.col("period") == "during"
    sums = promoted_lines(lines, windows, products, cohorts).groupBy("campaign", "household_key").agg(
        F.sum(F.when(during, F.col("sales_value"))).cast("double").alias("during"),
        F.sum(F.when(~during, F.col("sales_value"))).cast("double").alias("pre"))
    flagged = exposures.select("campaign", "household_key", F.lit(True).alias("exposed"))
    zero = F.lit(0.0)
    return (sums.join(windows.select("campaign", "pre_scale"), "campaign")
            .join(flagged, ["campaign", "household_key"], "left")
            .select("campaign", "household_key", F.coalesce("exposed", F.lit(False)).alias("exposed"),
                    (F.coalesce("during", zero) - F.coalesce("pre", zero) * F.col("pre_scale")).alias("change")))


def _variance(total: str, squares: str, households: str) -> Column:
    """Sample variance from sums over all households; null for fewer than two."""
    n = F.col(households)
    return F.when(n > 1, F.greatest(F.col(squares) - F.col(total) * F.col(total) / n, F.lit(0.0)) / (n - 1))


def campaign_effect_interval(changes: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Per campaign: incremental revenue with its standard error and 95% interval."""
    sums = changes.groupBy("campaign").agg(
        *[F.sum(F.when(group, value)).alias(name) for group, value, name in (
            (F.col("exposed"), F.col("change"), "e"), (F.col("exposed"), F.col("change") ** 2, "ee"),
            (~F.col("exposed"), F.col("change"), "c"), (~F.col("exposed"), F.col("change") ** 2, "cc"))])
    cells = cohorts.join(sums, "campaign", "left").fillna(0.0, ["e", "ee", "c", "cc"])
    exposed, control = F.col("exposed_households"), F.col("control_households")
    revenue = exposed * (safe_div("e", exposed) - safe_div("c", control))
    error = exposed * F.sqrt(_variance("e", "ee", "exposed_households") / exposed
                             + _variance("c", "cc", "control_households") / F.nullif(control, F.lit(0)))
    return cells.select("campaign", half_even(revenue).alias("incremental_revenue"), half_even(error).alias("standard_error"),
                        half_even(revenue - Z_95 * error).alias("lower_95"),
                        half_even(revenue + Z_95 * error).alias("upper_95"))


def rival_products(products: DataFrame, promoted: DataFrame) -> DataFrame:
    """Per campaign: products that it does not promote, of the commodities that it promotes."""
    commodity = products.where("commodity_desc is not null").select("product_id", "commodity_desc")
    shared = promoted.join(commodity, "product_id").select("campaign", "commodity_desc").distinct()
    return (shared.join(commodity, "commodity_desc").select("campaign", "product_id")
            .join(promoted, ["campaign", "product_id"], "left_anti").distinct())


def campaign_switching_effect(promoted: DataFrame, rivals: DataFrame, rival_list: DataFrame,
                              cohorts: DataFrame) -> DataFrame:
    """Per campaign: its gain, the gain of rival products (negative where buyers moved away) and their sum.

    ``promoted`` and ``rivals`` are the ``household_changes`` of either kind of product.
    """
    count = rival_list.groupBy("campaign").agg(F.count(F.lit(1)).alias("rival_products"))
    cells = cohorts.join(count, "campaign", "left")
    for name, changes in (("promoted", promoted), ("rival", rivals)):
        cells = cells.join(changes.groupBy("campaign").agg(
            F.sum(F.when(F.col("exposed"), F.col("change"))).alias(f"{name}_e"),
            F.sum(F.when(~F.col("exposed"), F.col("change"))).alias(f"{name}_c")), "campaign", "left")
    gain = {name: F.col("exposed_households") * (safe_div(f"{name}_e", "exposed_households")
                                                 - safe_div(f"{name}_c", "control_households"))
            for name in ("promoted", "rival")}
    return cells.select("campaign", F.coalesce("rival_products", F.lit(0)).cast("bigint").alias("rival_products"),
                        half_even(gain["promoted"]).alias("promoted_incremental_revenue"),
                        half_even(gain["rival"]).alias("rival_incremental_revenue"),
                        half_even(gain["promoted"] + gain["rival"]).alias("net_incremental_revenue"))
