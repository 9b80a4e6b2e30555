"""Basket affinity: commodity pairs that sell together, as association rules.

Each kept basket holds at most ``max_basket_items`` top commodities, so it
expands to at most n*(n-1)/2 pairs (780 for 40), and pair counting is a
map-side-combined aggregation over a key space bounded by the commodity
vocabulary. Only small, size-bounded tables (top commodities, per-item
counts, departments) are broadcast.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislelens.functions.ranking import stable_input
from aislelens.operators.promotion import round_doubles

UNKNOWN = "UNKNOWN"
# Baskets that a task holds in memory while frequent sets are searched.
BASKETS = 50_000


def commodity_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with their commodity and department; missing ones become ``UNKNOWN``."""
    catalogue = (products.select("product_id", "commodity_desc", "department")
                                  .filter(F.col("product_id").isNotNull()))
    return lines.select("basket_id", "product_id", "sales_value").join(catalogue, "product_id", "left").select(
        "basket_id", "product_id", "sales_value",
        F.coalesce("commodity_desc", F.lit(UNKNOWN)).alias("commodity"),
        F.coalesce("department", F.lit(UNKNOWN)).alias("department"))


def commodity_baskets(commodity_lines_df: DataFrame) -> DataFrame:
    """Distinct (basket, commodity) pairs."""
    return commodity_lines_df.select("basket_id", "commodity").distinct()


def top_commodities(commodity_lines_df: DataFrame, top_n_items: int = 120) -> DataFrame:
    """The ``top_n_items`` commodities in the most distinct baskets (ties by name)."""
    counts = commodity_baskets(commodity_lines_df).groupBy("commodity").agg(F.count(F.lit(1)).alias("baskets"))
    ordered = [F.col("baskets").desc(), F.col("commodity").asc()]
    top = counts.orderBy(*ordered).limit(top_n_items)
    return top.select("commodity", "baskets", F.row_number().over(Window.orderBy(*ordered)).cast("int").alias("rank"))


def itemsets(commodity_lines_df: DataFrame, min_items: int, max_items: int) -> DataFrame:
    sets = commodity_lines_df.groupBy("basket_id").agg(F.array_sort(F.collect_set("commodity")).alias("items"))
    return (sets.withColumn("n_items", F.size("items").cast("int"))
            .filter(F.col("n_items").between(min_items, max_items)))


def basket_itemsets(commodity_lines_df: DataFrame, top: DataFrame, max_basket_items: int = 40) -> DataFrame:
    """Per basket: the sorted distinct top commodities, for baskets with 2..max of them.

    ``top`` has at most ``top_n_items`` rows, so broadcasting it is bounded.
    """
    kept = commodity_lines_df.join(F.broadcast(top.select("commodity")), "commodity", "left_semi")
    return itemsets(kept, 2, max_basket_items)


def basket_pairs(itemsets_df: DataFrame) -> DataFrame:
    """Every unordered pair (item_a < item_b) of each basket's sorted item set."""
    exploded = itemsets_df.select("basket_id", "items", F.posexplode("items").alias("_pos", "item_a"))
    return exploded.select(
        "basket_id", "item_a",
        F.explode(F.slice("items", F.col("_pos") + 2, F.size("items"))).alias("item_b"))


def commodity_pair_counts(itemsets_df: DataFrame) -> DataFrame:
    """Per pair: baskets holding both, baskets holding each, and the number of kept baskets.

    The sets are read once: each item is also paired with itself, which counts the baskets that hold it,
    and every basket has one first item, which counts the baskets.
    """
    exploded = itemsets_df.select("items", F.posexplode("items").alias("_pos", "item_a"))
    with_itself = exploded.select(
        "item_a", "_pos", F.explode(F.slice("items", F.col("_pos") + 1, F.size("items"))).alias("item_b"))
    counts = stable_input(with_itself.groupBy("item_a", "item_b").agg(
        F.count(F.lit(1)).alias("pair_basket_count"), F.count_if(F.col("_pos") == 0).alias("_first")))
    pairs = counts.where("item_a != item_b").drop("_first")
    single = counts.where("item_a = item_b")
    items = single.select(F.col("item_a").alias("item"), F.col("pair_basket_count").alias("n"))
    total = single.agg(F.sum("_first").alias("basket_count"))
    a = items.select(F.col("item").alias("item_a"), F.col("n").alias("count_a"))
    b = items.select(F.col("item").alias("item_b"), F.col("n").alias("count_b"))
    return (pairs.join(a, "item_a").join(b, "item_b").crossJoin(F.broadcast(total))
            .select("item_a", "item_b", "pair_basket_count", "count_a", "count_b", "basket_count"))


def commodity_departments(commodity_lines_df: DataFrame) -> DataFrame:
    """Each commodity's commonest department by lines (ties by department name)."""
    counts = commodity_lines_df.groupBy("commodity", "department").agg(F.count(F.lit(1)).alias("lines"))
    best = Window.partitionBy("commodity").orderBy(F.col("lines").desc(), F.col("department").asc())
    return (counts.withColumn("_r", F.row_number().over(best)).filter(F.col("_r") == 1)
            .select("commodity", "department", "lines"))


AFFINITY_COLUMNS = [
    "item_a", "item_b", "department_a", "department_b", "basket_count", "pair_basket_count", "support",
    "confidence_a_to_b", "confidence_b_to_a", "lift", "category_affinity", "anchor_item", "recommended_item",
    "recommendation_confidence", "cross_sell_opportunity",
]


def basket_affinity(pair_counts: DataFrame, departments: DataFrame, min_pair_count: int = 75) -> DataFrame:
    """Association rules for pairs in at least ``min_pair_count`` kept baskets, unrounded."""
    n = F.col("basket_count").cast("double")
    support = F.col("pair_basket_count") / n
    lift = support / ((F.col("count_a") / n) * (F.col("count_b") / n))
    rules = pair_counts.filter(F.col("pair_basket_count") >= min_pair_count).select(
        "item_a", "item_b", "basket_count", "pair_basket_count", support.alias("support"),
        (F.col("pair_basket_count") / F.col("count_a")).alias("confidence_a_to_b"),
        (F.col("pair_basket_count") / F.col("count_b")).alias("confidence_b_to_a"),
        lift.alias("lift"))
    depts = (departments.select("commodity", "department"))
    da = depts.select(F.col("commodity").alias("item_a"), F.col("department").alias("department_a"))
    db = depts.select(F.col("commodity").alias("item_b"), F.col("department").alias("department_b"))
    a_anchors = F.col("confidence_a_to_b") >= F.col("confidence_b_to_a")
    anchor = F.when(a_anchors, F.col("item_a")).otherwise(F.col("item_b"))
    other = F.when(a_anchors, F.col("item_b")).otherwise(F.col("item_a"))
    joined = rules.join(da, "item_a", "left").join(db, "item_b", "left")
    return joined.select(
        "item_a", "item_b",
        F.coalesce("department_a", F.lit(UNKNOWN)).alias("department_a"),
        F.coalesce("department_b", F.lit(UNKNOWN)).alias("department_b"),
        "basket_count", "pair_basket_count", "support", "confidence_a_to_b", "confidence_b_to_a", "lift",
        F.concat_ws(" + ", "item_a", "item_b").alias("category_affinity"),
        anchor.alias("anchor_item"), other.alias("recommended_item"),
        F.when(a_anchors, F.col("confidence_a_to_b")).otherwise(F.col("confidence_b_to_a"))
        .alias("recommendation_confidence"),
        F.format_string("Recommend %s to baskets containing %s", other, anchor).alias("cross_sell_opportunity"))


def rule_order() -> list:
    return [F.col("lift").desc(), F.col("pair_basket_count").desc(), F.col("item_a"), F.col("item_b")]


def basket_affinity_report(rules: DataFrame) -> DataFrame:
    """Rounded rules sorted by lift, then pair count, descending."""
    return round_doubles(rules).orderBy(*rule_order())


def rule_leaderboard(rules: DataFrame, top_n: int = 25) -> DataFrame:
    """The ``top_n`` rules by lift and the ``top_n`` by support, from rounded values."""
    rounded = round_doubles(rules)
    lists = []
    for name, first in [("lift", F.col("lift").desc()), ("support", F.col("support").desc())]:
        order = [first, F.col("pair_basket_count").desc(), F.col("item_a"), F.col("item_b")]
        top = rounded.orderBy(*order).limit(top_n)
        lists.append(top.select(F.lit(name).alias("list"),
                                F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                                "item_a", "item_b", "pair_basket_count", "support", "lift", "cross_sell_opportunity"))
    return lists[0].unionByName(lists[1])


def household_commodities(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every commodity that a household has bought, once."""
    bought = lines.select("household_key", "product_id").distinct()
    catalogue = products.select("product_id", "commodity_desc").where("product_id is not null")
    return (bought.join(catalogue, "product_id", "left")
            .select("household_key", F.coalesce("commodity_desc", F.lit(UNKNOWN)).alias("commodity")).distinct())


def cross_sell_offers(rules: DataFrame, bought: DataFrame) -> DataFrame:
    """Per household: what the rules recommend for its commodities and it has never bought, ranked by confidence.

    Rules are found by their anchor, so only what a household bought is looked up. A household gets
    at most one offer for each recommended commodity of the rules. Rules join top commodities, so there are
    few enough to send them to every task. Each household stays in the task that gathered its commodities,
    and offers are never shuffled.
    """
    usable = rules.where((F.col("anchor_item") != UNKNOWN) & (F.col("recommended_item") != UNKNOWN)).select(
        F.col("anchor_item").alias("commodity"), "recommended_item", "recommendation_confidence")
    surest = F.min(F.struct((-F.col("recommendation_confidence")).alias("order"), F.col("commodity").alias("because_of")))
    owned = bought.groupBy("household_key").agg(F.collect_set("commodity").alias("owned"))
    offers = (owned.select("household_key", "owned", F.explode("owned").alias("commodity"))
              .join(F.broadcast(usable), "commodity").where(~F.array_contains("owned", F.col("recommended_item")))
              .groupBy("household_key", "recommended_item").agg(surest.alias("rule")))
    best_first = Window.partitionBy("household_key").orderBy("rule.order", "recommended_item")
    return offers.select("household_key", "recommended_item", "rule.because_of", (-F.col("rule.order")).alias("confidence"),
                         F.row_number().over(best_first).cast("int").alias("offer_rank"))


def in_bounded_parts(itemsets_df: DataFrame, total: int) -> DataFrame:
    """The same ``total`` baskets, dealt out so that no partition has many more than ``BASKETS``."""
    parts = total // BASKETS + 1
    return itemsets_df.repartition(parts) if parts > itemsets_df.rdd.getNumPartitions() else itemsets_df


def multi_item_rules(itemsets_df: DataFrame, min_count: int = 75) -> DataFrame:
    """Rules with two or more commodities on the left, from every set of three or more in ``min_count`` baskets.

    Frequent sets come from prefix trees that are dealt out by commodity, so no task holds all baskets.
    A set of k commodities gives k rules, each with one of them as the recommendation.
    """
    total = itemsets_df.count()
    # Half a basket less, so that rounding cannot raise the limit.
    support = min(1.0, (min_count - 0.5) / max(total, 1))
    frequent = FPGrowth(itemsCol="items", minSupport=support).fit(
        in_bounded_parts(itemsets_df.select("items"), total)).freqItemsets
    sets = stable_input(frequent.where(F.col("freq") >= min_count).select(F.array_sort("items").alias("items"), "freq"))
    rules = sets.where(F.size("items") > 2).select("items", "freq", F.explode("items").alias("recommended_item")).select(
        F.array_remove("items", F.col("recommended_item")).alias("anchor_items"), "recommended_item",
        F.col("freq").alias("rule_basket_count"))
    anchors = sets.select(F.col("items").alias("anchor_items"), F.col("freq").alias("anchor_count"))
    single = sets.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("recommended_item"),
                                                     F.col("freq").alias("item_count"))
    confidence = F.col("rule_basket_count") / F.col("anchor_count")
    return rules.join(anchors, "anchor_items").join(single, "recommended_item").select(
        "anchor_items", "recommended_item", F.lit(total).cast("bigint").alias("basket_count"), "rule_basket_count",
        (F.col("rule_basket_count") / F.lit(total)).alias("support"), confidence.alias("confidence"),
        (confidence / (F.col("item_count") / F.lit(total))).alias("lift"))
