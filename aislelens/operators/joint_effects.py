"""What each campaign added when all are judged together.

The sales of every household on every day are modelled as a level of the household, a level
of the day and the effects of the campaigns then running for the household. Every household
has every day, so both levels drop out exactly when their means are taken off, and what is
left of a campaign is a product of two factors: who is exposed, and which days it runs. The
equations for the effects therefore need only counts of shared households, shared days and a
few sums per campaign. The table of households and days is never built.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def solve(matrix: list[list[Fraction]], right: list[Fraction]) -> list[Fraction | None]:
    """The unknowns of a consistent system; None for those that equally good solutions disagree on."""
    rows = [[*row, b] for row, b in zip(matrix, right)]
    size, pivots = len(matrix), {}
    for column in range(size):
        at = next((i for i in range(len(pivots), size) if rows[i][column]), None)
        if at is None:
            continue
        top = len(pivots)
        rows[top], rows[at] = rows[at], rows[top]
        rows[top] = [x / rows[top][column] for x in rows[top]]
        for i in range(size):
            if i != top and rows[i][column]:
                factor = rows[i][column]
                rows[i] = [x - factor * y for x, y in zip(rows[i], rows[top])]
        pivots[column] = top
    free = [c for c in range(size) if c not in pivots]
    return [rows[pivots[c]][size] if c in pivots and not any(rows[pivots[c]][f] for f in free) else None for c in range(size)]


def campaign_joint_effects(lines: DataFrame, windows: DataFrame, cohorts: DataFrame, exposures: DataFrame) -> DataFrame:
    """Per campaign: its effect per household and day, and the revenue it added.

    ``exposures`` are those of households with lines. Both figures are null where the data cannot
    tell a campaign from others, as with two campaigns for the same households on the same days.
    """
    spark = lines.sparkSession
    schema = "campaign int, active_cells bigint, effect_per_household_day double, incremental_revenue double"
    whole = lines.agg(F.count_distinct("household_key").alias("households"), F.min("day").alias("first"),
                      F.max("day").alias("last"), F.sum("sales_value").alias("sales")).first()
    campaigns = {r.campaign: range(max(r.start_day, whole.first), r.end_day + 1) for r in windows.join(
        cohorts.select("campaign"), "campaign").select("campaign", "start_day", "end_day").collect()}
    if not campaigns:
        return spark.createDataFrame([], schema)

    # Each household's sales in all, and on the days of each campaign.
    spans = F.array(*[F.struct(F.lit(c).alias("campaign"), F.lit(days.start).alias("start"), F.lit(days.stop).alias("stop"))
                      for c, days in campaigns.items()])
    running = F.filter(spans, lambda s: (F.col("day") >= s["start"]) & (F.col("day") < s["stop"]))
    daily = lines.groupBy("household_key", "day").agg(F.sum("sales_value").alias("sales"))
    exposed = exposures.join(cohorts.select("campaign"), "campaign", "left_semi").select("campaign", "household_key")
    sold = (daily.select("household_key", "sales", F.explode(running.campaign).alias("campaign"))
            .groupBy("campaign", "household_key").agg(F.sum("sales").alias("sales"))
            .join(exposed.withColumn("exposed", F.lit(True)), ["campaign", "household_key"], "left")
            .groupBy("campaign").agg(F.sum("sales").alias("everyone"), F.sum(F.when(F.col("exposed"), F.col("sales"))).alias("exposed")))
    in_window = {r.campaign: (r.everyone or 0, r.exposed or 0) for r in sold.collect()}
    spent = lines.groupBy("household_key").agg(F.sum("sales_value").alias("sales"))
    of_exposed = {r.campaign: r.sales for r in exposed.join(spent, "household_key").groupBy("campaign")
                  .agg(F.sum("sales").alias("sales")).collect()}
    lists = exposed.groupBy("household_key").agg(F.collect_set("campaign").alias("campaigns"))
    shared = {(r.a, r.b): r.households for r in lists.select("campaigns", F.explode("campaigns").alias("a")).select(
        "a", F.explode("campaigns").alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("households")).collect()}

    households, days = whole.households, whole.last - whole.first + 1
    order = sorted(campaigns)
    matrix, right = [], []
    for a in order:
        reach, length = Fraction(shared[a, a], households), Fraction(len(campaigns[a]), days)
        matrix.append([(shared.get((a, b), 0) - reach * shared[b, b]) * (
            len(range(max(campaigns[a].start, campaigns[b].start), min(campaigns[a].stop, campaigns[b].stop)))
            - length * len(campaigns[b])) for b in order])
        everyone, treated = in_window.get(a, (0, 0))
        right.append(Fraction(treated) - reach * Fraction(everyone)
                     - length * (Fraction(of_exposed[a]) - reach * Fraction(whole.sales)))
    rows = []
    for campaign, effect in zip(order, solve(matrix, right)):
        cells = shared[campaign, campaign] * len(campaigns[campaign])
        rows.append((campaign, cells, None if effect is None else float(effect), None if effect is None else float(effect * cells)))
    return spark.createDataFrame(rows, schema)
