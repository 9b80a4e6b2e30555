"""Lapse alerts over several batches, with late lines and restarts. All lines are made up for the test."""

from decimal import Decimal

from aislelens.streaming import lapses
from tests.conftest import raw_ddl


def add_lines(spark, folder, visits):
    one = Decimal("1.00")
    rows = [(household, i, day, 1, 1, one, 1, None, 1, 1, None, None) for i, (household, day) in enumerate(visits)]
    spark.createDataFrame(rows, raw_ddl("transaction_data")).coalesce(1).write.mode("append").parquet(folder)


def test_alerts_are_raised_once_and_corrected_by_late_lines(spark, tmp_path):
    source, out = f"{tmp_path}/lines", f"{tmp_path}/out"
    seen = []
    for visits in ([(1, 1), (1, 5), (1, 5), (2, 9)], [(2, 10)], [(1, 20), (1, 22), (2, 40)], [(1, 7)], [(3, 41)]):
        add_lines(spark, source, visits)
        lapses.start_lapse_alerts(spark, source, out)
        lapses.start_lapse_alerts(spark, source, out)
        seen.append(sorted(tuple(r) for r in lapses.lapse_alerts(spark, out).collect()))
    assert seen == [
        [],
        [(1, 5, 4, 10, None)],  # Raised without a new line of the household.
        [(1, 5, 4, 10, 20), (1, 22, 15, 38, None), (2, 10, 1, 12, 40)],
        [(1, 7, 4, 12, 20), (1, 22, 13, 36, None), (2, 10, 1, 12, 40)],  # Day 7 was late.
        [(1, 7, 4, 12, 20), (1, 22, 13, 36, None), (2, 10, 1, 12, 40)]]
    raised = [(r.household_key, r.alert_day) for r in lapses.raised_alerts(spark, out).collect()]
    assert sorted(raised) == [(1, 10), (1, 12), (1, 36), (1, 38), (2, 12)]
