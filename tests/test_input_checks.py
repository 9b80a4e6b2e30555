"""The input checks group equal rows in bounded memory and count them right."""

from aislelens.operators import quality
from aislelens.sources.tables import RetailTables


def test_equal_rows_are_grouped_after_the_shuffle_only(spark, make_base):
    # Household, basket, day, product, quantity, sales, store, retail discount, time, week, coupon and match discount.
    line = (1, 1, 1, 1, 1, None, 1, None, 1, 1, None, None)
    base = make_base({"transaction_data": [line] * 3 + [(2, *line[1:]), (None, *line[1:])]})
    raw = RetailTables(spark, base).raw("transaction_data")
    checks = quality._row_checks("transaction_data", raw)
    assert {r.check_name: r["count"] for r in checks.collect()} == {"rows": 5, "repeated_rows": 2, "null_keys": 1}
    plan = checks._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert "HashAggregate" not in plan[plan.index("hashpartitioning"):]
