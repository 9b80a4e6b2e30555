"""Evidence tables from small hand-worked result tables. All figures are made up for the tests."""

import json

import pytest

from aislelens.operators import coupons, questions


def table(spark, columns, *rows):
    names, types = zip(*(c.split(":") for c in columns.split()))
    return spark.createDataFrame(list(rows), ", ".join(f"{n} {t}" for n, t in zip(names, types)))


def test_coupon_means_cover_all_households_and_rates_only_users(spark):
    means = [source for _, source in coupons.MEAN_COLUMNS]
    columns = ("segment:string coupon_user_flag:boolean post_30d_baskets:bigint post_60d_baskets:bigint post_90d_baskets:bigint "
               "full_price_after_coupon_flag:boolean deal_only_after_coupon_flag:boolean post_90d_incremental_vs_pre_90d:double "
               "subsidy_efficiency:double " + " ".join(f"{c}:double" for c in means))
    rows = [("A", True, 0, 1, 2, True, False, 10.0, 2.0, *[float(i) for i in range(8)]),
            ("A", True, 0, 0, 1, False, True, -4.0, 1.0, *[float(3 * i) for i in range(8)]),
            ("A", False, 5, 5, 5, False, False, 0.0, 0.0, *[float(2 * i) for i in range(8)]),
            ("B", True, 1, 1, 1, True, False, 1.0, 1.0, *[1.0] * 8)]
    a, b = coupons.coupon_segment_metrics(table(spark, columns, *rows)).orderBy("segment").collect()
    assert (a.households, a.coupon_households) == (3, 2)
    assert [a[name] for name, _ in coupons.MEAN_COLUMNS] == [2.0 * i for i in range(8)]
    assert (a.avg_post_90d_incremental_vs_pre_90d, a.total_post_90d_incremental_vs_pre_90d, a.avg_subsidy_efficiency) == (2, 6, 1)
    assert [a[f"post_{n}d_repeat_rate_among_coupon_users"] for n in (30, 60, 90)] == [0, 0.5, 1]
    assert (a.full_price_post_90d_rate_among_coupon_users, a.deal_only_after_coupon_rate) == (0.5, 0.5)
    assert (a.coupon_user_rate, a.coupon_user_share, b.coupon_user_share) == pytest.approx((2 / 3, 2 / 3, 1 / 3))
