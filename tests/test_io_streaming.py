"""Sources, sinks, streaming restarts and upserts, checked against batch results on built rows."""

import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from aislelens.plans.refresh import refresh_segments
from aislelens.sources.export import export_and_verify, read_back, write_table
from aislelens.sources.tables import select_by_name
from aislelens.streaming import jobs as streams
from tests.conftest import raw_ddl


def drop_file(spark, folder, name, rows, table="transaction_data"):
    """Write ``rows`` as one Parquet file ``name`` inside the watched ``folder``, as an extract would arrive."""
    staging = os.path.join(folder + "-staging", name)
    spark.createDataFrame(rows, raw_ddl(table)).coalesce(1).write.mode("overwrite").parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    shutil.copy(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


def write_lines(spark, folder, name, rows):
    drop_file(spark, folder, name, rows)


def rows_of(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up text with commas, quotes and a line break.
    df = spark.createDataFrame([(1, 'a, "quoted" value', Decimal("1.50")), (2, "two\nlines", None), (3, None, Decimal("-0.01"))],
                               "id bigint, text string, amount decimal(18,2)")
    back = export_and_verify(df, str(tmp_path / "out"), order=[F.col("id")])
    assert rows_of(back, ["id"]) == rows_of(df, ["id"])


def test_written_csv_reads_back_in_sort_order(spark, tmp_path):
    df = spark.range(0, 50).select((F.col("id") * 7 % 50).alias("v")).repartition(5)
    path = write_table(df, str(tmp_path / "sorted"), "csv", order=[F.col("v").desc()])
    back = read_back(spark, path, df.schema, "csv")
    assert [r.v for r in back.collect()] == list(range(49, -1, -1))


def test_select_by_name_ignores_case_order_and_extra_columns(spark):
    raw = spark.createDataFrame([(5, "x", 7, 3, Decimal("2.00"), 9)],
                                "day int, extra string, Basket_Id bigint, HOUSEHOLD_KEY bigint, "
                                "sales_value decimal(18,2), product_id bigint")
    typed = select_by_name(raw, "transaction_data", ["household_key", "basket_id", "day", "product_id",
                                                     "sales_value", "retail_disc"])
    assert typed.columns == ["household_key", "basket_id", "day", "product_id", "sales_value", "retail_disc"]
    assert tuple(typed.first()) == (3, 7, 5, 9, Decimal("2.00"), None)


def test_streaming_redemption_history_out_of_order(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    drop_file(spark, src, "a", [(1, 50, 7, 1), (1, 50, 7, 1)], "coupon_redempt")
    streams.start_redemption_pairs(spark, src, out)
    drop_file(spark, src, "b", [(1, 20, None, 2), (2, 30, None, 1)], "coupon_redempt")
    streams.start_redemption_pairs(spark, src, out)
    hist = {r.household_key: r for r in streams.household_redemption_history(spark, out).collect()}
    assert (hist[1].first_coupon_day, hist[1].last_coupon_day, hist[1].coupon_redemptions,
            hist[1].redeemed_campaigns, hist[1].coupon_user_flag) == (20, 50, 2, 2, True)
    assert hist[2].coupon_user_flag is False
    camp = {r.campaign: r for r in streams.campaign_redemptions(spark, out).collect()}
    assert (camp[1].redemptions, camp[1].coded_redemptions, camp[1].households) == (3, 2, 2)


def test_segment_refresh_writes_only_changes(spark, tmp_path):
    ddl = "household_key bigint, r_score int, f_score int, m_score int, rfm_code string, segment string"
    first = spark.createDataFrame([(1, 5, 5, 5, "555", "Champions"), (2, 1, 1, 1, "111", "Hibernating")], ddl)
    path = str(tmp_path / "segments")
    _, moved = refresh_segments(spark, first, path, epoch=0)
    assert moved.count() == 2
    second = spark.createDataFrame([(1, 5, 5, 5, "555", "Champions"), (2, 3, 4, 2, "342", "Loyal Customers"),
                                    (3, 1, 2, 1, "121", "Hibernating")], ddl)
    current, moved = refresh_segments(spark, second, path, epoch=1)
    assert rows_of(current, ["household_key"]) == rows_of(second, ["household_key"])
    written = spark.read.parquet(path).filter("epoch = 1")
    assert {r.household_key for r in written.collect()} == {2, 3}
    assert {(r.household_key, r.previous_segment, r.segment) for r in moved.collect()} == {
        (2, "Hibernating", "Loyal Customers"), (3, None, "Hibernating")}


def test_changelog_compaction_keeps_the_current_table(spark, tmp_path):
    from aislelens.sources.tables import struct_of
    from aislelens.streaming.changelog import Changelog

    schema = struct_of("k bigint, v bigint")
    log = Changelog(spark, str(tmp_path / "log"), ["k"], schema)
    batches = [[(1, 10), (2, 20)], [(2, 21), (3, 30)], [(1, 11)], [(4, 40), (3, 31)]]

    def state(upto):
        out = {}
        for rows in batches[:upto + 1]:
            out.update(dict(rows))
        return out

    for epoch, rows in enumerate(batches[:2]):
        log.write(spark.createDataFrame(rows, schema), epoch)
    log.compact(1)
    log.write(spark.createDataFrame(batches[1], schema), 1)  # a replayed batch after the snapshot
    for epoch, rows in enumerate(batches[2:], start=2):
        log.write(spark.createDataFrame(rows, schema), epoch)
    assert dict(tuple(r) for r in log.current().collect()) == state(3)
    assert dict(tuple(r) for r in log.current(before_epoch=3).collect()) == state(2)
    assert dict(tuple(r) for r in log.current(before_epoch=1).collect()) == state(0)


def test_written_text_keeps_blanks_and_tells_empty_from_null(spark, tmp_path):
    df = spark.createDataFrame([(1, " a "), (2, ""), (3, None), (4, 'x "y", z'), (5, "two\nlines")], "k int, v string")
    path = write_table(df, str(tmp_path / "text"), "csv", order=["k"])
    assert sorted(read_back(spark, path, df.schema).collect()) == sorted(df.collect())
