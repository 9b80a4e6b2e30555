"""CSV extracts keep every character, and wrong ones stop the load. The product texts are made up for the test."""

import csv

import pytest

from aislelens.sources.extracts import load_extracts, read_extract

NAMES = ["CURR_SIZE_OF_PRODUCT", "Product_Id", "brand", "DEPARTMENT", "extra", "manufacturer", "COMMODITY_DESC",
         "SUB_COMMODITY_DESC"]
TEXTS = [" both ends ", "a,b", 'say "hi"', "back\\slash", 'end\\"', "two\nlines", "two\r\nlines", "cr\ronly", "NA", "null", "None", "  ",
         "ü🛒  ﻿", "'", '"', '""', "#no comment", "\t", "\\", "\\N", "\u0001", "x" * 100_000]


def write(path, names, rows):
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f, lineterminator="\n").writerows([names, *rows])


def test_every_text_survives_and_columns_are_counted(spark, tmp_path):
    rows = [[t, i, "B", "", "x", 7, "C" if i % 2 else "c", t] for i, t in enumerate(TEXTS)] + [["", 1, "B", "", "", "", "", ""]]
    write(tmp_path / "product.csv", NAMES, rows)
    profile = load_extracts(spark, str(tmp_path), f"{tmp_path}/typed", ["product"]).collect()
    stored = spark.read.parquet(f"{tmp_path}/typed/product.parquet")
    assert sorted((r.PRODUCT_ID, r.CURR_SIZE_OF_PRODUCT or "") for r in stored.collect()) == sorted(
        [*enumerate(TEXTS), (1, "")])
    n = len(TEXTS)
    assert {tuple(r)[1:] for r in profile} == {
        ("PRODUCT_ID", n + 1, 0, n), ("MANUFACTURER", n + 1, 1, 1), ("DEPARTMENT", n + 1, n + 1, 0), ("BRAND", n + 1, 0, 1),
        ("COMMODITY_DESC", n + 1, 1, 2), ("SUB_COMMODITY_DESC", n + 1, 1, n), ("CURR_SIZE_OF_PRODUCT", n + 1, 1, n)}


def test_missing_doubled_and_mistyped_columns_stop_the_load(spark, tmp_path):
    write(tmp_path / "a.csv", ["CAMPAIGN", "COUPON_UPC"], [[1, 2]])
    with pytest.raises(ValueError, match="coupon: no column named PRODUCT_ID"):
        read_extract(spark, f"{tmp_path}/a.csv", "coupon")
    write(tmp_path / "b.csv", ["CAMPAIGN", "campaign ", "COUPON_UPC", "PRODUCT_ID"], [[1, 1, 2, 3]])
    with pytest.raises(ValueError, match="2 columns named CAMPAIGN"):
        read_extract(spark, f"{tmp_path}/b.csv", "coupon")
    write(tmp_path / "c.csv", ["CAMPAIGN", "COUPON_UPC", "PRODUCT_ID"], [[1, "two", 3]])
    with pytest.raises(Exception, match="coupon.COUPON_UPC holds no bigint: two"):
        read_extract(spark, f"{tmp_path}/c.csv", "coupon").collect()
    folder = tmp_path / "d.csv"
    folder.mkdir()
    write(folder / "1.csv", ["CAMPAIGN", "COUPON_UPC", "PRODUCT_ID"], [[1, 2, 3]])
    write(folder / "2.csv", ["COUPON_UPC", "CAMPAIGN", "PRODUCT_ID"], [[2, 1, 3]])
    with pytest.raises(Exception, match="(?i)header"):
        read_extract(spark, str(folder), "coupon").collect()
