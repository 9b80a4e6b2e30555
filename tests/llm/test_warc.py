"""WARC archives: exact round trips and shared payloads. All pages are made up for the tests."""

import gzip
import hashlib

import pytest

from aislelens.llm import warc

COLUMNS = "page_id bigint, url string, html string, headers int, digest int"
LONG = "<p>ü</p>" * 20


def pages(spark, rows):
    return spark.createDataFrame([(*r, 7, 7) for r in rows], COLUMNS)


def test_files_of_other_writers_come_back_byte_for_byte(spark, tmp_path):
    blocks = [b"", b"\xff\x00\r\n\r\nWARC/1.1\r\n\r\n", b"x" * 300, b"x" * 300, b"\r\n"]
    records = [b"WARC/1.0\r\nWARC-Type:  resource\r\nx-%d: \xc3\xa9\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n" % (i, len(b), b)
               for i, b in enumerate(blocks)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc").write_bytes(b"".join(records[:3]))
    (tmp_path / "in" / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[3:])))
    warc.store_records(warc.read_warc(spark, f"{tmp_path}/in"), f"{tmp_path}/store")
    restored = warc.restore_records(spark, f"{tmp_path}/store")
    assert sorted(bytes(r.headers + r.block) + b"\r\n\r\n" for r in restored.collect()) == sorted(records)
    assert spark.read.parquet(f"{tmp_path}/store/payloads").count() == 4
    warc.write_warc(restored, f"{tmp_path}/out")
    again = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "out").glob("*.gz"))
    assert all(r in again for r in records) and len(again) == sum(map(len, records))


def test_equal_long_payloads_are_stored_once_and_short_ones_are_no_revisits(spark, tmp_path):
    rows = [(3, "http://a/", LONG), (2, "http://b/\r\nX: y", LONG), (9, None, LONG), (4, "http://c/", "short"),
            (5, "http://d/", "short"), (6, "http://e/", None), (7, "http://f/", ""), (8, "", "é" * 50), (1, "", "é" * 49)]
    pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    assert got == {i: (len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(),
                       "revisit" if i in (3, 9) else "response", 2 if i in (3, 9) else None) for i, _, h in rows}


def test_a_changed_payload_and_a_cut_file_are_errors(spark, tmp_path):
    warc.store_records(warc.page_records(pages(spark, [(1, "u", "text")])), f"{tmp_path}/store")
    headers = spark.read.parquet(f"{tmp_path}/store/headers")
    headers.write.parquet(f"{tmp_path}/bad/headers")
    headers.selectExpr("digest", "cast('other' as binary) payload").write.parquet(f"{tmp_path}/bad/payloads")
    with pytest.raises(Exception, match="does not match its digest"):
        warc.restore_records(spark, f"{tmp_path}/bad").collect()
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc")
    with pytest.raises(Exception, match="ends after 3 of 9 bytes"):
        warc.read_warc(spark, f"{tmp_path}/cut.warc").collect()


def test_odd_rows_and_empty_tables(spark, tmp_path):
    rows = [(None, None, None), (None, "u", LONG), (1, "u", LONG), (1, "u", LONG), (2, "u", LONG)]
    got = warc.page_records(pages(spark, rows)).select(warc.header_field("WARC-Type").alias("type")).collect()
    assert sorted(r.type for r in got) == ["response"] * 4 + ["revisit"]
    pages(spark, rows).limit(0).write.parquet(f"{tmp_path}/pages.parquet")
    assert warc.archived_pages(spark, str(tmp_path)).count() == 0
