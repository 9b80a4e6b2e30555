"""Helpers that compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ["transaction_data", "product", "hh_demographic", "campaign_desc", "campaign_table", "coupon",
          "coupon_redempt", "analyst_questions"]


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return 0.0 if v == 0 else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6g}" if isinstance(v, float) else str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff_results(spark_df, base: str, sql: str, max_report: int = 5) -> list[str]:
    """Differences between the Spark result and the DuckDB statement (empty when they agree)."""
    cols, expected = duckdb_rows(base, sql)
    problems = []
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in cols]:
        problems.append(f"columns differ: spark {spark_df.columns} vs sql {cols}")
        common = [c for c in spark_df.columns if c.lower() in {x.lower() for x in cols}]
        idx = [[x.lower() for x in cols].index(c.lower()) for c in common]
        expected = [tuple(r[i] for i in idx) for r in expected]
        spark_df = spark_df.select(*common)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    if len(got) != len(exp):
        problems.append(f"row count: spark {len(got)} vs sql {len(exp)}")
    bad = 0
    for g, e in zip(got, exp):
        if not all(_close(a, b) for a, b in zip(g, e)):
            problems.append(f"spark {g}\n      sql {e}")
            bad += 1
            if bad >= max_report:
                break
    return problems
