"""Order-insensitive comparison of result rows."""

from __future__ import annotations

import datetime
import decimal
from collections import Counter

import duckdb

from feedsift.schema import RAW_COLUMNS, RAW_SCHEMA

TABLES = ("survey_export", "export_files", "content_pages", "manual_codes", "legacy_codes", "url_rules")


def norm_value(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def norm_rows(rows) -> Counter:
    return Counter(repr(tuple(norm_value(v) for v in r)) for r in rows)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(spark_df, folder: str, sql: str) -> None:
    cols, expected = duckdb_rows(folder, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = norm_rows(tuple(r) for r in spark_df.collect())
    want = norm_rows(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"


def write_survey(spark, folder, lines, file_ids):
    """Small survey tables under ``folder``: the given export lines (dicts) and one well-formed export file per id, in order."""
    rows = [tuple(line.get(c) for c in RAW_COLUMNS) for line in lines]
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(f"{folder}/survey_export.parquet")
    files = spark.createDataFrame([(f, n) for n, f in enumerate(file_ids)], "file_id bigint, n int")
    files.selectExpr("file_id", "1 AS header_rows", "timestamp_ntz'2026-01-01' + make_interval(0, 0, 0, n) AS downloaded_at").write.parquet(
        f"{folder}/export_files.parquet")
    spark.sql("SELECT '/a' AS page, 'help' AS section, 'office' AS org, timestamp_ntz'2026-01-01' AS updated_at").write.parquet(
        f"{folder}/content_pages.parquet")
    spark.sql("SELECT 1 AS rule_id, '/old' AS match_prefix, '/a' AS replacement").write.parquet(f"{folder}/url_rules.parquet")
