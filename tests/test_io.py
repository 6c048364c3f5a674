"""Round trips through storage and delimited text."""

import glob

import pytest

from feedsift.sources.delimited import read_delimited, write_delimited, write_quoted
from feedsift.sources.downloads import read_downloads
from feedsift.sources.export import MissingColumnsError
from feedsift.sources.store import load_table, store_table

# Made-up answers for the test, with the characters exports mangle most often.
TRICKY = [
    ("1", 'He said "no", then left', "line one\nline two", "  padded  "),
    ("2", "back\\slash, comma", "crlf\r\nhere", "ünïcödé ✓ – “curly”"),
    ("3", None, "", "none"),
]


def tricky_df(spark):
    return spark.createDataFrame(TRICKY, "respondent_id string, a string, b string, c string")


def test_delimited_round_trip(spark, scratch):
    df = tricky_df(spark)
    write_delimited(df, f"{scratch}/out")
    back = read_delimited(spark, f"{scratch}/out", df.columns)
    want = {tuple(None if v == "" else v for v in row) for row in TRICKY}
    assert {tuple(r) for r in back.collect()} == want


def test_quote_all_quotes_every_field(spark, scratch):
    write_quoted(tricky_df(spark).where("respondent_id = '1'"), f"{scratch}/q")
    texts = [open(p, encoding="utf-8").read() for p in glob.glob(f"{scratch}/q/part-*")]
    text = next(t for t in texts if '"1"' in t)
    header, first = text.split("\n", 1)
    assert header == '"respondent_id","a","b","c"'
    assert first.startswith('"1","He said ""no"", then left","line one\nline two","  padded  "')


def test_quoted_text_keeps_null_and_empty_apart(spark, scratch):
    df = tricky_df(spark).repartition(3)
    write_quoted(df, f"{scratch}/n")
    back = read_delimited(spark, f"{scratch}/n", df.columns, keep_empty=True)
    assert sorted(map(tuple, back.collect())) == sorted(TRICKY)


def test_zone_less_times_are_written_as_they_are(spark, scratch):
    # The clocks in London skip from 01:00 to 02:00 on this day.
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ '2026-03-29 01:30:00' AS start_date")
        write_delimited(df, f"{scratch}/z")
        assert read_delimited(spark, f"{scratch}/z", df.columns).first()[0] == "2026-03-29 01:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_write_twice_keeps_one_copy(spark, scratch):
    df = tricky_df(spark)
    store_table(df, f"{scratch}/t")
    store_table(df, f"{scratch}/t")
    back = load_table(spark, f"{scratch}/t")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(TRICKY, key=str)


def test_csv_export_reading(spark, scratch):
    path = f"{scratch}/export.csv"
    header = ("UserID,file_id,Started,Ended,Status,Link,cat_reason,cat_device,comment_why_you_came,"
              "comment_where_for_help,comment_other_where_for_help,comment_further_comments,Q1. comment\n")
    line = '12.0,7,05/03/2026 14:02:51,,Completed,https://a.example/x,Other,Mobile," a, ""b""\nc ",,,none,extra\n'
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(header + line)
    df = read_downloads(spark, path)
    row = df.collect()[0]
    assert row["UserID"] == "12.0" and row["file_id"] == 7
    assert row["comment_why_you_came"] == ' a, "b"\nc '
    assert row["Q1. comment"] == "extra"


def test_missing_required_column_fails_before_rows(spark, scratch):
    path = f"{scratch}/bad.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("UserID,file_id,Started\n1,2,x\n")
    with pytest.raises(MissingColumnsError, match="Ended"):
        read_downloads(spark, path)
