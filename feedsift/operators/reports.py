"""Monitoring and data-quality aggregations over raw and cleaned responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsift.functions.values import comment_free, parse_export_time, parse_id, strip_ws
from feedsift.operators.cleaning import ACCEPTED_HEADER_ROWS, WRONG_HEADER_ROWS, with_parsed_id
from feedsift.schema import COMMENT_COLUMNS

LENGTH_BUCKETS = (1, 11, 51, 201, 1001, 5001)
# Unicode white space as Python's str.split() sees it: Java's \s, the Unicode
# separators, the four information separators and NEL.
_WHITE_RUN = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]+"


def _n():
    return F.count(F.lit(1))


def _free_count():
    return F.sum(comment_free().cast("bigint"))


def pages_missing_from_lookup(cleaned: DataFrame, content_pages: DataFrame) -> DataFrame:
    """Pages with responses that the content lookup does not list, with their load."""
    known = content_pages.select("page").distinct()
    missing = cleaned.where(F.col("page").isNotNull()).join(known, "page", "left_anti")
    return missing.groupBy("page").agg(_n().alias("responses"), F.count_distinct("respondent_id").alias("respondents"))


def comment_free_share_by_org(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("org").agg(_n().alias("responses"), _free_count().alias("comment_free")).withColumn(
        "share", F.col("comment_free") / F.col("responses")
    )


def daily_response_volume(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy(F.to_date("start_date").alias("day")).agg(
        _n().alias("lines"), F.count_distinct("respondent_id").alias("respondents"), _free_count().alias("comment_free")
    )


def top_pages_by_respondents(cleaned: DataFrame, lookup: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` pages with most distinct respondents (ties by page), with their metadata.

    A distributed top-k (take-ordered) on the per-page counts; only ``k``
    rows are ranked and joined.
    """
    counts = cleaned.where(F.col("page").isNotNull()).groupBy("page").agg(
        F.count_distinct("respondent_id").alias("respondents")
    )
    top = counts.orderBy(F.desc("respondents"), F.asc("page")).limit(k)
    ranked = top.withColumn("rank_no", F.row_number().over(Window.orderBy(F.desc("respondents"), F.asc("page"))))
    return ranked.join(lookup, "page", "left").select(
        F.col("rank_no").cast("int"), "page", "respondents", "section", "org"
    )


def completion_time_by_section(cleaned: DataFrame) -> DataFrame:
    """Exact median and upper quartile of completion seconds per section.

    ``percentile`` keeps one count per distinct duration, so its state grows
    with distinct values, not rows, and merges across partitions.
    """
    d = _durations(cleaned)
    return d.groupBy("section").agg(
        _n().alias("responses"),
        F.percentile(F.col("duration_s"), F.array(F.lit(0.5), F.lit(0.75))).alias("_q"),
    ).select("section", "responses", F.col("_q")[0].alias("median_s"), F.col("_q")[1].alias("p75_s"))


def _durations(cleaned: DataFrame) -> DataFrame:
    ok = F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("end_date") >= F.col("start_date"))
    return cleaned.where(ok).withColumn(
        "duration_s", F.timestamp_diff("SECOND", F.col("start_date"), F.col("end_date")).cast("double")
    )


def approx_duration_quantiles(cleaned: DataFrame, accuracy: int = 10000) -> DataFrame:
    d = _durations(cleaned)
    return d.groupBy("section").agg(
        _n().alias("responses"),
        F.percentile_approx(F.col("duration_s"), [0.5, 0.9], accuracy).alias("_q"),
    ).select("section", "responses", F.col("_q")[0].cast("double").alias("p50_s"),
             F.col("_q")[1].cast("double").alias("p90_s"))


def late_lines_by_file(cleaned: DataFrame, export_files: DataFrame) -> DataFrame:
    files = export_files.select("file_id", "window_start", "window_end")
    j = cleaned.join(files, "file_id")
    start = F.col("start_date")
    late = start < F.col("window_start")
    return j.groupBy("file_id").agg(
        _n().alias("lines"),
        F.sum(F.coalesce(late, F.lit(False)).cast("bigint")).alias("late"),
        F.sum(F.coalesce(start >= F.col("window_end"), F.lit(False)).cast("bigint")).alias("early"),
        F.sum(start.isNull().cast("bigint")).alias("undated"),
        F.max(F.when(late, F.timestamp_diff("SECOND", start, F.col("window_start")))).cast("bigint").alias(
            "max_lateness_s"),
    )


def unparseable_values_by_file(raw: DataFrame, export_files: DataFrame) -> DataFrame:
    """Per file: lines with bad ids, unreadable dates, blank ends, negative durations, no link."""
    started, ended = parse_export_time(F.col("Started")), parse_export_time(F.col("Ended"))
    staged = raw.select(
        "file_id",
        parse_id(F.col("UserID")).isNull().alias("bad_id"),
        (F.coalesce(strip_ws(F.col("Started")), F.lit("")) != "").alias("has_start"),
        (F.coalesce(strip_ws(F.col("Ended")), F.lit("")) != "").alias("has_end"),
        (F.coalesce(strip_ws(F.col("Link")), F.lit("")) != "").alias("has_link"),
        started.alias("s"),
        ended.alias("e"),
    )
    per_file = staged.groupBy("file_id").agg(
        _n().alias("lines"),
        F.sum(F.col("bad_id").cast("bigint")).alias("bad_id"),
        F.sum((F.col("has_start") & F.col("s").isNull()).cast("bigint")).alias("bad_start"),
        F.sum((F.col("has_end") & F.col("e").isNull()).cast("bigint")).alias("bad_end"),
        F.sum((~F.col("has_end")).cast("bigint")).alias("blank_end"),
        F.sum(F.coalesce(F.col("e") < F.col("s"), F.lit(False)).cast("bigint")).alias("negative"),
        F.sum((~F.col("has_link")).cast("bigint")).alias("no_link"),
    )
    files = export_files.select("file_id", "header_rows")
    return per_file.join(files, "file_id", "left").select(
        "file_id", F.col("header_rows").cast("int"), "lines", "bad_id", "bad_start", "bad_end", "blank_end",
        "negative", "no_link",
    )


def file_row_count_mismatch(raw: DataFrame, export_files: DataFrame) -> DataFrame:
    received = raw.groupBy("file_id").agg(_n().alias("received"))
    j = export_files.select("file_id", "rows_reported").join(received, "file_id", "left")
    got = F.coalesce(F.col("received"), F.lit(0).cast("bigint"))
    return j.select("file_id", "rows_reported", got.alias("received"), (got - F.col("rows_reported")).alias("difference"))


def _unpivot_comments(df: DataFrame, cols=COMMENT_COLUMNS) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    return df.select(F.explode(cells).alias("c")).select("c.column_name", "c.value")


def comment_length_histogram(responses: DataFrame, buckets=LENGTH_BUCKETS) -> DataFrame:
    cells = _unpivot_comments(responses).where(F.col("value") != "none")
    length = F.length("value")
    bucket = F.lit(None).cast("int")
    for b in buckets:
        bucket = F.when(length >= b, F.lit(b)).otherwise(bucket)
    return cells.where(length >= buckets[0]).groupBy("column_name", bucket.alias("bucket_from")).agg(_n().alias("n"))


def normalise_text(col) -> F.Column:
    """Lower-case, collapse white-space runs (NBSP, CR, LF included) to one space, trim."""
    return F.regexp_replace(F.regexp_replace(F.lower(col), _WHITE_RUN, " "), r"^ | $", "")


def repeated_comment_texts(responses: DataFrame, min_respondents: int = 3) -> DataFrame:
    answered = responses.where(F.col("comment_why_you_came") != "none")
    grouped = answered.groupBy(normalise_text(F.col("comment_why_you_came")).alias("text_norm")).agg(
        F.count_distinct("respondent_id").alias("respondents"), _n().alias("lines")
    )
    return grouped.where(F.col("respondents") >= min_respondents)


def share_within(df: DataFrame, group: str, count: str, name: str) -> DataFrame:
    """``count`` divided by its total within ``group`` (NULL group as its own)."""
    w = Window.partitionBy(group)
    return df.withColumn(name, F.col(count) / F.sum(count).over(w))


def reason_by_section(latest: DataFrame) -> DataFrame:
    counts = latest.groupBy("section", "cat_reason").agg(_n().alias("respondents"))
    return share_within(counts, "section", "respondents", "share_of_section")


def device_share_by_week(latest: DataFrame) -> DataFrame:
    dated = latest.where(F.col("start_date").isNotNull())
    week = F.to_date(F.date_trunc("week", F.col("start_date")))
    counts = dated.groupBy(week.alias("week_start"), "cat_device").agg(_n().alias("respondents"))
    return share_within(counts, "week_start", "respondents", "share")


def files_to_download_again(raw: DataFrame, export_files: DataFrame) -> DataFrame:
    """Files with two heading rows, with the respondents who wait for them.

    A respondent is missing if no accepted file has them, outdated if only
    accepted files downloaded earlier do.
    """
    order = F.struct(F.col("downloaded_at").alias("at"), F.col("file_id").alias("id"))
    files = export_files.select("file_id", "header_rows", order.alias("_order"))
    found = with_parsed_id(raw).where(F.col("respondent_id").isNotNull()).join(files, "file_id")
    per_file = found.groupBy("respondent_id", "file_id", "header_rows", "_order").agg(F.count(F.lit(1)).alias("_lines"))
    accepted = per_file.where(F.col("header_rows") == ACCEPTED_HEADER_ROWS).groupBy("respondent_id").agg(F.max("_order").alias("_newest"))
    waiting = per_file.where(F.col("header_rows") == WRONG_HEADER_ROWS).join(accepted, "respondent_id", "left").groupBy("file_id").agg(
        F.sum("_lines").alias("lines"), F.count_if(F.col("_newest").isNull()).alias("missing_respondents"),
        F.count_if(F.col("_newest") < F.col("_order")).alias("outdated_respondents"))
    counts = [F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("lines", "missing_respondents", "outdated_respondents")]
    return export_files.where(F.col("header_rows") == WRONG_HEADER_ROWS).join(waiting, "file_id", "left").select(
        "file_id", "file_name", "window_start", "window_end", *counts)
