"""Validation and cleaning of raw export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.functions.values import clean_comment, parse_export_time, parse_id
from feedsift.schema import COMMENT_COLUMNS, RESPONSE_COLUMNS

ACCEPTED_HEADER_ROWS = 1
WRONG_HEADER_ROWS = 2


def normalize_ids(raw: DataFrame, key: str = "UserID") -> DataFrame:
    """Each raw line's text id beside its parsed 64-bit id (NULL when unparseable)."""
    return raw.select(F.col(key), parse_id(F.col(key)).alias("respondent_id"))


def with_parsed_id(raw: DataFrame, key: str = "UserID", name: str = "respondent_id") -> DataFrame:
    return raw.withColumn(name, parse_id(F.col(key)))


def clean_responses(raw: DataFrame, keep=()) -> DataFrame:
    """Map raw export columns to the cleaned schema; lines with unparseable ids are left out.

    Dates become zone-less timestamps (NULL when not a real time) and each
    comment is trimmed, with NULL or empty answers written as 'none'.
    ``keep`` names further columns that pass through unchanged.
    """
    rid = parse_id(F.col("UserID"))
    return raw.where(rid.isNotNull()).select(
        rid.alias("respondent_id"),
        F.col("file_id"),
        parse_export_time(F.col("Started")).alias("start_date"),
        parse_export_time(F.col("Ended")).alias("end_date"),
        F.col("Status").alias("status"),
        F.col("Link").alias("full_url"),
        F.col("cat_reason"),
        F.col("cat_device"),
        *[clean_comment(F.col(c)).alias(c) for c in COMMENT_COLUMNS],
        *keep,
    ).select(*RESPONSE_COLUMNS, *keep)


def accepted_files(export_files: DataFrame) -> DataFrame:
    """Export files exported in the proper format (one heading row)."""
    return export_files.where(F.col("header_rows") == ACCEPTED_HEADER_ROWS).select("file_id")


def accepted_lines(raw: DataFrame, export_files: DataFrame) -> DataFrame:
    """Raw lines from properly formatted files whose id parses; columns unchanged."""
    return raw.join(accepted_files(export_files), "file_id", "left_semi").where(
        parse_id(F.col("UserID")).isNotNull()
    ).select(*raw.columns)


def line_rejection_reason(raw: DataFrame, export_files: DataFrame) -> DataFrame:
    """Every raw line with ``reason``: 'bad_file', 'bad_id' or NULL when accepted."""
    files = export_files.select("file_id", F.col("header_rows").alias("file_header_rows"))
    joined = raw.join(files, "file_id", "left")
    reason = (
        F.when(
            F.col("file_header_rows").isNull() | (F.col("file_header_rows") != ACCEPTED_HEADER_ROWS),
            F.lit("bad_file"),
        )
        .when(parse_id(F.col("UserID")).isNull(), F.lit("bad_id"))
    )
    return joined.select(*raw.columns, reason.alias("reason"))


def quarantine_invalid_lines(raw: DataFrame, export_files: DataFrame) -> DataFrame:
    """The raw lines validation rejects, all raw columns kept, with the first reason."""
    return line_rejection_reason(raw, export_files).where(F.col("reason").isNotNull())
