"""One current row per respondent from repeated exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsift.schema import CLEANED_COLUMNS

def _epoch():
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))


def _us(col):
    return F.timestamp_diff("MICROSECOND", _epoch(), col)


def with_file_order(cleaned: DataFrame, export_files: DataFrame) -> DataFrame:
    """Attach each row's file download time (microseconds) for ordering files."""
    files = export_files.select("file_id", _us(F.col("downloaded_at")).alias("_downloaded_us"))
    return cleaned.join(files, "file_id", "left")


def latest_first() -> list[Column]:
    """Order of candidate rows: later file, larger file id, later end, larger comments.

    The remaining columns break any last tie so the choice never depends on
    row order. NULLs come last.
    """
    first = ["_downloaded_us", "file_id", "end_date", "comment_further_comments", "comment_why_you_came"]
    others = [c for c in CLEANED_COLUMNS if c != "respondent_id" and c not in first]
    return [F.col(c).desc_nulls_last() for c in (*first, *others)]


def latest_per_respondent(ordered: DataFrame) -> DataFrame:
    """Reduce rows carrying ``_downloaded_us`` to the winning row per respondent.

    Only the first row of a rank is asked for, so Spark drops the others of
    each task before the shuffle: a respondent exported many times never
    gathers in one place, and every row is sent once, without a copy as key.
    """
    rank = F.row_number().over(Window.partitionBy("respondent_id").orderBy(*latest_first()))
    return ordered.withColumn("_rank", rank).where(F.col("_rank") == 1).select(*CLEANED_COLUMNS)


def merge_latest(current: DataFrame, incoming: DataFrame, export_files: DataFrame) -> DataFrame:
    """Merge new cleaned rows into a one-row-per-respondent table; re-applying a file is harmless."""
    rows = current.select(*CLEANED_COLUMNS).unionByName(incoming.select(*CLEANED_COLUMNS))
    return latest_per_respondent(with_file_order(rows, export_files))


def repeated_respondents(cleaned: DataFrame) -> DataFrame:
    """Respondents with two or more rows: lines, distinct files and distinct versions.

    Versions compare all columns except file_id, NULL equal to NULL. Ids on
    two or more lines are found first, so the distinct counts, which Spark
    plans as partial aggregations on (respondent, value), see only their rows
    and a hash in place of each version.
    """
    others = [c for c in CLEANED_COLUMNS if c not in ("respondent_id", "file_id")]
    repeated = cleaned.groupBy("respondent_id").agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") >= 2)
    version = F.sha2(F.to_json(F.struct(*others)), 256)
    rows = cleaned.select("respondent_id", "file_id", version.alias("version")).join(
        repeated.select("respondent_id"), "respondent_id", "left_semi")
    return rows.groupBy("respondent_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("file_id").alias("files"),
        F.count_distinct("version").alias("versions"),
    )
