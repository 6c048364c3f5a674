"""Rule-based triage: comment-free responses, targets and the merge back onto raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.functions.values import comment_free, parse_id
from feedsift.schema import URL_COLUMNS

TARGET_NONE = "none"
TARGET_OK = "ok"
TARGET_OPEN = ""


def no_comment_ids(responses: DataFrame) -> DataFrame:
    """Distinct ids of rows whose four cleaned comments are all exactly 'none'."""
    return responses.where(comment_free()).select("respondent_id").distinct()


def commented_responses(responses: DataFrame) -> DataFrame:
    """Rows with some free text; together with the comment-free rows they cover every row once."""
    return responses.where(~comment_free())


def comment_columns(df: DataFrame, key: str = "UserID") -> DataFrame:
    """Columns whose name contains 'comment' (case-sensitive), in table order, then the key."""
    picked = [c for c in df.columns if "comment" in c and c != key]
    return df.select(*[F.col(f"`{c}`") for c in picked], F.col(f"`{key}`"))


def response_urls(cleaned: DataFrame) -> DataFrame:
    """Id, dates and page metadata of every cleaned row, comment-free rows included."""
    return cleaned.select(*URL_COLUMNS)


def rule_target(cleaned: DataFrame) -> DataFrame:
    """Add ``target``: 'none' for comment-free rows, else ''."""
    return cleaned.withColumn(
        "target", F.when(comment_free(), F.lit(TARGET_NONE)).otherwise(F.lit(TARGET_OPEN))
    )


def _join_known_ids(lines: DataFrame, table: DataFrame, left: str, right: str) -> DataFrame:
    """Left join of ``lines`` on an id; lines without one match nothing and bypass the join.

    In the join they would all meet in the task of the NULL key.
    """
    known = lines.where(F.col(left).isNotNull())
    joined = known.join(table, known[left] == table[right], "left")
    return joined.unionByName(lines.where(F.col(left).isNull()), allowMissingColumns=True)


def assign_target(raw: DataFrame, none_ids: DataFrame, ok_ids: DataFrame, key: str = "UserID") -> DataFrame:
    """Mark raw lines 'none' or 'ok' from two id lists, 'none' winning, '' otherwise.

    The lists are reduced to one priority per id before the left join, so a
    repeated id never adds rows.
    """
    tagged = none_ids.select("respondent_id", F.lit(2).alias("_p")).unionByName(
        ok_ids.select("respondent_id", F.lit(1).alias("_p"))
    )
    best = tagged.groupBy(F.col("respondent_id").alias("_id")).agg(F.max("_p").alias("_p"))
    lines = raw.select(key, "file_id", parse_id(F.col(key)).alias("respondent_id"))
    target = (
        F.when(F.col("_p") == 2, F.lit(TARGET_NONE))
        .when(F.col("_p") == 1, F.lit(TARGET_OK))
        .otherwise(F.lit(TARGET_OPEN))
    )
    joined = _join_known_ids(lines, best, "respondent_id", "_id")
    return joined.select(key, "file_id", "respondent_id", target.alias("target"))


def merge_with_indicator(raw: DataFrame, urls: DataFrame, key: str = "UserID") -> DataFrame:
    """Left-join raw lines to cleaned URL rows on the parsed id, keeping both keys.

    ``merge_status`` is 'both' when a right row matched, else 'left_only'.
    """
    left = raw.select(key, "file_id", parse_id(F.col(key)).alias("_left_id"))
    right = urls.select(*URL_COLUMNS).withColumn("_matched", F.lit(True))
    joined = _join_known_ids(left, right, "_left_id", "respondent_id")
    status = F.when(F.col("_matched"), F.lit("both")).otherwise(F.lit("left_only"))
    return joined.select(key, "file_id", *URL_COLUMNS, status.alias("merge_status"))


def raw_in_classified(raw: DataFrame, classified: DataFrame, key: str = "UserID") -> DataFrame:
    """Raw lines whose parsed id occurs in the classified table, each at most once."""
    ids = classified.select(F.col("respondent_id").alias("_cid"))
    return raw.join(ids, parse_id(raw[key]) == ids["_cid"], "left_semi")


def predicted_ok_ids(scored: DataFrame) -> DataFrame:
    """Distinct ids the model predicts as ok."""
    return scored.where(F.col("prediction") == 1).select("respondent_id").distinct()


def auto_coded_ids(none_ids: DataFrame, ok_ids: DataFrame) -> DataFrame:
    """Ids settled without a person, tagged with their source; an id in both lists appears twice."""
    return none_ids.select("respondent_id", F.lit(TARGET_NONE).alias("source")).unionByName(
        ok_ids.select("respondent_id", F.lit(TARGET_OK).alias("source"))
    )


def value_counts(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """Frequency of each non-NULL value of ``col``."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
