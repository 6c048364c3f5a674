"""Numeric features for the ok-versus-rest classifier, and the hold-out split."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions.hashing import md5_below, md5_prefix32
from feedsift.schema import CATEGORY_COLUMNS, COMMENT_COLUMNS, COMMENT_SHORT, FEATURE_COLUMNS

# The 32 ASCII punctuation characters as a regex class: ! " # $ % & ' ( ) * + , - . /
# then : ; < = > ? @ then [ \ ] ^ _ ` then { | } ~
_PUNCT = r"[!-/:-@\[-`{-~]"
_UPPER = "[A-Z]"


def _share(col: Column, cls: str, length: Column) -> Column:
    hits = F.length(col) - F.length(F.regexp_replace(col, cls, ""))
    return F.coalesce(F.try_divide(hits.cast("double"), length.cast("double")), F.lit(0.0))


def comment_features(col_name: str) -> list[Column]:
    """Length in code points, share of A-Z and share of ASCII punctuation; 0 for 'none'."""
    c = F.col(col_name)
    short = COMMENT_SHORT[col_name]
    answered = c != "none"
    length = F.length(c)
    return [
        F.when(answered, length.cast("double")).otherwise(0.0).alias(f"{short}_len"),
        F.when(answered, _share(c, _UPPER, length)).otherwise(0.0).alias(f"{short}_upper"),
        F.when(answered, _share(c, _PUNCT, length)).otherwise(0.0).alias(f"{short}_punct"),
    ]


def time_features() -> list[Column]:
    """Start hour, ISO weekday and duration in whole seconds; -1 when missing."""
    start, end = F.col("start_date"), F.col("end_date")
    return [
        F.coalesce(F.hour(start).cast("double"), F.lit(-1.0)).alias("start_hour"),
        F.coalesce((F.weekday(start) + 1).cast("double"), F.lit(-1.0)).alias("start_weekday"),
        F.coalesce(F.timestamp_diff("SECOND", start, end).cast("double"), F.lit(-1.0)).alias("duration_s"),
    ]


def fit_category_index(train_rows: DataFrame) -> StringIndexerModel:
    """Learn category positions from training rows: ascending order, NULL/unseen at the end."""
    indexer = StringIndexer(
        inputCols=list(CATEGORY_COLUMNS.keys()),
        outputCols=list(CATEGORY_COLUMNS.values()),
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    )
    return indexer.fit(train_rows.select(*CATEGORY_COLUMNS.keys()))


def encode_features(rows: DataFrame, index: StringIndexerModel, keep=("respondent_id",)) -> DataFrame:
    """The model's numeric features for cleaned rows; ``keep`` columns pass through."""
    base = rows.select(
        *keep,
        *[f for c in COMMENT_COLUMNS for f in comment_features(c)],
        *time_features(),
        *[c for c in CATEGORY_COLUMNS if c not in keep],
    )
    indexed = index.transform(base)
    return indexed.select(*keep, *[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS])


def train_test_split(df: DataFrame, test_size: float = 0.2, seed: int = 42, key: str = "respondent_id") -> DataFrame:
    """Add ``is_test``: about ``test_size`` of keys, chosen by md5 of '<seed>:<key>'."""
    return df.withColumn("is_test", md5_below(str(seed), F.col(key), test_size))


def fold_of(key: Column, folds: int = 5, salt: str = "7") -> Column:
    """Cross-validation fold: md5 prefix of '<salt>:<key>' modulo ``folds``."""
    return (md5_prefix32(salt, key) % folds).cast("int")
