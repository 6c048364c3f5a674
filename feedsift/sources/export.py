"""Reading raw survey exports under a declared all-text schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedsift.schema import RAW_SCHEMA, REQUIRED_RAW_COLUMNS


class MissingColumnsError(ValueError):
    """Raised when an export lacks columns every job needs."""


def check_required(columns, required=REQUIRED_RAW_COLUMNS) -> None:
    missing = [c for c in required if c not in columns]
    if missing:
        raise MissingColumnsError(f"survey export lacks required column(s): {', '.join(missing)}")


def conform_export(df: DataFrame) -> DataFrame:
    """Cast the declared columns to their declared types, keep unknown ones.

    Declared columns come first in declared order; a declared optional
    column that is absent is added as NULL so downstream jobs see one shape.
    """
    check_required(df.columns)
    declared = []
    for field in RAW_SCHEMA.fields:
        if field.name in df.columns:
            declared.append(F.col(f"`{field.name}`").cast(field.dataType).alias(field.name))
        else:
            declared.append(F.lit(None).cast(field.dataType).alias(field.name))
    extra = [F.col(f"`{c}`") for c in df.columns if c not in RAW_SCHEMA.fieldNames()]
    return df.select(*declared, *extra)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the scan yields fewer splits.

    Exports often arrive as one file with one row group, which Spark reads
    as a single task; the per-row cleaning is CPU-bound, so a round-robin
    repartition pays for itself. Inputs with enough splits are left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_survey_export(spark: SparkSession, path: str) -> DataFrame:
    """Open a Parquet export, failing before any row is read if columns are missing."""
    df = spark.read.parquet(path)
    return spread(conform_export(df))
