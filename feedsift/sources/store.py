"""Saving tables for later jobs without loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def store_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``, replacing a previous copy."""
    df.write.mode("overwrite").parquet(path)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
