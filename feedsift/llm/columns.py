"""Keeping the columns of a table through steps that add columns of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_aside(df: DataFrame, *used: str) -> DataFrame:
    """``df`` with all columns but ``used`` under plain names, so that no step overwrites or trips over them."""
    return df.select(*[F.col(f"`{c}`").alias(c if c in used else f"_given_{k}") for k, c in enumerate(df.columns)])


def bring_back(df: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` of the table that was given to :func:`set_aside`, under their own names."""
    return df.select(*[F.col(f"_given_{k}" if f"_given_{k}" in df.columns else c).alias(c) for k, c in enumerate(columns)])
