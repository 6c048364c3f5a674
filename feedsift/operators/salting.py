"""Joining rows with a very common key to a table that has each key once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16


def salted_lookup(rows: DataFrame, lookup: DataFrame, on: str, spread: Column, how: str = "inner") -> DataFrame:
    """``rows`` joined to ``lookup`` on ``on``, each key dealt over ``SALTS`` tasks.

    ``lookup`` must be unique on ``on``; it is repeated once per salt, while
    the rows of a hot key are divided by the hash of ``spread`` (a column
    that differs between them). Rows with a NULL key match nothing.
    """
    salt = F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int")
    dealt = lookup.withColumn("_salt", F.explode(F.array(*[F.lit(i) for i in range(SALTS)])))
    return rows.withColumn("_salt", salt).join(dealt, [on, "_salt"], how).drop("_salt")
