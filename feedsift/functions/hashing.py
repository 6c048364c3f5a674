"""Reproducible hash-based selection of rows.

Selections depend only on a salt and the row's key, never on row order or
partitioning, so reruns and restarts pick the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix32(salt: str, key: Column) -> Column:
    """First 8 hex digits of md5('<salt>:<key>') as an unsigned integer."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def md5_below(salt: str, key: Column, share: float) -> Column:
    """True for roughly ``share`` of keys: the md5 prefix is below floor(share * 2^32)."""
    import math

    return md5_prefix32(salt, key) < F.lit(math.floor(share * 2**32))
