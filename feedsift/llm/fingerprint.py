"""Document fingerprints that add up.

Every paragraph (line) is hashed to a wide vector, and a document's
fingerprint is the sum of the vectors of its paragraphs, each component
modulo a power of two. So the order of paragraphs does not matter, and a
paragraph is inserted or deleted by adding or subtracting its vector
(homomorphic hashing of multisets: Clarke et al., ASIACRYPT 2003; Bellare
and Micciancio, EUROCRYPT 1997).

The vector has two parts. The first, 8 components modulo 2^64, comes from a
cryptographic hash: equal sums mean equal paragraphs. The second, 128
components modulo 2^32, is a sketch of the paragraph: each run of 12 bytes
adds +1 or -1 to one component. The cosine of two such sums estimates how
much text two documents share.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

EXACT, SKETCH, RUN = 8, 128, 12
_BYTES = EXACT * 8 + SKETCH * 4


def paragraph_sum(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The two parts of the fingerprint. NULL and empty text have no paragraphs: all zeros."""
    raw = (text or "").encode("utf-8", "replace")
    if not raw:
        return np.zeros(EXACT, dtype="<u8"), np.zeros(SKETCH, dtype="<i4")
    digests = b"".join(blake2b(p).digest() for p in raw.split(b"\n"))
    exact = np.frombuffer(digests, dtype="<u8").reshape(-1, EXACT).sum(axis=0, dtype="<u8")
    return exact, _sketch(raw)


def _sketch(raw: bytes) -> np.ndarray:
    runs = len(raw) - RUN + 1
    if runs < 1:
        return np.zeros(SKETCH, dtype="<i4")
    head = np.ndarray(runs, dtype="<u8", buffer=raw, strides=(1,))
    tail = np.ndarray(runs, dtype="<u4", buffer=raw, offset=8, strides=(1,))
    mixed = head * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed += tail
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    slot = (mixed >> np.uint64(56)).astype(np.int64)
    breaks = np.flatnonzero(np.frombuffer(raw, dtype=np.uint8) == 10)
    for back in range(RUN if len(breaks) else 0):  # runs across a line break belong to no paragraph
        across = breaks - back
        slot[across[(across >= 0) & (across < runs)]] = 2 * SKETCH
    counts = np.bincount(slot, minlength=2 * SKETCH + 1)[:2 * SKETCH]
    return (counts[:SKETCH] - counts[SKETCH:]).astype("<i4")


def encode(exact: np.ndarray, sketch: np.ndarray) -> str:
    return (exact.astype("<u8").tobytes() + sketch.astype("<i4").tobytes()).hex()


def decode(fingerprints: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Both parts of many fingerprints, one row each."""
    raw = np.frombuffer(bytes.fromhex("".join(fingerprints)), dtype=np.uint8).reshape(-1, _BYTES)
    return raw[:, :EXACT * 8].copy().view("<u8"), raw[:, EXACT * 8:].copy().view("<i4")


def combine(one: str, other: str, sign: int = 1) -> str:
    """The fingerprint after inserting (``sign`` 1) or deleting (-1) the paragraphs of ``other``."""
    exact, sketch = decode(pd.Series([one, other]))
    if sign == 1:
        return encode(exact[0] + exact[1], sketch[0] + sketch[1])
    return encode(exact[0] - exact[1], sketch[0] - sketch[1])


@F.pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """Hex fingerprint of a text column; never NULL."""
    return pd.Series([encode(*paragraph_sum(t)) for t in text], dtype=object)


def likeness(one: pd.Series, other: pd.Series) -> np.ndarray:
    """0 to 1: 1 for equal fingerprints, else the estimated cosine of what the texts share."""
    (exact_a, a), (exact_b, b) = decode(one), decode(other)
    a, b = a.astype(np.float64), b.astype(np.float64)
    norms = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    cosine = np.divide((a * b).sum(axis=1), norms, out=np.zeros(len(a)), where=norms > 0).clip(0, 1)
    return np.where((exact_a == exact_b).all(axis=1) & (a == b).all(axis=1), 1.0, cosine)


def compare_texts(df: DataFrame, text: str, others: list[str]) -> DataFrame:
    """``df`` plus fingerprint, and for each other text column X, X_fingerprint and near_X.

    near_X is the likeness of the two fingerprints. Input columns named
    like the added ones are replaced.
    """
    added = ["fingerprint", *[f"{o}_fingerprint" for o in others], *[f"near_{o}" for o in others]]
    kinds = [StringType()] * (1 + len(others)) + [DoubleType()] * len(others)

    def compare(*texts: pd.Series) -> pd.DataFrame:
        prints = [pd.Series([encode(*paragraph_sum(t)) for t in column], dtype=object) for column in texts]
        return pd.DataFrame(dict(zip(added, [*prints, *[likeness(prints[0], p) for p in prints[1:]]])))

    schema = StructType([StructField(name, kind) for name, kind in zip(added, kinds)])
    compared = df.withColumn("_compared", F.pandas_udf(compare, schema)(text, *others))
    return compared.select(*[c for c in df.columns if c not in added], "_compared.*")
