"""Dealing rows over shards by jump consistent hashing.

A key walks through the bucket numbers in random jumps (Lamping and Veach,
"A Fast, Minimal Memory, Consistent Hash Algorithm", 2014): from bucket b
the next is floor((b + 1) / r) with r uniform in (0, 1] and drawn from the
key. The last bucket below the number of shards is the key's shard. No
table of shards is kept, and with one more shard a key either stays or
moves to the new one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.llm.order import running_start, written_start
from feedsift.sources.workspace import Stages

#: A key stops after so many jumps. It takes about ln(shards), so this
#: is never reached in practice, and keys that stop stay consistent.
MAX_JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0, of ``key`` among ``shards``. NULL keys share one shard."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    hashed = F.xxhash64(key)

    def jump(state: Column, _: Column) -> Column:
        at, nxt = state["at"], state["next"]
        draw = (F.shiftrightunsigned(F.xxhash64(hashed, nxt), 11) + 1) / F.lit(2.0**53)
        landed = F.floor(F.least((nxt + 1) / draw, F.lit(2.0**40))).cast("bigint")
        go = nxt < shards
        return F.struct(F.when(go, nxt).otherwise(at).alias("at"), F.when(go, landed).otherwise(nxt).alias("next"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit(0).cast("bigint").alias("next"))
    steps = F.array(*[F.lit(i) for i in range(min(shards, MAX_JUMPS))])
    return F.aggregate(steps, start, jump, lambda state: state["at"].cast("int"))


def assign_shards(df: DataFrame, key: str, shards: int) -> DataFrame:
    """``df`` plus ``shard`` and ``grown_shard``, the shard with one shard more.

    Input columns of these names are replaced. Repeated keys share a shard.
    """
    return df.withColumns({"shard": jump_shard(F.col(key), shards), "grown_shard": jump_shard(F.col(key), shards + 1)})


def number_slots(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` with ``shard`` plus ``slot``, the row's place in its shard from 0 without gaps.

    ``order`` names the columns that tell rows apart.
    """
    return running_start(df, "shard", order, None, "slot")


def number_slots_as_written(df: DataFrame) -> DataFrame:
    """Like ``number_slots`` for rows read from Parquet, in the order in which they were written."""
    return written_start(df, "shard", "slot")


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) of every document.

    ``size`` is the UTF-8 length plus 8, the bytes a document takes in a
    shard file with its length in front; NULL text has length 0. The law
    ``key`` says that only doc_id and the number of shards decide. Texts are
    read once, to store their sizes and checksums.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = docs.select("doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    stored = Stages(docs.sparkSession, "shards").store(assign_shards(narrow, "doc_id", shards), "sizes")
    placed = number_slots(stored, ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
