"""Turns raw documents into a sharded training corpus, stage by stage.

Every stage takes (spark, docs, folder), with the tables of the corpus in
``folder``, and returns the documents it keeps, with the columns of docs.
The last one adds the shard of each document and its place in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.llm import decontaminate, language, mixing, neardup, sharding
from feedsift.llm.columns import bring_back, set_aside
from feedsift.sources.workspace import Stages


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language; label the others by their text.

    A label that is there already stays only where the text hardly tells two languages apart.
    """
    texts = set_aside(docs, "doc_id", "text", "lang")
    known = language.identify(texts, language.reference_samples(docs)).where(F.col("lang_pred") != language.UNKNOWN)
    given = F.when(F.col("score") < language.NEARLY_TIED, F.col("lang"))
    return bring_back(known.withColumn("lang", F.coalesce(given, "lang_pred")), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return neardup.remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents by the target weights of their sources, repeats included, in training order."""
    planned = mixing.plan_mix(set_aside(docs, "doc_id", "text", "source"))
    return bring_back(mixing.arrange(planned), docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its shard and its place there; each shard keeps the training order of the stored mix."""
    return sharding.number_slots_as_written(sharding.assign_shards(docs, "doc_id", 24)).drop("grown_shard")


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each reads what the one before has written."""
    docs, stages = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"), Stages(spark, "corpus")
    for name, stage in STAGES:
        docs = stages.store(stage(spark, docs, folder), name)
    return docs
