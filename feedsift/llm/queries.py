"""The corpus jobs over one folder of tables, each as (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedsift.llm import decontaminate, language, mixing, neardup, pii, repeats, sharding, tokenids, urls, warc


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with target weights takes, in training order."""
    return mixing.mix_documents(_read(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes among 24 shards, and where with one more."""
    return sharding.shard_documents(_read(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What every web page became in a WARC archive that is written and read back."""
    return warc.archive_pages(_read(spark, folder, "pages"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain passages of the benchmark, and how much of them."""
    return decontaminate.contamination(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return language.predict_languages(_read(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of each group stays."""
    return neardup.group_near_duplicates(_read(spark, folder, "documents"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which web pages to allow and which to block, by their address."""
    return urls.filter_urls(_read(spark, folder, "pages"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data."""
    return pii.find_personal_data(_read(spark, folder, "documents"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without passages that occur elsewhere too."""
    return repeats.remove_repeats(_read(spark, folder, "documents")).drop("kept")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the token ids of each document lie in the files written for training, and their checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokenids.encode_documents(_read(spark, folder, "documents"), tokenizer, end_id=2)
