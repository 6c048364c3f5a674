"""Small tables committed one after another, each as a whole.

Commit N is the folder ``n=N``. It counts once Spark has marked the write as
finished, which happens after all its files are in place; a commit stopped
half way is ignored by readers and replaced when it is written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedsift.sources.fs import file_system


class Commits:
    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema

    def numbers(self) -> list[int]:
        """The finished commits in ascending order."""
        fs, pattern = file_system(self.spark, f"{self.folder}/n=*/_SUCCESS")
        return sorted(int(s.getPath().getParent().getName().split("=")[1]) for s in fs.globStatus(pattern) or [])

    def last(self) -> int:
        """The newest finished commit, 0 before the first."""
        return max(self.numbers(), default=0)

    def read(self, *numbers: int) -> DataFrame:
        """The rows of the given commits, of all finished ones by default."""
        paths = [f"{self.folder}/n={n}" for n in numbers or self.numbers()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, number: int, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(f"{self.folder}/n={number}")
