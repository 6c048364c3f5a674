"""Where jobs write intermediate and output tables.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets
a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from feedsift.sources.fs import file_system


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedsift-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


class Stages:
    """Intermediate tables of one run of ``job``, in a fresh folder under the checkpoint root.

    A stored table cuts the lineage of a long job: when an executor is
    lost, only the work since the last stored table is done again.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = work_dir(spark, job)
        self._paths: list[str] = []

    def store(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` and return the table that reads it back."""
        path = f"{self.folder}/{len(self._paths) + 1:03d}-{name}"
        self._paths.append(path)
        df.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def discard(self, *names: str) -> None:
        """Remove the stored tables with these names, by default all; frames that read them no longer work."""
        for path in self._paths:
            if not names or path.rsplit("/", 1)[1].split("-", 1)[1] in names:
                fs, table = file_system(self.spark, path)
                fs.delete(table, True)
