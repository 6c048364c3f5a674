"""Survey exports as they are downloaded: folders of headed CSV files.

Such files rarely hold their file_id; it then comes from their path. All
files have the same columns in the same order; Spark refuses a file whose
header differs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.schema import REQUIRED_RAW_COLUMNS
from feedsift.sources.delimited import read_headed
from feedsift.sources.export import conform_export

FILE_ID = r"([0-9]+)[^0-9/]*\z"  # the last number of the file's name
#: What the id column holds in the second heading row of a wrongly formatted file.
SECOND_HEADING = "Respondent ID"


def read_downloads(spark: SparkSession, path: str, file_id: str = FILE_ID) -> DataFrame:
    """All lines under ``path`` as text, with the file_id of their file.

    It is a column of the file or the number of a folder ``file_id=N``; else
    the regular expression finds it in the file's path.
    Raises MissingColumnsError, naming the columns, if the files lack any
    that cleaning needs. Unknown columns pass through.
    """
    lines = read_headed(spark, path, [c for c in REQUIRED_RAW_COLUMNS if c != "file_id"])
    if "file_id" not in lines.columns:
        file = F.col("_metadata.file_path")
        found = F.regexp_extract(file, file_id, 1).try_cast("bigint")
        lines = lines.withColumn("file_id", F.coalesce(found, F.raise_error(F.concat(F.lit("no file id in the path "), file))))
    return conform_export(lines)


def wrongly_formatted(lines: DataFrame) -> DataFrame:
    """(file_id, lines) of files with two heading rows, which are rejected whole."""
    counts = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("UserID") == SECOND_HEADING).alias("headings"))
    return counts.where(F.col("headings") > 0).select("file_id", "lines")
