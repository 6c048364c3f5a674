"""Access to the survey tables of one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from feedsift.sources.downloads import read_downloads
from feedsift.sources.export import read_survey_export


class SurveyTables:
    """Lazily opened input tables of a survey data folder.

    Opening a table reads only Parquet footers; rows are read when a job
    runs, with filters and column pruning pushed into the scan. An export
    that still lies where the survey tool wrote it, as headed CSV, is named
    by ``csv_export`` and takes the place of the ``survey_export`` table.
    """

    def __init__(self, spark: SparkSession, folder: str, csv_export: str | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.csv_export = csv_export

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def export_path(self) -> str:
        return self.csv_export or self.path("survey_export")

    @cached_property
    def survey_export(self) -> DataFrame:
        read = read_downloads if self.csv_export else read_survey_export
        return read(self.spark, self.export_path)

    @cached_property
    def export_files(self) -> DataFrame:
        return self.read("export_files")

    @cached_property
    def content_pages(self) -> DataFrame:
        return self.read("content_pages")

    @cached_property
    def url_rules(self) -> DataFrame:
        return self.read("url_rules")

    @cached_property
    def manual_codes(self) -> DataFrame:
        return self.read("manual_codes")

    @cached_property
    def double_codes(self) -> DataFrame:
        return self.read("double_codes")

    @cached_property
    def legacy_codes(self) -> DataFrame:
        return self.read("legacy_codes")
