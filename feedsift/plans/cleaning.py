"""Jobs that turn raw survey exports into the cleaned, page-enriched table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.operators import cleaning, triage, urls
from feedsift.sources.workspace import work_dir
from feedsift.schema import CLEANED_COLUMNS, COMMENT_COLUMNS, RAW_COLUMNS
from feedsift.sources.store import load_table, store_table
from feedsift.sources.tables import SurveyTables


def clean_lines(raw: DataFrame, export_files: DataFrame, content_pages: DataFrame, url_rules: DataFrame) -> DataFrame:
    """Validated raw lines to cleaned rows with page path and metadata.

    Lines from badly formatted files and lines with unparseable ids are left
    out; repeats stay. The page path is an expression on each row and the
    metadata a single left join against the reduced lookup, so the big table
    is shuffled at most once (not at all when the lookup is broadcast).
    """
    accepted = cleaning.accepted_lines(raw, export_files)
    return enrich_responses(cleaning.clean_responses(accepted), content_pages, url_rules).select(*CLEANED_COLUMNS)


def enrich_responses(responses: DataFrame, content_pages: DataFrame, url_rules: DataFrame) -> DataFrame:
    """Cleaned responses with the page path of their link and its metadata."""
    return urls.attach_metadata(urls.with_page(responses, url_rules), urls.reduce_lookup(content_pages))


def cleaned_table(t: SurveyTables) -> DataFrame:
    return clean_lines(t.survey_export, t.export_files, t.content_pages, t.url_rules)


def run_clean(t: SurveyTables, out_dir: str) -> DataFrame:
    """Clean an export, writing ``cleaned`` and ``quarantine`` tables under ``out_dir``.

    Returns the cleaned table as read back from storage.
    """
    store_table(cleaning.quarantine_invalid_lines(t.survey_export, t.export_files), f"{out_dir}/quarantine")
    store_table(cleaned_table(t), f"{out_dir}/cleaned")
    return load_table(t.spark, f"{out_dir}/cleaned")


def clean_survey_export(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, page-enriched responses, saved with the quarantine of rejected lines."""
    return run_clean(SurveyTables(spark, folder), work_dir(spark, "clean"))


def read_survey_export(spark: SparkSession, folder: str) -> DataFrame:
    """The raw export lines under the declared all-text schema."""
    return SurveyTables(spark, folder).survey_export.select(*RAW_COLUMNS)


def normalize_ids(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.normalize_ids(SurveyTables(spark, folder).survey_export)


def clean_responses(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_responses(SurveyTables(spark, folder).survey_export)


def quarantine_invalid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines, written with all their raw columns; returns id, file and reason."""
    t = SurveyTables(spark, folder)
    path = f"{work_dir(spark, 'quarantine')}/quarantine"
    store_table(cleaning.quarantine_invalid_lines(t.survey_export, t.export_files), path)
    return load_table(spark, path).select("UserID", "file_id", "reason")


def clean_urls(spark: SparkSession, folder: str) -> DataFrame:
    t = SurveyTables(spark, folder)
    return urls.clean_urls(t.survey_export, t.url_rules)


def enrich_pages(spark: SparkSession, folder: str) -> DataFrame:
    t = SurveyTables(spark, folder)
    return urls.enrich_pages(urls.clean_urls(t.survey_export, t.url_rules), t.content_pages)


def no_comment_ids(spark: SparkSession, folder: str) -> DataFrame:
    return triage.no_comment_ids(clean_responses(spark, folder))


def commented_responses(spark: SparkSession, folder: str) -> DataFrame:
    return triage.commented_responses(clean_responses(spark, folder))


def comment_columns(spark: SparkSession, folder: str) -> DataFrame:
    return triage.comment_columns(SurveyTables(spark, folder).survey_export)


def response_urls(spark: SparkSession, folder: str) -> DataFrame:
    return triage.response_urls(cleaned_table(SurveyTables(spark, folder)))


def unique_pages(spark: SparkSession, folder: str) -> DataFrame:
    return urls.unique_pages(cleaned_table(SurveyTables(spark, folder)))


def distinct_url_lookups(spark: SparkSession, folder: str) -> DataFrame:
    return urls.distinct_url_lookups(cleaned_table(SurveyTables(spark, folder)))


def format_url_lookups(spark: SparkSession, folder: str, run_time: str = "2027-01-01 00:00:00") -> DataFrame:
    return urls.format_url_lookups(SurveyTables(spark, folder).content_pages, run_time)


def raw_in_classified(spark: SparkSession, folder: str) -> DataFrame:
    t = SurveyTables(spark, folder)
    return triage.raw_in_classified(t.survey_export, cleaned_table(t)).select(*RAW_COLUMNS)


def merge_with_indicator(spark: SparkSession, folder: str) -> DataFrame:
    t = SurveyTables(spark, folder)
    return triage.merge_with_indicator(t.survey_export, triage.response_urls(cleaned_table(t)))


def merge_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return triage.value_counts(merge_with_indicator(spark, folder), "merge_status")


def store_cleaned_table(spark: SparkSession, folder: str) -> DataFrame:
    """Save the cleaned table and read it back."""
    t = SurveyTables(spark, folder)
    path = f"{work_dir(spark, 'store')}/cleaned"
    store_table(cleaned_table(t), path)
    return load_table(spark, path)


def triage_by_section(spark: SparkSession, folder: str) -> DataFrame:
    """How many responses per section can be closed without reading ('none') or need review ('')."""
    cleaned = cleaned_table(SurveyTables(spark, folder))
    return triage.rule_target(cleaned).groupBy("section", "target").agg(F.count(F.lit(1)).alias("n"))


