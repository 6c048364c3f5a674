"""Jobs that classify and redact survey responses, export URL lookups and audit redaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.functions.values import comment_free
from feedsift.operators import privacy, triage, urls
from feedsift.operators.classifier import OkClassifier
from feedsift.plans.cleaning import cleaned_table
from feedsift.plans.training import saved_model
from feedsift.sources.workspace import work_dir
from feedsift.schema import CLEANED_COLUMNS, COMMENT_COLUMNS, RAW_COLUMNS
from feedsift.sources.delimited import read_delimited, write_delimited, write_quoted
from feedsift.sources.store import load_table, store_table
from feedsift.sources.tables import SurveyTables

RUN_TIME = "2027-01-01 00:00:00"
CLASSIFIED_COLUMNS = CLEANED_COLUMNS + ("target",)
URL_EXPORT_COLUMNS = ("full_url", "page", "section", "org", "lookup_date")


def score_commented(cleaned: DataFrame, model: OkClassifier) -> DataFrame:
    """Score only rows with some free text; comment-free rows are never scored."""
    return model.score(triage.commented_responses(cleaned), keep=("respondent_id", "file_id"))


def classify(cleaned: DataFrame, model: OkClassifier) -> DataFrame:
    """Cleaned rows with redacted comments and ``target`` ('none', 'ok' or '').

    Scoring is a projection on each row (the model travels in the plan as
    literals), so the table is read once and never joined back to itself.
    """
    free = comment_free()
    scored = model.stumps.transform(model.features(cleaned, keep=CLEANED_COLUMNS))
    target = (
        F.when(free, F.lit(triage.TARGET_NONE))
        .when(F.col("prediction") == 1, F.lit(triage.TARGET_OK))
        .otherwise(F.lit(triage.TARGET_OPEN))
    )
    out = scored.select(*CLEANED_COLUMNS, target.alias("target"))
    return privacy.scrub_pii(out)


def export_url_lookups(cleaned: DataFrame, run_time: str) -> DataFrame:
    """Distinct URL lookups of a run with 'null' as NULL and the run time."""
    distinct = urls.distinct_url_lookups(cleaned)
    formatted = urls.format_url_lookups(distinct, run_time, columns=("full_url", "page", "section", "org"))
    return formatted.distinct()


def run_classify(t: SurveyTables, model: OkClassifier, out_dir: str, run_time: str = RUN_TIME) -> DataFrame:
    """Write the classified table and the URL export as headed text under ``out_dir``.

    The classified rows are computed once into a Parquet table; both text
    outputs are written from it. Returns the stored table, which keeps
    types, NULLs and empty strings exactly.
    """
    cleaned = cleaned_table(t)
    store_table(classify(cleaned, model), f"{out_dir}/classified.parquet")
    stored = load_table(t.spark, f"{out_dir}/classified.parquet")
    write_delimited(stored, f"{out_dir}/classified")
    write_quoted(export_url_lookups(stored, run_time), f"{out_dir}/urls")
    return stored


def read_classified(spark: SparkSession, path: str) -> DataFrame:
    """Read a classified table back with its types; '' targets read back as NULL become ''."""
    text = read_delimited(spark, path, CLASSIFIED_COLUMNS)
    return text.select(
        F.col("respondent_id").cast("bigint"),
        F.col("file_id").cast("bigint"),
        F.to_timestamp_ntz(F.col("start_date"), F.lit("yyyy-MM-dd HH:mm:ss")).alias("start_date"),
        F.to_timestamp_ntz(F.col("end_date"), F.lit("yyyy-MM-dd HH:mm:ss")).alias("end_date"),
        *[F.col(c) for c in CLASSIFIED_COLUMNS[4:-1]],
        F.coalesce(F.col("target"), F.lit("")).alias("target"),
    )


def classify_survey_export(spark: SparkSession, folder: str) -> DataFrame:
    """Classified, redacted responses written as text with the URL export, read back."""
    model, _ = saved_model(spark, folder)
    return run_classify(SurveyTables(spark, folder), model, work_dir(spark, "classify"))


def classified_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The classified table as a plan (no files written)."""
    model, _ = saved_model(spark, folder)
    return classify(cleaned_table(SurveyTables(spark, folder)), model)


def predict_with_model(spark: SparkSession, folder: str) -> DataFrame:
    model, _ = saved_model(spark, folder)
    return score_commented(cleaned_table(SurveyTables(spark, folder)), model)


def predicted_ok_ids(spark: SparkSession, folder: str) -> DataFrame:
    return triage.predicted_ok_ids(predict_with_model(spark, folder))


def auto_coded_ids(spark: SparkSession, folder: str) -> DataFrame:
    from feedsift.plans.cleaning import no_comment_ids

    return triage.auto_coded_ids(no_comment_ids(spark, folder), predicted_ok_ids(spark, folder))


def run_url_export(t: SurveyTables, path: str, run_time: str = RUN_TIME) -> DataFrame:
    """Write the URL lookups of a run to ``path`` with every value quoted; returns them as read back."""
    write_quoted(export_url_lookups(cleaned_table(t), run_time), path)
    return read_delimited(t.spark, path, URL_EXPORT_COLUMNS, keep_empty=True)


def export_url_lookups_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_url_export(SurveyTables(spark, folder), f"{work_dir(spark, 'urls')}/urls")


def scrub_pii(spark: SparkSession, folder: str) -> DataFrame:
    from feedsift.plans.cleaning import clean_responses

    return privacy.scrub_pii(clean_responses(spark, folder)).select("respondent_id", "file_id", *COMMENT_COLUMNS)


def redacted_rows(spark: SparkSession, folder: str) -> DataFrame:
    return privacy.redacted_rows(scrub_pii(spark, folder))


def pair_comments(spark: SparkSession, folder: str) -> DataFrame:
    t = SurveyTables(spark, folder)
    return privacy.pair_comments(t.survey_export.select(*RAW_COLUMNS), scrub_pii(spark, folder))


def write_result_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the redacted comments as headed text and read them back."""
    path = f"{work_dir(spark, 'result')}/result"
    df = scrub_pii(spark, folder)
    write_delimited(df, path)
    return read_delimited(spark, path, df.columns)


def audit(raw: DataFrame, classified: DataFrame, key: str = "respondent_id") -> DataFrame:
    """Raw comments beside the redacted comments of every flagged classified row."""
    flagged = privacy.redacted_rows(classified)
    return privacy.pair_comments(raw, flagged.select(key, *[c for c in flagged.columns if "comment" in c]), key=key)


def run_audit(raw: DataFrame, classified: DataFrame, path: str) -> DataFrame:
    """Write the audit of a raw export and its classified table to ``path``; returns it as read back.

    The rows hold the original personal data, so they go nowhere else.
    """
    store_table(audit(raw.select(*RAW_COLUMNS), classified), path)
    return load_table(raw.sparkSession, path)


def audit_pii_redaction(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The audit of a folder's export, written to ``path`` (by default a fresh run folder).

    The audit looks for markers that redaction left in comments. No target
    holds one, so rows are redacted without being scored by the model.
    """
    t = SurveyTables(spark, folder)
    redacted = privacy.scrub_pii(triage.rule_target(cleaned_table(t)))
    return run_audit(t.survey_export, redacted, path or f"{work_dir(spark, 'audit')}/audit")


def assign_target_job(spark: SparkSession, folder: str) -> DataFrame:
    """Targets from two id lists: comment-free ids ('none') and ids hand-coded 'ok'."""
    from feedsift.plans.cleaning import no_comment_ids
    from feedsift.plans.training import training_set

    t = SurveyTables(spark, folder)
    ok_ids = training_set(t).where(F.col("code1") == "ok").select("respondent_id")
    return triage.assign_target(t.survey_export, no_comment_ids(spark, folder), ok_ids)


def target_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return triage.value_counts(assign_target_job(spark, folder), "target")
