"""Monitoring, data-quality and sampling jobs over the survey tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsift.functions.hashing import md5_prefix32
from feedsift.functions.pii import PII_DETECTORS
from feedsift.functions.values import comment_free
from feedsift.operators import latest, privacy, reports, trends, triage, urls
from feedsift.plans.classify import classified_rows
from feedsift.plans.cleaning import clean_responses, cleaned_table
from feedsift.plans.training import labelled_rows, latest_responses, saved_model, training_set
from feedsift.schema import COMMENT_COLUMNS
from feedsift.sources.tables import SurveyTables

# Sample of about 10 % of respondents: md5 prefix of 's:<id>' below this bound.
SAMPLE_BOUND = 0x1999999A
REVIEW_PER_SECTION = 25


def _cleaned(spark, folder):
    return cleaned_table(SurveyTables(spark, folder))


def pages_missing_from_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = SurveyTables(spark, folder)
    return reports.pages_missing_from_lookup(cleaned_table(t), t.content_pages)


def comment_free_share_by_org(spark: SparkSession, folder: str) -> DataFrame:
    return reports.comment_free_share_by_org(_cleaned(spark, folder))


def daily_response_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_response_volume(_cleaned(spark, folder))


def top_pages_by_respondents(spark: SparkSession, folder: str) -> DataFrame:
    t = SurveyTables(spark, folder)
    return reports.top_pages_by_respondents(cleaned_table(t), urls.reduce_lookup(t.content_pages))


def pii_markers_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return privacy.markers_by_type(privacy.scrub_pii(clean_responses(spark, folder)))


def pii_rate_by_section(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = _cleaned(spark, folder)
    before = cleaned.select("section", *[F.col(c).alias(f"{c}__before") for c in COMMENT_COLUMNS], *COMMENT_COLUMNS)
    red = privacy.scrub_pii(before)
    hit = F.lit(False)
    for c in COMMENT_COLUMNS:
        hit = hit | privacy.introduces_marker(f"{c}__before", c)
    return red.groupBy("section").agg(
        F.count(F.lit(1)).alias("responses"), F.sum(hit.cast("bigint")).alias("with_pii")
    ).withColumn("share", F.col("with_pii") / F.col("responses"))


def repeated_respondents(spark: SparkSession, folder: str) -> DataFrame:
    return latest.repeated_respondents(_cleaned(spark, folder))


def completion_time_by_section(spark: SparkSession, folder: str) -> DataFrame:
    return reports.completion_time_by_section(_cleaned(spark, folder))


def late_lines_by_file(spark: SparkSession, folder: str) -> DataFrame:
    t = SurveyTables(spark, folder)
    return reports.late_lines_by_file(cleaned_table(t), t.export_files)


def unparseable_values_by_file(spark: SparkSession, folder: str) -> DataFrame:
    t = SurveyTables(spark, folder)
    return reports.unparseable_values_by_file(t.survey_export, t.export_files)


def file_row_count_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    t = SurveyTables(spark, folder)
    return reports.file_row_count_mismatch(t.survey_export, t.export_files)


def comment_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.comment_length_histogram(clean_responses(spark, folder))


def repeated_comment_texts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeated_comment_texts(clean_responses(spark, folder))


def reason_by_section(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reason_by_section(latest_responses(SurveyTables(spark, folder)))


def device_share_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return reports.device_share_by_week(latest_responses(SurveyTables(spark, folder)))


def approx_distinct_respondents_daily(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct respondents per day (about 1 % relative error)."""
    cleaned = _cleaned(spark, folder).where(F.col("start_date").isNotNull())
    return cleaned.groupBy(F.to_date("start_date").alias("day")).agg(
        F.approx_count_distinct("respondent_id", 0.01).alias("respondents_est")
    )


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_duration_quantiles(_cleaned(spark, folder))


def approx_top_pages(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Pages holding at least ``min_share`` of all cleaned rows.

    Per-page counts come from one aggregation with map-side combine; the row
    total is a scalar subquery that reads only the columns validation needs.
    """
    cleaned = _cleaned(spark, folder)
    total = cleaned.select(F.count(F.lit(1))).scalar()
    counts = cleaned.where(F.col("page").isNotNull()).groupBy("page").agg(F.count(F.lit(1)).alias("rows_est"))
    return counts.where(F.col("rows_est") >= F.lit(min_share) * total).select(
        "page", "rows_est", (F.col("rows_est") / total).alias("share_est")
    )


def approx_comment_free_share_sampled(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = _cleaned(spark, folder)
    sample = cleaned.where(md5_prefix32("s", F.col("respondent_id")) < F.lit(SAMPLE_BOUND))
    return sample.groupBy("org").agg(
        F.count(F.lit(1)).alias("sampled"), F.avg(comment_free().cast("double")).alias("share_est")
    )


def review_queue_sample(spark: SparkSession, folder: str, per_section: int = REVIEW_PER_SECTION) -> DataFrame:
    """A reproducible per-section sample of uncoded commented respondents, redacted.

    The per-section limit lets Spark cut each partition to ``per_section``
    rows before the shuffle, so a large section never moves whole.
    """
    t = SurveyTables(spark, folder)
    candidates = (
        latest_responses(t)
        .where(~comment_free())
        .join(training_set(t).select("respondent_id"), "respondent_id", "left_anti")
        .withColumn("_key", F.md5(F.concat(F.lit("review:"), F.col("respondent_id").cast("string"))))
    )
    w = Window.partitionBy("section").orderBy("_key", "respondent_id")
    picked = candidates.withColumn("pick_rank", F.row_number().over(w)).where(F.col("pick_rank") <= per_section)
    return privacy.scrub_pii(picked).select("section", "respondent_id", "pick_rank", *COMMENT_COLUMNS)


def score_distribution_by_section(spark: SparkSession, folder: str) -> DataFrame:
    model, _ = saved_model(spark, folder)
    scored = model.score(triage.commented_responses(_cleaned(spark, folder)), keep=("section",))
    k = F.least(F.greatest(F.floor(F.col("score") * 10), F.lit(-20)), F.lit(19))
    return scored.groupBy("section", (k / 10.0).alias("bucket_from")).agg(F.count(F.lit(1)).alias("n"))


def predicted_ok_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    c = classified_rows(spark, folder).where(F.col("start_date").isNotNull())
    out = c.groupBy(F.to_date(F.date_trunc("month", F.col("start_date"))).alias("month")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum((F.col("target") == "none").cast("bigint")).alias("comment_free"),
        F.sum((F.col("target") == "ok").cast("bigint")).alias("predicted_ok"),
    )
    return out.withColumn(
        "ok_share", F.try_divide(F.col("predicted_ok").cast("double"), (F.col("responses") - F.col("comment_free")))
    )


def model_agreement_with_codes(spark: SparkSession, folder: str) -> DataFrame:
    t = SurveyTables(spark, folder)
    model, _ = saved_model(spark, folder)
    rows = labelled_rows(t).where(~comment_free())
    scored = model.score(rows, keep=("code1", "is_test"))
    return scored.groupBy("code1").agg(
        F.count(F.lit(1)).alias("coded"),
        F.sum(F.col("is_test").cast("bigint")).alias("in_holdout"),
        F.sum(F.col("prediction").cast("bigint")).alias("predicted_ok"),
    ).withColumn("ok_share", F.col("predicted_ok") / F.col("coded"))


def classified_summary_by_org(spark: SparkSession, folder: str) -> DataFrame:
    c = classified_rows(spark, folder)
    return c.groupBy(urls.null_text_to_null("org"), "target").agg(F.count(F.lit(1)).alias("n"))


# Looser patterns that find text a redaction pass may have missed.
RECALL_PROBES = (
    ("email_like", r"[^\s@]+@[^\s@]+\.[A-Za-z]{2,}"),
    ("digit_run", r"[0-9](?:[ ().+-]?[0-9]){8,}+"),
    ("dotted_quad", r"[0-9]{1,3}(?:\s*\.\s*[0-9]{1,3}){3}"),
)


def pii_detection_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Per comment column and probe: answers that look like personal data before and after redaction.

    ``recall_est`` is the share of probe hits that redaction removed; the
    probes are deliberately looser than the detectors, so the remaining hits
    are the candidates for a person to check.
    """
    responses = clean_responses(spark, folder)
    before = responses.select(*[F.col(c).alias(f"{c}__before") for c in COMMENT_COLUMNS], *COMMENT_COLUMNS)
    red = privacy.scrub_pii(before)
    aggs, cells = [], []
    for ci, c in enumerate(COMMENT_COLUMNS):
        for pi, (name, pattern) in enumerate(RECALL_PROBES):
            b = F.coalesce(F.col(f"{c}__before").rlike(pattern), F.lit(False))
            a = F.coalesce(F.col(c).rlike(pattern), F.lit(False))
            aggs += [F.sum(b.cast("bigint")).alias(f"b{ci}_{pi}"), F.sum(a.cast("bigint")).alias(f"a{ci}_{pi}")]
            cells.append(F.struct(
                F.lit(c).alias("column_name"), F.lit(name).alias("probe"),
                F.col(f"b{ci}_{pi}").alias("rows_before"), F.col(f"a{ci}_{pi}").alias("rows_after"),
            ))
    totals = red.agg(*aggs).select(F.explode(F.array(*cells)).alias("c")).select("c.*")
    return totals.withColumn(
        "recall_est",
        F.coalesce(F.try_divide((F.col("rows_before") - F.col("rows_after")).cast("double"), F.col("rows_before")),
                   F.lit(1.0)),
    )


def near_duplicate_comment_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents whose why-you-came answers are near copies (3-gram Jaccard >= 0.8), grouped."""
    from feedsift.operators.neardup import near_duplicate_groups

    return near_duplicate_groups(latest_responses(SurveyTables(spark, folder)))


def _current_commented(spark: SparkSession, folder: str) -> DataFrame:
    return triage.commented_responses(latest_responses(SurveyTables(spark, folder)))


def distinctive_words_by_section(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty words that comments in each site section use much more than elsewhere."""
    return trends.distinctive_words(_current_commented(spark, folder))


def weekly_page_comment_rise(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly commented responses per page beside what its recent share would lead to."""
    return trends.weekly_rise(_current_commented(spark, folder))


def redaction_false_positive_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every redacted piece of text with its surroundings and a key to sample by."""
    return privacy.redaction_spans(clean_responses(spark, folder))


#: Web addresses up to the next blank, which the present rules keep.
WEB_ADDRESSES = ("{{URL}}", r"(?i:https?://)[^ \t\r\n]+")


def redaction_rule_change(spark: SparkSession, folder: str, new_detectors=(*PII_DETECTORS, WEB_ADDRESSES)) -> DataFrame:
    """Comments that come out differently under new redaction rules; by default web addresses go too."""
    return privacy.changed_redactions(clean_responses(spark, folder), new_detectors)


def near_duplicate_comment_groups_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents whose why-you-came answers of under five words have the same words, grouped."""
    from feedsift.operators.neardup import equal_word_groups

    return equal_word_groups(latest_responses(SurveyTables(spark, folder)))


def files_to_download_again(spark: SparkSession, folder: str) -> DataFrame:
    """Wrongly formatted export files, and whose answers are missing or outdated until they come again."""
    t = SurveyTables(spark, folder)
    return reports.files_to_download_again(t.survey_export, t.export_files)
