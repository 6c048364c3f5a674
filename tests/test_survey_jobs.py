"""Jobs over a small survey written by hand, with the rows each must return.

All answers, addresses and numbers are made up for the test.
"""

import csv
import datetime

import pytest
from pyspark.sql import functions as F

from feedsift.plans import classify, cleaning, reports, training
from feedsift.schema import COMMENT_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from feedsift.sources.tables import SurveyTables

PAY, TAX = "https://www.portal.example/pay/fine/", "https://www.portal.example/tax?x=1"
MAIL = "write to jo@mail.example, \"soon\""
CALL = "call 020 7946 0018\nabout my tax"
EASY = "it was easy to find the right form for my tax return"


def line(user, file_id, started, link, why=None, further=None):
    return (user, file_id, started, None, "Completed", link, None, "Mobile", why, None, None, further)


LINES = [
    line("101", 1, "05/03/2026 10:00:00", PAY, MAIL),
    line("102", 1, "05/03/2026 10:30:00", PAY),
    line("103", 2, "09/03/2026 11:00:00", TAX, CALL, "sent from 10.1.2.3"),
    line("104", 2, "09/03/2026 11:10:00", TAX, EASY),
    line("105", 2, "09/03/2026 12:00:00", TAX, EASY),
    line("106", 2, "05/03/2026 09:00:00", TAX),
    line("Respondent ID", 2, None, TAX, "heading"),
    line("107", 3, "09/03/2026 12:00:00", TAX, "two heading rows"),
    line("108", 9, "09/03/2026 12:00:00", TAX, "unknown file"),
]


@pytest.fixture(scope="module")
def survey(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("survey"))
    day = datetime.datetime(2026, 3, 10)
    files = [(i, f"export-{i}.csv", day, day, day + datetime.timedelta(days=i), rows, 4)
             for i, rows in ((1, 1), (2, 1), (3, 2))]
    tables = {
        "survey_export": (LINES, RAW_SCHEMA),
        "export_files": (files, "file_id long, file_name string, window_start timestamp_ntz, window_end timestamp_ntz,"
                                "downloaded_at timestamp_ntz, header_rows int, rows_reported long"),
        "content_pages": ([("/pay/fine", "pay", "courts", "guide", "Pay", day), ("/tax", "tax", "revenue", "guide", "Tax", day)],
                          "page string, section string, org string, doc_type string, title string, updated_at timestamp_ntz"),
        "url_rules": ([(1, "/search/all", "/search")], "rule_id long, match_prefix string, replacement string"),
        "manual_codes": ([(104, "ok", "AB", day)], "respondent_ID long, code1 string, coder string, coded_at timestamp_ntz"),
        "legacy_codes": ([("102", "Complaint", None, day.date())], "resp string, Code string, Notes string, sheet_date date"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def found(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_quarantine_is_written_with_all_raw_columns(spark, survey, scratch):
    cleaning.run_clean(SurveyTables(spark, survey), scratch)
    written = spark.read.parquet(f"{scratch}/quarantine")
    assert set(written.columns) == {*RAW_COLUMNS, "reason"}
    want = [("107", "bad_file"), ("108", "bad_file"), ("Respondent ID", "bad_id")]
    assert found(written, "UserID", "reason") == want
    assert found(cleaning.quarantine_invalid_lines(spark, survey), "UserID", "reason") == want


def test_jobs_start_from_a_csv_export(spark, survey, scratch):
    with open(f"{scratch}/export.csv", "w", encoding="utf-8", newline="") as out:
        csv.writer(out).writerows([RAW_COLUMNS, *LINES])
    from_csv = cleaning.run_clean(SurveyTables(spark, survey, csv_export=f"{scratch}/export.csv"), f"{scratch}/out")
    assert found(from_csv, "*") == found(cleaning.clean_survey_export(spark, survey), "*")
    assert from_csv.count() == 6


def test_redacted_rows_and_their_pairs(spark, survey):
    mail, call = 'write to {{EMAIL}}, "soon"', "call {{PHONE}}\nabout my tax"
    rows = classify.redacted_rows(spark, survey)
    assert found(rows, "respondent_id", COMMENT_COLUMNS[0], COMMENT_COLUMNS[3]) == [
        (101, mail, "none"), (103, call, "sent from {{IP}}")]
    pairs = classify.pair_comments(spark, survey).where("respondent_id IN (102, 103)")
    assert found(pairs, "respondent_id", f"{COMMENT_COLUMNS[0]}_x", f"{COMMENT_COLUMNS[0]}_y") == [
        (102, None, "none"), (103, CALL, call)]


def test_audit_of_given_tables_goes_to_the_named_path(spark, survey, scratch):
    t = SurveyTables(spark, survey)
    classified = spark.createDataFrame([(101, "{{EMAIL}}"), (104, "fine")], "respondent_id long, comment_a string")
    rows = classify.run_audit(t.survey_export, classified, f"{scratch}/audit")
    assert found(rows, "respondent_id", f"{COMMENT_COLUMNS[0]}_x", "comment_a_y") == [(101, MAIL, "{{EMAIL}}")]
    classify.audit_pii_redaction(spark, survey, f"{scratch}/whole")
    assert found(spark.read.parquet(f"{scratch}/whole"), "respondent_id") == [(101,), (103,)]


def test_personal_data_reports(spark, survey):
    why, further = COMMENT_COLUMNS[0], COMMENT_COLUMNS[3]
    assert found(reports.pii_markers_by_type(spark, survey), "column_name", "marker", "markers", "rows") == [
        (further, "{{IP}}", 1, 1), (why, "{{EMAIL}}", 1, 1), (why, "{{PHONE}}", 1, 1)]
    assert found(reports.pii_rate_by_section(spark, survey), "section", "responses", "with_pii", "share") == [
        ("pay", 2, 1, 0.5), ("tax", 4, 1, 0.25)]
    probes = reports.pii_detection_recall(spark, survey).where("rows_before > 0")
    assert found(probes, "column_name", "probe", "rows_before", "rows_after", "recall_est") == [
        (further, "dotted_quad", 1, 0, 1.0), (why, "digit_run", 1, 0, 1.0), (why, "email_like", 1, 0, 1.0)]


def test_samples_groups_and_estimates(spark, survey):
    queue = reports.review_queue_sample(spark, survey)
    assert found(queue.where("section = 'pay'"), "respondent_id", "pick_rank") == [(101, 1)]
    assert found(queue.where("section = 'tax'"), "pick_rank") == [(1,), (2,)]
    assert found(queue.where("section = 'tax'"), "respondent_id") == [(103,), (105,)]
    groups = reports.near_duplicate_comment_groups(spark, survey)
    assert {r["respondent_id"] for r in groups.collect()} == {104, 105}
    days = reports.approx_distinct_respondents_daily(spark, survey)
    assert found(days, F.col("day").cast("string"), "respondents_est") == [("2026-03-05", 3), ("2026-03-09", 3)]


def test_targets_from_id_lists_keep_lines_without_an_id(spark, survey):
    assert found(classify.assign_target_job(spark, survey), "UserID", "target") == sorted(
        [("101", ""), ("102", "none"), ("103", ""), ("104", "ok"), ("105", ""), ("106", "none"),
         ("107", ""), ("108", ""), ("Respondent ID", "")], key=repr)
    merged = cleaning.merge_with_indicator(spark, survey)
    assert found(merged.where("merge_status = 'left_only'"), "UserID", "respondent_id") == [
        ("107", None), ("108", None), ("Respondent ID", None)]


def land(spark, survey, landing, *files):
    for number in files:
        lines = SurveyTables(spark, survey).survey_export.where(F.col("file_id") == number)
        lines.coalesce(1).write.mode("append").parquet(landing)
