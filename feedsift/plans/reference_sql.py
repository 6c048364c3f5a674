"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each constant is a complete query over the survey tables registered as
views under their own names. Tests run them with DuckDB and compare the
rows with the Spark jobs. They are written from the job definitions, not
from the Spark code, and share the cleaning steps below.
"""

# White space trimmed from raw values: space, tab, LF, VT, FF, CR.
_WS = r"[ \t\n\x0B\f\r]"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _id(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({_trim(x)}, '[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST(regexp_extract({_trim(x)}, '^([0-9]+)', 1) AS BIGINT) END")


def _ts(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({x}, '%d/%m/%Y %H:%M:%S') END")


def _comment(x: str) -> str:
    return f"coalesce(nullif({_trim(x)}, ''), 'none')"


_COMMENTS = ("comment_why_you_came", "comment_where_for_help", "comment_other_where_for_help",
             "comment_further_comments")
_FREE = " AND ".join(f"{c} = 'none'" for c in _COMMENTS)

RESPONSES_CTE = f"""
responses AS (
  SELECT {_id('UserID')} AS respondent_id, file_id,
         {_ts('Started')} AS start_date, {_ts('Ended')} AS end_date,
         Status AS status, Link AS full_url, cat_reason, cat_device,
         {', '.join(f"{_comment(c)} AS {c}" for c in _COMMENTS)}
  FROM survey_export
  WHERE {_id('UserID')} IS NOT NULL
)"""

_PAGE_RAW = (
    "CASE WHEN {t} <> '' THEN coalesce(nullif(regexp_replace(regexp_replace(regexp_replace({x}, "
    "'^[A-Za-z0-9+.\\-]+://[^/?#]*', ''), '(?s)[?#].*$', ''), '/+$', ''), ''), '/') END"
)

PAGES_CTE = f"""
links AS (
  SELECT DISTINCT full_url, {_PAGE_RAW.format(t=_trim('full_url'), x='full_url')} AS page_raw FROM link_source
),
rewritten AS (
  SELECT l.page_raw,
         arg_min(r.replacement || substr(l.page_raw, length(r.match_prefix) + 1), r.rule_id) AS page_new
  FROM (SELECT DISTINCT page_raw FROM links WHERE page_raw IS NOT NULL) l
  JOIN url_rules r ON l.page_raw = r.match_prefix OR starts_with(l.page_raw, r.match_prefix || '/')
  GROUP BY l.page_raw
),
url_pages AS (
  SELECT l.full_url,
         CASE WHEN w.page_raw IS NOT NULL THEN coalesce(nullif(w.page_new, ''), '/') ELSE l.page_raw END AS page
  FROM links l LEFT JOIN rewritten w ON l.page_raw = w.page_raw
),
lookup AS (
  SELECT page, section, org FROM (
    SELECT page, section, org,
           row_number() OVER (PARTITION BY page ORDER BY updated_at DESC, section ASC NULLS LAST,
                              org ASC NULLS LAST) AS rn
    FROM content_pages) WHERE rn = 1
)"""

CLEANED_CTE = f"""WITH {RESPONSES_CTE.strip()},
accepted AS (
  SELECT r.* FROM responses r JOIN export_files f ON f.file_id = r.file_id AND f.header_rows = 1
),
link_source AS (SELECT full_url FROM accepted),
{PAGES_CTE.strip()},
cleaned AS (
  SELECT a.respondent_id, a.file_id, a.start_date, a.end_date, a.status, a.full_url, u.page, k.section, k.org,
         a.cat_reason, a.cat_device, {', '.join('a.' + c for c in _COMMENTS)}
  FROM accepted a
  LEFT JOIN url_pages u ON a.full_url IS NOT DISTINCT FROM u.full_url
  LEFT JOIN lookup k ON u.page = k.page
)"""

LATEST_CTE = CLEANED_CTE + """,
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT c.*, row_number() OVER (
      PARTITION BY c.respondent_id
      ORDER BY f.downloaded_at DESC, c.file_id DESC, c.end_date DESC NULLS LAST,
               c.comment_further_comments DESC NULLS LAST, c.comment_why_you_came DESC NULLS LAST,
               c.start_date DESC NULLS LAST, c.status DESC NULLS LAST, c.full_url DESC NULLS LAST,
               c.page DESC NULLS LAST, c.section DESC NULLS LAST, c.org DESC NULLS LAST,
               c.cat_reason DESC NULLS LAST, c.cat_device DESC NULLS LAST,
               c.comment_where_for_help DESC NULLS LAST, c.comment_other_where_for_help DESC NULLS LAST) AS rn
    FROM cleaned c JOIN export_files f ON f.file_id = c.file_id) WHERE rn = 1
)"""

_CODE = ("CASE WHEN {n} IN ('ok', 'none', 'complaint', 'finding-general', 'finding-specific', 'other') "
         "THEN {n} END")


def _norm_code(x: str) -> str:
    n = f"regexp_replace(replace(lower({_trim(x)}), '_', '-'), '{_WS}*-{_WS}*', '-', 'g')"
    return _CODE.format(n=n)


CODES_CTE = f"""WITH events AS (
  SELECT CAST(respondent_ID AS BIGINT) AS respondent_id, {_norm_code('code1')} AS code1, 'manual' AS code_source,
         CAST(coded_at AS TIMESTAMP) AS coded_time, 0 AS src_rank
  FROM manual_codes
  UNION ALL
  SELECT {_id('resp')}, {_norm_code('Code')}, 'legacy', CAST(sheet_date AS TIMESTAMP), 1 FROM legacy_codes
),
usable AS (SELECT * FROM events WHERE respondent_id IS NOT NULL AND code1 IS NOT NULL),
training AS (
  SELECT respondent_id, code1, code_source FROM (
    SELECT *, row_number() OVER (PARTITION BY respondent_id ORDER BY src_rank, coded_time DESC, code1) AS rn
    FROM usable) WHERE rn = 1
),
picks AS (
  SELECT respondent_id, code1, code_source FROM (
    SELECT *, row_number() OVER (PARTITION BY respondent_id, code_source ORDER BY coded_time DESC, code1) AS rn
    FROM usable) WHERE rn = 1
)"""

READ_SURVEY_EXPORT_SQL = """SELECT UserID, file_id, Started, Ended, Status, Link, cat_reason, cat_device,
  comment_why_you_came, comment_where_for_help, comment_other_where_for_help, comment_further_comments
FROM survey_export"""

NORMALIZE_IDS_SQL = f"SELECT UserID, {_id('UserID')} AS respondent_id FROM survey_export"

CLEAN_RESPONSES_SQL = f"WITH {RESPONSES_CTE.strip()} SELECT * FROM responses"

QUARANTINE_INVALID_LINES_SQL = f"""SELECT s.UserID, s.file_id,
  CASE WHEN f.file_id IS NULL OR f.header_rows <> 1 THEN 'bad_file'
       WHEN {_id('s.UserID')} IS NULL THEN 'bad_id' END AS reason
FROM survey_export s LEFT JOIN export_files f ON f.file_id = s.file_id
WHERE f.file_id IS NULL OR f.header_rows <> 1 OR {_id('s.UserID')} IS NULL"""

CLEAN_URLS_SQL = f"""WITH link_source AS (SELECT Link AS full_url FROM survey_export WHERE Link IS NOT NULL),
{PAGES_CTE.strip()}
SELECT full_url, page FROM url_pages"""

ENRICH_PAGES_SQL = f"""WITH link_source AS (SELECT Link AS full_url FROM survey_export WHERE Link IS NOT NULL),
{PAGES_CTE.strip()}
SELECT p.page, k.section, k.org, k.page IS NOT NULL AS found
FROM (SELECT DISTINCT page FROM url_pages WHERE page IS NOT NULL) p LEFT JOIN lookup k ON p.page = k.page"""

CLEAN_SURVEY_EXPORT_SQL = CLEANED_CTE + "\nSELECT * FROM cleaned"

NO_COMMENT_IDS_SQL = f"WITH {RESPONSES_CTE.strip()} SELECT DISTINCT respondent_id FROM responses WHERE {_FREE}"

COMMENTED_RESPONSES_SQL = f"WITH {RESPONSES_CTE.strip()} SELECT * FROM responses WHERE NOT ({_FREE})"

COMMENT_COLUMNS_SQL = """SELECT comment_why_you_came, comment_where_for_help, comment_other_where_for_help,
  comment_further_comments, UserID FROM survey_export"""

RESPONSE_URLS_SQL = CLEANED_CTE + "\nSELECT respondent_id, start_date, end_date, full_url, page, section, org FROM cleaned"

UNIQUE_PAGES_SQL = CLEANED_CTE + "\nSELECT DISTINCT page FROM cleaned WHERE page IS NOT NULL"

DISTINCT_URL_LOOKUPS_SQL = CLEANED_CTE + "\nSELECT DISTINCT full_url, page, section, org FROM cleaned"

_NULLTXT = "CASE WHEN {c} = 'null' THEN NULL ELSE {c} END AS {c}"

EXPORT_URL_LOOKUPS_SQL = CLEANED_CTE + f"""
SELECT DISTINCT {', '.join(_NULLTXT.format(c=c) for c in ('full_url', 'page', 'section', 'org'))},
  '2027-01-01 00:00:00' AS lookup_date
FROM (SELECT DISTINCT full_url, page, section, org FROM cleaned)"""

FORMAT_URL_LOOKUPS_SQL = f"""SELECT {', '.join(_NULLTXT.format(c=c) for c in ('page', 'section', 'org'))},
  '2027-01-01 00:00:00' AS lookup_date FROM content_pages"""

RAW_IN_CLASSIFIED_SQL = CLEANED_CTE + f"""
SELECT s.* FROM survey_export s WHERE {_id('s.UserID')} IN (SELECT respondent_id FROM cleaned)"""

MERGE_WITH_INDICATOR_SQL = CLEANED_CTE + f"""
SELECT s.UserID, s.file_id, c.respondent_id, c.start_date, c.end_date, c.full_url, c.page, c.section, c.org,
  CASE WHEN c.respondent_id IS NOT NULL THEN 'both' ELSE 'left_only' END AS merge_status
FROM survey_export s LEFT JOIN cleaned c ON {_id('s.UserID')} = c.respondent_id"""

MERGE_VALUE_COUNTS_SQL = CLEANED_CTE + f"""
SELECT CASE WHEN c.respondent_id IS NOT NULL THEN 'both' ELSE 'left_only' END AS merge_status, count(*) AS n
FROM survey_export s LEFT JOIN cleaned c ON {_id('s.UserID')} = c.respondent_id GROUP BY 1"""

TRIAGE_BY_SECTION_SQL = CLEANED_CTE + f"""
SELECT section, CASE WHEN {_FREE} THEN 'none' ELSE '' END AS target, count(*) AS n FROM cleaned GROUP BY 1, 2"""

BUILD_TRAINING_SET_SQL = CODES_CTE + "\nSELECT * FROM training"

ONE_VS_ALL_SQL = CODES_CTE + "\nSELECT respondent_id, code1, CAST(code1 = 'ok' AS INTEGER) AS label FROM training"

TRAIN_TEST_SPLIT_SQL = CODES_CTE + """
SELECT respondent_id,
  CAST(('0x' || substr(md5('42:' || CAST(respondent_id AS VARCHAR)), 1, 8))::UBIGINT < 858993459 AS BOOLEAN) AS is_test
FROM training"""

CODE_VALUE_COUNTS_SQL = CODES_CTE + "\nSELECT code1, count(*) AS n FROM training GROUP BY 1"

CODER_DISAGREEMENT_SQL = CODES_CTE + """
SELECT m.respondent_id, m.code1 AS manual_code, l.code1 AS legacy_code
FROM picks m JOIN picks l ON m.respondent_id = l.respondent_id
WHERE m.code_source = 'manual' AND l.code_source = 'legacy' AND m.code1 <> l.code1"""

CLASS_BALANCE_BY_SOURCE_SQL = f"""SELECT source, code1, count(*) AS rows, count(DISTINCT rid) AS respondents FROM (
  SELECT 'manual' AS source, {_norm_code('code1')} AS code1, CAST(respondent_ID AS BIGINT) AS rid FROM manual_codes
  UNION ALL
  SELECT 'legacy', {_norm_code('Code')}, {_id('resp')} FROM legacy_codes) GROUP BY 1, 2"""

ASSIGN_TARGET_SQL = f"""{CODES_CTE},
{RESPONSES_CTE.strip()},
none_ids AS (SELECT DISTINCT respondent_id FROM responses WHERE {_FREE}),
ok_ids AS (SELECT DISTINCT respondent_id FROM training WHERE code1 = 'ok')
SELECT s.UserID, s.file_id, {_id('s.UserID')} AS respondent_id,
  CASE WHEN {_id('s.UserID')} IN (SELECT respondent_id FROM none_ids) THEN 'none'
       WHEN {_id('s.UserID')} IN (SELECT respondent_id FROM ok_ids) THEN 'ok' ELSE '' END AS target
FROM survey_export s"""

TARGET_VALUE_COUNTS_SQL = f"SELECT target, count(*) AS n FROM ({ASSIGN_TARGET_SQL}) GROUP BY 1"

PAGES_MISSING_FROM_LOOKUP_SQL = CLEANED_CTE + """
SELECT page, count(*) AS responses, count(DISTINCT respondent_id) AS respondents FROM cleaned
WHERE page IS NOT NULL AND page NOT IN (SELECT page FROM content_pages) GROUP BY 1"""

COMMENT_FREE_SHARE_BY_ORG_SQL = CLEANED_CTE + f"""
SELECT org, count(*) AS responses, sum(CASE WHEN {_FREE} THEN 1 ELSE 0 END) AS comment_free,
  sum(CASE WHEN {_FREE} THEN 1 ELSE 0 END) / count(*) AS share FROM cleaned GROUP BY 1"""

DAILY_RESPONSE_VOLUME_SQL = CLEANED_CTE + f"""
SELECT CAST(start_date AS DATE) AS day, count(*) AS lines, count(DISTINCT respondent_id) AS respondents,
  sum(CASE WHEN {_FREE} THEN 1 ELSE 0 END) AS comment_free FROM cleaned GROUP BY 1"""

TOP_PAGES_BY_RESPONDENTS_SQL = CLEANED_CTE + """,
counts AS (SELECT page, count(DISTINCT respondent_id) AS respondents FROM cleaned WHERE page IS NOT NULL GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY respondents DESC, page) AS rank_no FROM counts)
SELECT CAST(r.rank_no AS INTEGER) AS rank_no, r.page, r.respondents, k.section, k.org
FROM ranked r LEFT JOIN lookup k ON r.page = k.page WHERE r.rank_no <= 20"""

REPEATED_RESPONDENTS_SQL = CLEANED_CTE + """
SELECT respondent_id, count(*) AS lines, count(DISTINCT file_id) AS files,
  count(DISTINCT (start_date, end_date, status, full_url, page, section, org, cat_reason, cat_device,
                  comment_why_you_came, comment_where_for_help, comment_other_where_for_help,
                  comment_further_comments)) AS versions
FROM cleaned GROUP BY 1 HAVING count(*) >= 2"""

COMPLETION_TIME_BY_SECTION_SQL = CLEANED_CTE + """
SELECT section, count(*) AS responses,
  quantile_cont(date_diff('second', start_date, end_date), 0.5) AS median_s,
  quantile_cont(date_diff('second', start_date, end_date), 0.75) AS p75_s
FROM cleaned WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date GROUP BY 1"""

LATE_LINES_BY_FILE_SQL = CLEANED_CTE + """
SELECT c.file_id, count(*) AS lines,
  sum(CASE WHEN c.start_date < f.window_start THEN 1 ELSE 0 END) AS late,
  sum(CASE WHEN c.start_date >= f.window_end THEN 1 ELSE 0 END) AS early,
  sum(CASE WHEN c.start_date IS NULL THEN 1 ELSE 0 END) AS undated,
  max(CASE WHEN c.start_date < f.window_start THEN date_diff('second', c.start_date, f.window_start) END)
    AS max_lateness_s
FROM cleaned c JOIN export_files f ON f.file_id = c.file_id GROUP BY 1"""

UNPARSEABLE_VALUES_BY_FILE_SQL = f"""SELECT s.file_id, any_value(f.header_rows) AS header_rows, count(*) AS lines,
  sum(CASE WHEN {_id('s.UserID')} IS NULL THEN 1 ELSE 0 END) AS bad_id,
  sum(CASE WHEN coalesce({_trim('s.Started')}, '') <> '' AND {_ts('s.Started')} IS NULL THEN 1 ELSE 0 END) AS bad_start,
  sum(CASE WHEN coalesce({_trim('s.Ended')}, '') <> '' AND {_ts('s.Ended')} IS NULL THEN 1 ELSE 0 END) AS bad_end,
  sum(CASE WHEN coalesce({_trim('s.Ended')}, '') = '' THEN 1 ELSE 0 END) AS blank_end,
  sum(CASE WHEN {_ts('s.Ended')} < {_ts('s.Started')} THEN 1 ELSE 0 END) AS negative,
  sum(CASE WHEN coalesce({_trim('s.Link')}, '') = '' THEN 1 ELSE 0 END) AS no_link
FROM survey_export s LEFT JOIN export_files f ON f.file_id = s.file_id GROUP BY s.file_id"""

FILE_ROW_COUNT_MISMATCH_SQL = """SELECT f.file_id, f.rows_reported, coalesce(r.n, 0) AS received,
  coalesce(r.n, 0) - f.rows_reported AS difference
FROM export_files f LEFT JOIN (SELECT file_id, count(*) AS n FROM survey_export GROUP BY 1) r ON r.file_id = f.file_id"""

COMMENT_LENGTH_HISTOGRAM_SQL = f"""WITH {RESPONSES_CTE.strip()},
cells AS (
  {' UNION ALL '.join(f"SELECT '{c}' AS column_name, length({c}) AS len FROM responses WHERE {c} <> 'none'" for c in _COMMENTS)}
)
SELECT column_name,
  CAST(CASE WHEN len >= 5001 THEN 5001 WHEN len >= 1001 THEN 1001 WHEN len >= 201 THEN 201
            WHEN len >= 51 THEN 51 WHEN len >= 11 THEN 11 ELSE 1 END AS INTEGER) AS bucket_from,
  count(*) AS n
FROM cells WHERE len >= 1 GROUP BY 1, 2"""

REASON_BY_SECTION_SQL = LATEST_CTE + """,
counts AS (SELECT section, cat_reason, count(*) AS respondents FROM latest GROUP BY 1, 2)
SELECT section, cat_reason, respondents,
  respondents / sum(respondents) OVER (PARTITION BY section) AS share_of_section FROM counts"""

DEVICE_SHARE_BY_WEEK_SQL = LATEST_CTE + """,
counts AS (SELECT CAST(date_trunc('week', start_date) AS DATE) AS week_start, cat_device, count(*) AS respondents
           FROM latest WHERE start_date IS NOT NULL GROUP BY 1, 2)
SELECT week_start, cat_device, respondents,
  respondents / sum(respondents) OVER (PARTITION BY week_start) AS share FROM counts"""

UPSERT_LATEST_RESPONSES_SQL = LATEST_CTE + "\nSELECT * FROM latest"

APPROX_COMMENT_FREE_SHARE_SAMPLED_SQL = CLEANED_CTE + f"""
SELECT org, count(*) AS sampled, avg(CASE WHEN {_FREE} THEN 1.0 ELSE 0.0 END) AS share_est FROM cleaned
WHERE ('0x' || substr(md5('s:' || CAST(respondent_id AS VARCHAR)), 1, 8))::UBIGINT < 429496730 GROUP BY 1"""

APPROX_TOP_PAGES_SQL = CLEANED_CTE + """,
counts AS (SELECT page, count(*) AS rows_est FROM cleaned WHERE page IS NOT NULL GROUP BY 1)
SELECT page, rows_est, rows_est / (SELECT count(*) FROM cleaned) AS share_est FROM counts
WHERE rows_est >= 0.01 * (SELECT count(*) FROM cleaned)"""

STREAM_DEDUP_LINES_SQL = "SELECT DISTINCT * FROM (" + READ_SURVEY_EXPORT_SQL + ")"

# Jobs whose result the SQL above states exactly, keyed by job name.
REFERENCE_SQL = {
    "read_survey_export": READ_SURVEY_EXPORT_SQL,
    "normalize_ids": NORMALIZE_IDS_SQL,
    "clean_responses": CLEAN_RESPONSES_SQL,
    "quarantine_invalid_lines": QUARANTINE_INVALID_LINES_SQL,
    "clean_urls": CLEAN_URLS_SQL,
    "enrich_pages": ENRICH_PAGES_SQL,
    "clean_survey_export": CLEAN_SURVEY_EXPORT_SQL,
    "store_cleaned_table": CLEAN_SURVEY_EXPORT_SQL,
    "no_comment_ids": NO_COMMENT_IDS_SQL,
    "commented_responses": COMMENTED_RESPONSES_SQL,
    "comment_columns": COMMENT_COLUMNS_SQL,
    "response_urls": RESPONSE_URLS_SQL,
    "unique_pages": UNIQUE_PAGES_SQL,
    "distinct_url_lookups": DISTINCT_URL_LOOKUPS_SQL,
    "export_url_lookups": EXPORT_URL_LOOKUPS_SQL,
    "write_url_csv": EXPORT_URL_LOOKUPS_SQL,
    "format_url_lookups": FORMAT_URL_LOOKUPS_SQL,
    "raw_in_classified": RAW_IN_CLASSIFIED_SQL,
    "merge_with_indicator": MERGE_WITH_INDICATOR_SQL,
    "merge_value_counts": MERGE_VALUE_COUNTS_SQL,
    "triage_by_section": TRIAGE_BY_SECTION_SQL,
    "build_training_set": BUILD_TRAINING_SET_SQL,
    "one_vs_all": ONE_VS_ALL_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "code_value_counts": CODE_VALUE_COUNTS_SQL,
    "coder_disagreement": CODER_DISAGREEMENT_SQL,
    "class_balance_by_source": CLASS_BALANCE_BY_SOURCE_SQL,
    "assign_target": ASSIGN_TARGET_SQL,
    "target_value_counts": TARGET_VALUE_COUNTS_SQL,
    "pages_missing_from_lookup": PAGES_MISSING_FROM_LOOKUP_SQL,
    "comment_free_share_by_org": COMMENT_FREE_SHARE_BY_ORG_SQL,
    "daily_response_volume": DAILY_RESPONSE_VOLUME_SQL,
    "top_pages_by_respondents": TOP_PAGES_BY_RESPONDENTS_SQL,
    "repeated_respondents": REPEATED_RESPONDENTS_SQL,
    "completion_time_by_section": COMPLETION_TIME_BY_SECTION_SQL,
    "late_lines_by_file": LATE_LINES_BY_FILE_SQL,
    "unparseable_values_by_file": UNPARSEABLE_VALUES_BY_FILE_SQL,
    "file_row_count_mismatch": FILE_ROW_COUNT_MISMATCH_SQL,
    "comment_length_histogram": COMMENT_LENGTH_HISTOGRAM_SQL,
    "reason_by_section": REASON_BY_SECTION_SQL,
    "device_share_by_week": DEVICE_SHARE_BY_WEEK_SQL,
    "approx_comment_free_share_sampled": APPROX_COMMENT_FREE_SHARE_SAMPLED_SQL,
    "approx_top_pages": APPROX_TOP_PAGES_SQL,
}
