"""Column expressions against hand-written cases and Python brute force."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedsift.functions.pii import PII_DETECTORS
from feedsift.functions.urls import page_from_link
from feedsift.functions.values import clean_comment, normalise_code, parse_export_time, parse_id
from feedsift.operators import privacy, urls


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_id(spark):
    values = ["12", "12.0", "12.7", " 12 ", "5000000000", "9223372036854775808", "x", None, "", "-1", "1e5",
              "1 2", "007", "Respondent ID", "\t42\n"]
    want = [12, 12, 12, 12, 5000000000, None, None, None, None, None, None, None, 7, None, 42]
    assert one_column(spark, values, parse_id) == want


def test_parse_export_time(spark):
    import datetime as dt

    values = ["05/03/2026 14:02:51", "00/00/0000 00:00:00", "31/02/2026 10:00:00", "1/2/2026 10:00:00", "",
              "not recorded", None, "01/02/2026 10:00:60", "29/02/2028 23:59:59", "01/02/2026 10:00:00\n"]
    want = [dt.datetime(2026, 3, 5, 14, 2, 51), None, None, None, None, None, None, None,
            dt.datetime(2028, 2, 29, 23, 59, 59), None]
    assert one_column(spark, values, parse_export_time) == want


def test_clean_comment(spark):
    values = [None, "", "  ", " a\r\n", "None", "N/A", " x ", "a\nb"]
    want = ["none", "none", "none", "a", "None", "N/A", " x ", "a\nb"]
    assert one_column(spark, values, clean_comment) == want


def test_normalise_code(spark):
    values = [" Finding - general ", "finding_specific", "OK ", "Ok", "", None, "Other"]
    want = ["finding-general", "finding-specific", "ok", "ok", "", None, "other"]
    assert one_column(spark, values, normalise_code) == want


LINKS = ["https://a.example/x/y/?q=1#f", "https://a.example", "/x y", None, "about:blank", "HTTPS://WWW.A.EXAMPLE/Help",
         "https://a.example/print/help", "https://a.example/search/all/", "http://", "", "   ",
         "https://a.example/searching", "https://a.example/m", "https://a.example/en/", "https://a.example/a//b"]
PAGES = ["/x/y", "/", "/x y", None, "about:blank", "/Help", "/help", "/search", "/", None, None, "/searching", "/",
         "/", "/a//b"]


def rules_df(spark):
    # The seven rewrite rules of the survey tables, in rule order.
    rows = [(10, "/search/all", "/search"), (20, "/search/advanced", "/search"), (30, "/search", "/search"),
            (40, "/print", ""), (50, "/sign-in/start", "/sign-in"), (60, "/m", ""), (70, "/en", "")]
    return spark.createDataFrame(rows, "rule_id bigint, match_prefix string, replacement string")


def test_pages_with_inline_rules(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(LINKS)], "i int, full_url string")
    got = [r["page"] for r in urls.with_page(df, rules_df(spark)).orderBy("i").collect()]
    assert got == PAGES


def test_pages_with_joined_rules(spark, monkeypatch):
    monkeypatch.setattr(urls, "MAX_INLINE_RULES", 0)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(LINKS)], "i int, full_url string")
    got = [r["page"] for r in urls.with_page(df, rules_df(spark)).orderBy("i").collect()]
    assert got == PAGES


def test_page_without_rules(spark):
    assert one_column(spark, ["https://x.example/a/?b"], page_from_link) == ["/a"]


# The detectors as published, run with Python's re in ASCII mode as the brute-force reference.
REFERENCE_PATTERNS = [
    ("{{EMAIL}}", r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    ("{{PHONE}}", r"\+\d{1,3} ?\(\d{3}\) ?\d{3}-\d{4}\b|(?:\+44 ?|\b0)\d{2,4} ?\d{3,4} ?\d{3,4}\b"),
    ("{{CARD}}", r"(?<!\d)\d{16}(?!\d)"),
    ("{{IP}}", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.])"),
]


def reference_scrub(text):
    if text is None:
        return None
    for marker, pattern in REFERENCE_PATTERNS:
        text = re.sub(pattern, marker, text, flags=re.ASCII)
    return text


# Made-up personal data for the test: invented addresses and numbers in reserved ranges.
EXAMPLES = [
    "Mail a.b@example.org or ring 020 7946 0000",
    "Sam Smith, https://example.org/help",
    None,
    "none",
    "+44 7700 900123 and +1 (555) 123-4567",
    "card 4111111111111111 and 41111111111111112",
    "ip 192.0.2.10, not 1.2.3.4.5 nor 999.1.1.1x",
    "é02079460000 and x02079460000",
    "The page shows {{title}}",
    "user.name+tag@sub.example.co.uk, \"quoted\"",
    "01234 567890",
]


def test_scrub_examples(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(EXAMPLES)], "i int, comment_why_you_came string")
    got = [r[0] for r in privacy.scrub_pii(df, cols=("comment_why_you_came",)).orderBy("i")
           .select("comment_why_you_came").collect()]
    assert got == [reference_scrub(t) for t in EXAMPLES]
    assert got[0] == "Mail {{EMAIL}} or ring {{PHONE}}"
    assert got[1] == EXAMPLES[1]


ALPHABET = st.sampled_from(list("0123456789 .@+-()abcXYZé_\n ") + ["020 7946 0", "+44 7700 900", "@x.example"])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(ALPHABET, max_size=30).map("".join), min_size=1, max_size=20))
def test_scrub_matches_python_and_is_idempotent(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, comment_why_you_came string")
    once = privacy.scrub_pii(df, cols=("comment_why_you_came",))
    twice = privacy.scrub_pii(once, cols=("comment_why_you_came",))
    got = [(r[0], r[1]) for r in once.join(twice.withColumnRenamed("comment_why_you_came", "again"), "i")
           .orderBy("i").select("comment_why_you_came", "again").collect()]
    assert [g[0] for g in got] == [reference_scrub(t) for t in texts]
    assert all(a == b for a, b in got)


def test_detector_list_order():
    assert [m for m, _ in PII_DETECTORS] == ["{{EMAIL}}", "{{PHONE}}", "{{CARD}}", "{{IP}}"]


@pytest.mark.parametrize("col_type", ["bigint"])
def test_scrub_skips_non_text(spark, col_type):
    df = spark.createDataFrame([(1, 2100000000)], f"i int, comment_number {col_type}")
    assert privacy.scrub_pii(df, cols=("comment_number",)).collect()[0][1] == 2100000000


def python_scrub(text, detectors):
    if text is None:
        return None
    for marker, pattern in detectors:
        text = re.sub(pattern, marker, text, flags=re.ASCII)
    return text


# Made-up extra detectors: a letter code the built-in guards cannot see, and
# a marker holding a digit, which must switch the digit guard off.
EXTENDED = [
    ("{{REF}}", r"REF-[A-Z]{4}"),
    ("{{IP}}", PII_DETECTORS[3][1]),
    ("{{EMAIL}}", PII_DETECTORS[0][1]),
    ("{{N0}}", r"(?<![0-9])[0-9]{5}(?![0-9])"),
    ("{{CARD}}", PII_DETECTORS[2][1]),
]


def test_scrub_with_extended_detectors(spark):
    texts = EXAMPLES + ["see REF-ABCD now", "12345 and 1.2.3.4", "REF-ABCDx a@b.example 4111111111111111"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, comment_why_you_came string")
    got = [r[0] for r in privacy.scrub_pii(df, cols=("comment_why_you_came",), detectors=EXTENDED)
           .orderBy("i").select("comment_why_you_came").collect()]
    assert got == [python_scrub(t, EXTENDED) for t in texts]


def test_scrub_stays_linear_under_a_pushed_filter(spark):
    df = spark.createDataFrame([(1, "a@b.example 020 7946 0000")], "i int, comment_why_you_came string")
    flagged = privacy.redacted_rows(privacy.scrub_pii(df, cols=("comment_why_you_came",)))
    plan = flagged._jdf.queryExecution().optimizedPlan().toString()
    # Project and pushed filter each hold one copy of the passes, the e-mail
    # pass twice (inside the digit guard and in its else branch).
    assert plan.count("regexp_replace") <= 2 * (len(PII_DETECTORS) + 1)
    assert flagged.count() == 1
