"""Words, weeks and waiting files on hand-worked rows; all answers are made up."""

import datetime as dt
import random
from collections import Counter
from fractions import Fraction

from feedsift.operators import reports, trends
from feedsift.schema import COMMENT_COLUMNS


def test_distinctive_words_match_exact_fractions(spark):
    # Made-up comments.
    comments = [
        ("tax", "Tax refund! TAX", "none"), ("tax", "refund for jo@mail.example", "tax"), ("tax", "café wait", "none"),
        ("pay", "pay the fine", "wait"), ("pay", "fine {{EMAIL}} refund", "none"), (None, "tax е́ wait", "none"), (None, "lost", "lost lost"),
    ]
    rows = [(s, a, b, "none", "none") for s, a, b in comments]
    table = spark.createDataFrame(rows, ["section", *COMMENT_COLUMNS])
    words = [(s, set(w.split())) for s, w in (
        ("tax", "tax refund"), ("tax", "refund for tax"), ("tax", "café wait"), ("pay", "pay the fine wait"),
        ("pay", "fine refund"), (None, "tax е́ wait"), (None, "lost"))]
    size, want = Counter(s for s, _ in words), []
    for section in size:
        leads = []
        for word in {w for s, found in words if s == section for w in found}:
            here = sum(word in found for s, found in words if s == section)
            there = sum(word in found for s, found in words if s != section)
            share, elsewhere = Fraction(here, size[section]), Fraction(there, len(words) - size[section])
            if share > elsewhere:
                leads.append((elsewhere - share, word, here, float(share), float(elsewhere)))
        want += [(section, k, word, *rest) for k, (_, word, *rest) in enumerate(sorted(leads)[:3], 1)]
    assert sorted(map(tuple, trends.distinctive_words(table, top=3).collect()), key=str) == sorted(want, key=str)
    alone = trends.distinctive_words(table.where("section = 'pay'")).collect()
    assert {(r["word"], r["share"], r["share_elsewhere"]) for r in alone} == {
        ("fine", 1.0, 0.0), ("pay", 0.5, 0.0), ("refund", 0.5, 0.0), ("the", 0.5, 0.0), ("wait", 0.5, 0.0)}


def test_missing_weeks_raise_no_alarm(spark):
    # Mondays: 2 and 9 March have rows, 16 March none (its files are missing), 23 March and 4 May have rows again.
    days = {"/a": ["03-02", "03-08", "03-09", "03-23", "03-29", "05-04"], "/b": ["03-02", "03-09", "03-10", "03-25"], "/new": ["03-23"]}
    rows = [(p, dt.datetime.fromisoformat(f"2026-{d}T12:00:00")) for p, found in days.items() for d in found] + [(None, dt.datetime(2026, 3, 9)), ("/a", None)]
    found = trends.weekly_rise(spark.createDataFrame(rows, "page string, start_date timestamp_ntz")).collect()
    got = {(r["page"], str(r["week_start"])[5:]): (r["responses"], r["expected"]) for r in found}
    assert got == {
        ("/a", "03-02"): (2, None), ("/b", "03-02"): (1, None),
        ("/a", "03-09"): (1, 3 * 2 / 3), ("/b", "03-09"): (2, 3 * 1 / 3),
        ("/a", "03-23"): (2, 4 * 3 / 6), ("/b", "03-23"): (1, 4 * 3 / 6), ("/new", "03-23"): (1, 0.0),
        ("/a", "05-04"): (1, None),
    }


def test_respondents_waiting_for_files(spark):
    at = lambda day: dt.datetime(2026, 3, day)
    files = [(1, "a", at(1), at(2), at(5), 1), (2, "b", at(1), at(2), at(6), 2), (3, "c", at(1), at(2), at(7), 1), (4, "d", at(1), at(2), at(6), 2)]
    files = spark.createDataFrame(files, "file_id long, file_name string, window_start timestamp_ntz, window_end timestamp_ntz,"
                                         "downloaded_at timestamp_ntz, header_rows int")
    lines = [("1", 1), ("1.0", 2), ("1", 2), ("2", 2), ("3", 2), ("3", 3), ("Respondent ID", 2), ("9", 77)]
    rows = reports.files_to_download_again(spark.createDataFrame(lines, "UserID string, file_id long"), files).collect()
    assert sorted((r["file_id"], r["lines"], r["missing_respondents"], r["outdated_respondents"]) for r in rows) == [(2, 4, 1, 1), (4, 0, 0, 0)]
