"""Redacted pieces of text against a plain Python search, on made-up comments."""

import re

from feedsift.functions.pii import PII_DETECTORS
from feedsift.operators import privacy
from feedsift.schema import COMMENT_COLUMNS

# Made-up comments; all addresses and numbers are invented.
COMMENTS = [
    "none",
    "mail jo@mail.example, al@mail.example or call 020 7946 0018 soon",
    "{{PHONE}} typed, then 020 7946 0018",
    "020 7946 0018",
    "1234567812345678 10.1.2.3 a10.1.2.3@x.example 10.1.2.3.4",
    "🙂" * 60 + "+44 7700 900123" + "é" * 60,
    "jo@mail.example" + " " + "0207 946 0018 " * 12 + "end",
    "jo@mail.example020 7946 0018",
    "no data",
]


def pieces(text):
    """(text, marker) pieces, found pass by pass in what is left."""
    found = [(text, None)]
    for marker, pattern in PII_DETECTORS:
        cut = []
        for part, known in found:
            if known:
                cut.append((part, known))
                continue
            at = 0
            for match in re.finditer(pattern, part):
                cut += [(part[at:match.start()], None), (match[0], marker)]
                at = match.end()
            cut.append((part[at:], None))
        found = cut
    return found


def test_spans_and_context(spark):
    rows = [(i, 1, text, "none", "none", COMMENTS[-2]) for i, text in enumerate(COMMENTS)] * 2
    table = spark.createDataFrame(rows, ["respondent_id", "file_id", *COMMENT_COLUMNS])
    want = set()
    for key, _, *comments in rows:
        for column, text in zip(COMMENT_COLUMNS, comments):
            found, number = pieces(text), 0
            for k, (span, marker) in enumerate(found):
                if marker:
                    number += 1
                    before, after = ("".join(m or t for t, m in part) for part in (found[:k], found[k + 1:]))
                    want.add((key, column, number, marker.strip("{}"), span, before[-40:], after[:40]))
    spans = privacy.redaction_spans(table).collect()
    assert len(spans) == len(want) and {tuple(r)[:-1] for r in spans} == want
    assert all(0 <= r["sample_key"] < 1 for r in spans) and len({r["sample_key"] for r in spans}) == len(spans)
    redacted = {r["respondent_id"]: r[COMMENT_COLUMNS[0]] for r in privacy.scrub_pii(table).collect()}
    assert redacted == {i: "".join(m or t for t, m in pieces(text)) for i, text in enumerate(COMMENTS)}


def test_only_changed_redactions_are_listed(spark):
    table = spark.createDataFrame([(1, 2, "see HTTPS://a.example/b now", "none", "call 020 7946 0018", "http:// x")],
                                  ["respondent_id", "file_id", *COMMENT_COLUMNS])
    new = (*PII_DETECTORS, ("{{URL}}", r"(?i:https?://)[^ \t\r\n]+"))
    assert [tuple(r) for r in privacy.changed_redactions(table, new).collect()] == [
        (1, 2, COMMENT_COLUMNS[0], "see HTTPS://a.example/b now", "see {{URL}} now")]
    assert privacy.changed_redactions(table, PII_DETECTORS).isEmpty()
