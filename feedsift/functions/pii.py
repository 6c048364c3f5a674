"""Pattern-based redaction of personal data in free text.

Each detector is a (marker, Java regular expression) pair; redaction runs
the passes in order, replacing every match left to right. Names and URLs
are deliberately not detected. Patterns spell word boundaries and digits
in ASCII terms so that accented letters next to a number do not change the
result.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = "A-Za-z0-9_"

# Detectors in the order they run. The e-mail and phone expressions are the
# survey's published patterns with \d written as [0-9] and \b written as an
# explicit ASCII look-around; card numbers are 16 digits with no digit on
# either side; IPv4 addresses are four dot-joined groups of 1-3 digits with
# no digit or dot on either side. Repeated groups are possessive: they would
# else recurse once per repeat and overflow the stack on very long text.
PII_DETECTORS: tuple[tuple[str, str], ...] = (
    ("{{EMAIL}}", r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    (
        "{{PHONE}}",
        r"\+[0-9]{1,3} ?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![" + _WORD + r"])"
        r"|(?:\+44 ?|(?<![" + _WORD + r"])0)[0-9]{2,4} ?[0-9]{3,4} ?[0-9]{3,4}(?![" + _WORD + r"])",
    ),
    ("{{CARD}}", r"(?<![0-9])[0-9]{16}(?![0-9])"),
    ("{{IP}}", r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9.])"),
)

MARKERS = tuple(marker for marker, _ in PII_DETECTORS)

# What every match of a built-in detector contains: an '@' for e-mail, a
# digit for the others. Detectors a caller adds run unguarded.
_NEEDS = {
    PII_DETECTORS[0]: "@",
    PII_DETECTORS[1]: "digit",
    PII_DETECTORS[2]: "digit",
    PII_DETECTORS[3]: "digit",
}


def scrub(col: Column, detectors=PII_DETECTORS) -> Column:
    """Redact one text column; NULL stays NULL and redacting twice changes nothing.

    The passes run in order as one nested expression. A cheap test on the
    original text skips a run of consecutive built-in passes that cannot
    match: no '@' means no e-mail, no digit means no phone, card or IP
    number. The test on the original text is valid because no marker holds
    an '@' or a digit (a test is dropped if some marker does). Each pass
    reads the one before it once, so for the built-in detectors the
    expression stays linear even where Catalyst inlines it into a filter.
    """
    marker_text = "".join(m for m, _ in detectors)
    tests = {}
    if "@" not in marker_text:
        tests["@"] = F.instr(col, "@") > 0
    if not any(ch.isdigit() for ch in marker_text):
        tests["digit"] = col.rlike("[0-9]")
    out = col
    for need, run in groupby(detectors, key=lambda d: _NEEDS.get(tuple(d))):
        passed = out
        for marker, pattern in run:
            passed = F.regexp_replace(passed, pattern, marker)
        out = F.when(tests[need], passed).otherwise(out) if need in tests else passed
    return out


def redacted_pieces(col: Column, detectors=PII_DETECTORS) -> Column:
    """The text cut into (text, marker) pieces; ``marker`` is what replaces a piece, NULL where it stays.

    Joined again with markers in place, the pieces give what :func:`scrub`
    returns. Each pass searches only what earlier ones left. No detector
    tells the end of the text from a marker's brace beside it, so cutting
    there changes no match.
    """
    pieces = F.array(_piece(col, None))
    for marker, pattern in detectors:
        pieces = F.flatten(F.transform(pieces, _cutter(marker, pattern)))
    return pieces


def _piece(text: Column, marker: str | None) -> Column:
    return F.struct(text.alias("text"), F.lit(marker).cast("string").alias("marker"))


def _cutter(marker: str, pattern: str):
    """Cuts a piece that is still text into the matches of ``pattern`` and what lies between them."""

    def cut(piece: Column) -> Column:
        between = F.transform(F.split(piece["text"], pattern, -1), lambda text: _piece(text, None))
        found = F.transform(F.regexp_extract_all(piece["text"], F.lit(pattern), F.lit(0)), lambda text: _piece(text, marker))
        turns = F.flatten(F.zip_with(between, found, lambda a, b: F.array(a, b)))
        return F.when(piece["marker"].isNull(), F.filter(turns, lambda p: p.isNotNull())).otherwise(F.array(piece))

    return cut


def marker_count(col: Column, marker: str) -> Column:
    """Number of non-overlapping occurrences of a marker text in a column."""
    return F.coalesce(
        ((F.length(col) - F.length(F.replace(col, F.lit(marker), F.lit("")))) / len(marker)).cast("bigint"),
        F.lit(0).cast("bigint"),
    )
