"""Redaction of personal data and the audit tables that check it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedsift.functions.hashing import md5_prefix32
from feedsift.functions.pii import MARKERS, PII_DETECTORS, marker_count, redacted_pieces, scrub
from feedsift.functions.values import parse_id
from feedsift.schema import COMMENT_COLUMNS


def scrub_pii(df: DataFrame, cols=COMMENT_COLUMNS, detectors=PII_DETECTORS) -> DataFrame:
    """Replace personal data in the given text columns with typed markers.

    Other columns, and columns that are not text, pass through unchanged.
    """
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    targets = [c for c in cols if c in text]
    return df.withColumns({c: scrub(F.col(c), detectors) for c in targets})


def any_text_contains(df: DataFrame, needle: str = "{{"):
    """True when any text column contains ``needle``; NULL never matches."""
    conds = [
        F.coalesce(F.col(f"`{f.name}`").contains(needle), F.lit(False))
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType)
    ]
    return reduce(lambda a, b: a | b, conds, F.lit(False))


def redacted_rows(df: DataFrame) -> DataFrame:
    """Rows in which any text column carries a marker opening '{{' (typed ones included)."""
    return df.where(any_text_contains(df))


def pair_comments(raw: DataFrame, redacted: DataFrame, raw_key: str = "UserID", key: str = "respondent_id") -> DataFrame:
    """Raw comments (NAME_x) beside redacted comments (NAME_y) of the same respondent.

    An inner join on the parsed id: k raw lines and m redacted rows of one id
    give k * m rows. Comment columns are those whose name contains 'comment'.
    """
    raw_comments = [c for c in raw.columns if "comment" in c]
    red_comments = [c for c in redacted.columns if "comment" in c]
    left = raw.select(
        parse_id(F.col(raw_key)).alias("_raw_id"), *[F.col(f"`{c}`").alias(f"{c}_x") for c in raw_comments]
    )
    right = redacted.select(F.col(key), *[F.col(f"`{c}`").alias(f"{c}_y") for c in red_comments])
    joined = left.join(right, left["_raw_id"] == right[key], "inner")
    return joined.select(*[f"{c}_x" for c in raw_comments], key, *[f"{c}_y" for c in red_comments])


def markers_by_type(redacted: DataFrame, cols=COMMENT_COLUMNS, markers=MARKERS) -> DataFrame:
    """Occurrences of each marker per comment column, and rows containing it.

    One aggregation pass over the rows; the column-by-marker cells are
    unpivoted afterwards.
    """
    aggs = []
    cells = []
    for ci, c in enumerate(cols):
        for mi, m in enumerate(markers):
            n = marker_count(F.col(c), m)
            aggs += [F.sum(n).alias(f"m{ci}_{mi}"), F.sum((n > 0).cast("bigint")).alias(f"r{ci}_{mi}")]
            cells.append(F.struct(F.lit(c).alias("column_name"), F.lit(m).alias("marker"),
                                  F.col(f"m{ci}_{mi}").alias("markers"), F.col(f"r{ci}_{mi}").alias("rows")))
    totals = redacted.agg(*aggs)
    return (
        totals.select(F.explode(F.array(*cells)).alias("cell"))
        .select("cell.*")
        .where(F.col("markers") > 0)
    )


def introduces_marker(before: str, after: str, markers=MARKERS):
    """True when the redacted text holds more of some marker than the text before redaction."""
    return reduce(
        lambda a, b: a | b,
        [marker_count(F.col(after), m) > marker_count(F.col(before), m) for m in markers],
    )


def found_markers(before_cols, after_cols, markers=MARKERS):
    """Sorted distinct marker names (without braces) that redaction introduced in any column.

    Each text is bound once, so a redaction behind it is not repeated for
    every marker.
    """

    def introduced(text: Column) -> Column:
        more = [marker_count(text["after"], m) > marker_count(text["before"], m) for m in markers]
        return F.array(*[F.when(hit, F.lit(m.strip("{}"))) for hit, m in zip(more, markers)])

    texts = F.array(*[F.struct(F.col(b).alias("before"), F.col(a).alias("after")) for b, a in zip(before_cols, after_cols)])
    return F.array_sort(F.array_distinct(F.array_compact(F.flatten(F.transform(texts, introduced)))))


CONTEXT_CHARS = 40
# Markers have six characters or more, so this many pieces hold the context.
_CONTEXT_PIECES = 2 * (CONTEXT_CHARS // 6 + 1) + 1


def _context(pieces: Column, first: Column, count: Column, from_end: bool) -> Column:
    """The CONTEXT_CHARS characters at one end of some pieces, as they read after redaction."""
    edge = lambda text: F.right(text, F.lit(CONTEXT_CHARS)) if from_end else F.left(text, F.lit(CONTEXT_CHARS))
    shown = F.transform(F.slice(pieces, first, count), lambda p: F.coalesce(p["marker"], edge(p["text"])))
    return edge(F.array_join(shown, ""))


def redaction_spans(responses: DataFrame, cols=COMMENT_COLUMNS, detectors=PII_DETECTORS, key: str = "respondent_id") -> DataFrame:
    """Every piece of text that redaction replaces, with its redacted surroundings, for a person to judge.

    ``sample_key`` is spread evenly from 0 to 1 and depends only on key,
    column and number of the piece: rows below p are a sample of that share
    that never changes. Rows equal in every column count once. The rows hold
    personal data: write them only where the caller says.
    """
    found = []
    for c in cols:
        cut = responses.where(scrub(F.col(c), detectors) != F.col(c)).select(key, redacted_pieces(F.col(c), detectors).alias("pieces"))
        places = F.filter(F.sequence(F.lit(1), F.size("pieces")), lambda i: F.element_at("pieces", i)["marker"].isNotNull())
        found.append(cut.select(key, F.lit(c).alias("column_name"), "pieces", F.posexplode(places).alias("span_no", "at")))
    spans = reduce(DataFrame.unionByName, found)
    first = F.greatest(F.col("at") - _CONTEXT_PIECES, F.lit(1))
    piece, number = F.element_at("pieces", F.col("at")), F.col("span_no") + 1
    name = F.concat_ws(":", F.col(key).cast("string"), "column_name", number.cast("string"))
    return spans.select(
        key, "column_name", number.alias("span_no"), F.btrim(piece["marker"], F.lit("{}")).alias("marker"), piece["text"].alias("span"),
        _context(F.col("pieces"), first, F.col("at") - first, True).alias("text_before"),
        _context(F.col("pieces"), F.col("at") + 1, F.lit(_CONTEXT_PIECES), False).alias("text_after"),
        (md5_prefix32("redaction", name) / F.lit(2.0**32)).alias("sample_key"),
    ).distinct()


def changed_redactions(responses: DataFrame, new_detectors, cols=COMMENT_COLUMNS, detectors=PII_DETECTORS) -> DataFrame:
    """Comments that other redaction rules would redact differently, under both sets of rules, never as written."""
    comments = F.array(*[F.struct(F.lit(c).alias("column_name"), scrub(F.col(c), detectors).alias("redacted_now"),
                                  scrub(F.col(c), new_detectors).alias("redacted_new")) for c in cols])
    rows = responses.select("respondent_id", "file_id", F.explode(comments).alias("comment"))
    return rows.select("respondent_id", "file_id", "comment.*").where(F.col("redacted_now") != F.col("redacted_new"))
