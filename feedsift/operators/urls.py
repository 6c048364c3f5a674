"""Page paths from survey links, rewrite rules and the content lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.functions.urls import apply_rule, page_from_link, rules_expression

# Rule tables up to this size travel inside the plan as literals; larger
# ones are applied with an equi-join on candidate prefixes.
MAX_INLINE_RULES = 1000

def _epoch():
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))


def _rule_rows(rules: DataFrame):
    """The ordered (prefix, replacement) list when the table is small, else None."""
    rows = (
        rules.select("rule_id", "match_prefix", "replacement")
        .orderBy("rule_id")
        .limit(MAX_INLINE_RULES + 1)
        .collect()
    )
    if len(rows) > MAX_INLINE_RULES:
        return None
    return [(r["match_prefix"], r["replacement"]) for r in rows]


def _path_prefixes(page):
    """Every prefix of a path that ends just before a '/', plus the path itself."""
    parts = F.split(page, "/", -1)
    return F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda i: F.array_join(F.slice(parts, 1, i), "/"),
    )


def _rules_by_join(df: DataFrame, source: str, target: str, rules: DataFrame) -> DataFrame:
    """Apply rules of any size: candidate prefixes of each distinct path joined to the rules."""
    paths = df.select(F.col(source).alias("_path")).where(F.col("_path").isNotNull()).distinct()
    candidates = paths.select("_path", F.explode(_path_prefixes(F.col("_path"))).alias("match_prefix"))
    best = (
        candidates.join(rules.select("rule_id", "match_prefix", "replacement"), "match_prefix")
        .groupBy("_path")
        .agg(F.min_by(F.struct("match_prefix", "replacement"), F.col("rule_id")).alias("_rule"))
    )
    mapping = best.select(
        "_path",
        apply_rule(F.col("_path"), F.length("_rule.match_prefix"), F.col("_rule.replacement")).alias("_rewritten"),
    )
    out = df.join(mapping, df[source] == mapping["_path"], "left")
    return out.withColumn(target, F.coalesce(F.col("_rewritten"), F.col(source))).drop("_path", "_rewritten")


def with_page(df: DataFrame, rules: DataFrame, link: str = "full_url", page: str = "page") -> DataFrame:
    """Add the cleaned page path of ``link`` after the first matching rewrite rule."""
    rule_list = _rule_rows(rules)
    staged = df.withColumn("_page_raw", page_from_link(F.col(link)))
    if rule_list is not None:
        return staged.withColumn(page, rules_expression(F.col("_page_raw"), rule_list)).drop("_page_raw")
    return _rules_by_join(staged, "_page_raw", page, rules).drop("_page_raw")


def clean_urls(raw: DataFrame, rules: DataFrame, link: str = "Link") -> DataFrame:
    """One row per distinct non-NULL link with its cleaned page path."""
    links = raw.select(F.col(link).alias("full_url")).where(F.col("full_url").isNotNull()).distinct()
    return with_page(links, rules).select("full_url", "page")


def reduce_lookup(content_pages: DataFrame) -> DataFrame:
    """One metadata row per page: the latest update; ties to the smallest section, then org (NULLs last).

    A single hash aggregation with map-side combine, so a page listed many
    times never gathers its rows in one place.
    """
    best = F.min(
        F.struct(
            F.timestamp_diff("MICROSECOND", F.col("updated_at"), _epoch()).alias("k0"),
            F.col("section").isNull().alias("k1"),
            F.col("section").alias("k2"),
            F.col("org").isNull().alias("k3"),
            F.col("org").alias("k4"),
        )
    )
    return content_pages.groupBy("page").agg(best.alias("_b")).select(
        "page", F.col("_b.k2").alias("section"), F.col("_b.k4").alias("org")
    )


def attach_metadata(df: DataFrame, lookup: DataFrame, page: str = "page") -> DataFrame:
    """Left-join page metadata; the reduced lookup has one row per page, so no row is added."""
    return df.join(lookup.withColumnRenamed("page", page), page, "left")


def enrich_pages(pages: DataFrame, content_pages: DataFrame) -> DataFrame:
    """Distinct non-NULL pages with their section, org and whether the lookup knows them."""
    lookup = reduce_lookup(content_pages).withColumn("found", F.lit(True))
    distinct_pages = pages.select("page").where(F.col("page").isNotNull()).distinct()
    return distinct_pages.join(lookup, "page", "left").select(
        "page", "section", "org", F.coalesce(F.col("found"), F.lit(False)).alias("found")
    )


def unique_pages(cleaned: DataFrame) -> DataFrame:
    """The distinct cleaned pages that need metadata (case-sensitive)."""
    return cleaned.select("page").where(F.col("page").isNotNull()).distinct()


def distinct_url_lookups(cleaned: DataFrame) -> DataFrame:
    """Distinct (full_url, page, section, org); NULL equals NULL."""
    return cleaned.select("full_url", "page", "section", "org").distinct()


def null_text_to_null(col: str):
    """The exact text 'null' becomes a missing value; anything else is kept."""
    c = F.col(col).cast("string")
    return F.when(c == "null", F.lit(None).cast("string")).otherwise(c).alias(col)


def format_url_lookups(df: DataFrame, run_time: str, columns=("page", "section", "org")) -> DataFrame:
    """Cast columns to text, turn 'null' into NULL and stamp one run time on every row.

    ``run_time`` is 'yyyy-MM-dd HH:mm:ss' text fixed by the caller for the
    whole run.
    """
    stamp = F.to_timestamp_ntz(F.lit(run_time), F.lit("yyyy-MM-dd HH:mm:ss")).cast("string")
    return df.select(*[null_text_to_null(c) for c in columns], stamp.alias("lookup_date"))
