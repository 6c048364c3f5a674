"""Column expressions that turn survey links into site page paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedsift.functions.values import strip_ws

_SCHEME_HOST = r"^[A-Za-z0-9+.\-]+://[^/?#]*"
_QUERY_FRAGMENT = r"(?s)[?#].*\z"
_TRAILING_SLASHES = r"/+\z"


def page_from_link(link: Column) -> Column:
    """The site path of a link, before rewrite rules.

    Removes a leading scheme and host, then the query and fragment, then
    trailing slashes; an empty path becomes '/'. Text without '://' keeps
    its value apart from those removals. A NULL or blank link gives NULL.
    """
    p = F.regexp_replace(link, _SCHEME_HOST, "")
    p = F.regexp_replace(p, _QUERY_FRAGMENT, "")
    p = F.regexp_replace(p, _TRAILING_SLASHES, "")
    return F.when(strip_ws(link) != "", F.coalesce(F.nullif(p, F.lit("")), F.lit("/")))


def rule_matches(page: Column, prefix: Column) -> Column:
    """True when ``prefix`` equals the page or is followed in it by '/'."""
    return (page == prefix) | page.startswith(F.concat(prefix, F.lit("/")))


def apply_rule(page: Column, prefix_len: Column, replacement: Column) -> Column:
    """Replace the first ``prefix_len`` characters by ``replacement``; empty gives '/'."""
    out = F.concat(replacement, F.substr(page, prefix_len + 1))
    return F.coalesce(F.nullif(out, F.lit("")), F.lit("/"))


def _quote(text: str) -> str:
    """Quote text for a Java regular expression."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def rules_expression(page: Column, rules: list[tuple[str, str]]) -> Column:
    """Apply the first matching rule of an ordered list of (prefix, replacement).

    The prefixes form one anchored alternation in rule order; the regex
    engine tries alternatives in order, so the matched text is the prefix of
    the first rule that applies. Used when the rule table is small enough to
    travel inside the plan as literals; the table-driven join in
    ``feedsift.operators.urls`` handles any size.
    """
    if not rules:
        return page
    first = {}
    for prefix, replacement in rules:
        first.setdefault(prefix, replacement)
    pattern = "^(?:" + "|".join(_quote(p) for p, _ in rules) + ")(?=/|\\z)"
    hit = F.regexp_extract(page, pattern, 0)
    replacements = F.create_map(*[F.lit(x) for kv in first.items() for x in kv])
    rewritten = apply_rule(page, F.length(hit), F.element_at(replacements, hit))
    return F.when(page.rlike(pattern), rewritten).otherwise(page)
