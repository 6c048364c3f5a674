"""Allowing and blocking web pages by rules and by learnt path templates.

Explicit rules come first. Pages they judge also serve as labelled pages:
from them a tree of path templates is learnt that judges all other pages.

1. Segments of a path that look variable (numbers, dates, ids) become
   wildcards. Going down from each host, a node with many rare children has
   them replaced by one wildcard as well.
2. Sibling branches of a host whose share of blocked pages does not differ
   significantly from that of all siblings are merged and share evidence.
3. A template's purity is its share of blocked labelled pages, smoothed
   towards the purity of the same template over all hosts, which is in turn
   smoothed towards its parent template. Above one half, it is rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.operators.salting import salted_lookup
from feedsift.sources.workspace import Stages

#: (verdict, host and path). A rule covers its host and all subdomains.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

MANY_CHILDREN = 20
RARE_SHARE = 0.05
SIGNIFICANT = 1.96
PRIOR_PAGES = 5.0

_VARIABLE = (
    (r"^[0-9]{4}-[0-9]{2}(-[0-9]{2})?$", "{date}"),
    (r"^[0-9]+$", "{n}"),
    (r"^[0-9]+(\.[A-Za-z]+)$", "{n}$1"),
    (r"^(?=.*[0-9])[0-9A-Fa-f-]{8,}$", "{id}"),
    (r"^.*[0-9]{4,}.*$", "{id}"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path up to ``?``, ``#`` or the end.

    Both are empty for NULL and for text without ``://``.
    """
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.char_length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def apply_rules(host: Column, path: Column, rules: tuple = RULES) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits; NULL where none does."""
    rule = verdict = F.lit(None).cast("string")
    for what, text in sorted(rules, key=lambda r: len(r[1])):
        site, slash, start = text.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(what)).otherwise(verdict)
    return rule, verdict


def segments(path: Column) -> Column:
    """The generalised segments of a path."""
    general = lambda s: reduce(lambda seg, rule: F.regexp_replace(seg, *rule), _VARIABLE, s)
    return F.transform(F.filter(F.split(path, "/"), lambda s: s != ""), general)


def _shape(host: Column, parts: Column) -> Column:
    return F.concat_ws("/", host, parts)


def grow_templates(shapes: DataFrame, stages: Stages) -> DataFrame:
    """(shape, host, nodes, pages, labelled, blocked): the path from the root to each shape's template.

    ``shapes`` has one row per (host, parts). ``nodes`` lists the templates
    of the first 0, 1, 2 ... segments, after rare children of crowded nodes
    became ``*``. Where all that follows a template belongs to one shape,
    the rest of it stands as one segment, joined by ``|``: there is nothing
    to tell apart, and a very deep path takes no longer than others.
    """
    grown = shapes.withColumns({"shape": _shape(F.col("host"), F.col("parts")), "at": F.lit(""),
                                "nodes": F.array(F.lit(""))})
    depth = 0
    while not grown.where(F.size("parts") > depth).isEmpty():
        here = F.get("parts", F.lit(depth))
        children = grown.where(here.isNotNull()).groupBy("host", "at", here.alias("seg")).agg(
            F.sum("pages").alias("n"), F.count(F.lit(1)).alias("shapes"))
        alone = children.groupBy("at").agg(F.sum("shapes").alias("shapes"), F.min("host").alias("host"), F.min("seg").alias("seg"))
        alone = alone.where("shapes = 1").select("host", "at", "seg", F.lit(False).alias("rare"))
        crowded = children.groupBy("host", "at").agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("total"))
        rare = (children.join(crowded, ["host", "at"])
                .where((F.col("kinds") > MANY_CHILDREN) & (F.col("n") < RARE_SHARE * F.col("total")))
                .select("host", "at", "seg", F.lit(True).alias("rare")))
        rest = F.array_join(F.slice("parts", depth + 1, F.size("parts")), "|")
        step = F.concat("at", F.lit("/"), F.when(F.col("rare"), "*").when(~F.col("rare"), rest).otherwise(F.col("seg")))
        ended = F.when(F.col("rare") | F.col("rare").isNull(), F.col("parts")).otherwise(F.slice("parts", 1, depth + 1))
        grown = (grown.withColumn("seg", here).join(rare.union(alone), ["host", "at", "seg"], "left")
                 .withColumn("at", F.when(F.col("seg").isNull(), F.col("at")).otherwise(step))
                 .withColumn("nodes", F.when(F.col("seg").isNull(), F.col("nodes")).otherwise(F.array_append("nodes", F.col("at"))))
                 .withColumn("parts", ended).drop("seg", "rare"))
        depth += 1
        grown = stages.store(grown, f"grown{depth}")  # else the plan would double with every segment
        stages.discard(f"grown{depth - 1}")
    return grown.select("shape", "host", "nodes", "pages", "labelled", "blocked")


def _smoothed(blocked: Column, labelled: Column, prior: Column) -> Column:
    return (blocked + F.lit(PRIOR_PAGES) * prior) / (labelled + F.lit(PRIOR_PAGES))


def template_purity(grown: DataFrame, stages: Stages) -> DataFrame:
    """(shape, purity): the smoothed share of blocked pages of every shape's template."""
    counts = [F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")]
    nodes = grown.select("host", F.explode("nodes").alias("node"), "labelled", "blocked").groupBy("host", "node").agg(*counts)
    nodes = stages.store(nodes.withColumn("parent", F.when(F.col("node") != "", F.regexp_replace("node", "/[^/]*$", ""))),
                         "nodes")

    # The same template over all hosts, each smoothed towards its parent.
    overall = stages.store(nodes.groupBy("node", "parent").agg(*counts), "overall")
    level = overall.where("node = ''").select("node", F.coalesce(F.try_divide("blocked", "labelled"), F.lit(0.0)).alias("general"))
    general = level
    slashes = F.regexp_count("node", F.lit("/"))
    for depth in range(1, (overall.agg(F.max(slashes)).first()[0] or 0) + 1):
        below = overall.where(slashes == depth)
        level = below.join(level.withColumnRenamed("node", "parent"), "parent").select(
            "node", _smoothed(F.col("blocked"), F.col("labelled"), F.col("general")).alias("general"))
        level = stages.store(level, "general")
        general = general.union(level)

    # Siblings that differ from each other by chance only share their evidence.
    siblings = nodes.where("parent is not null").groupBy("host", "parent").agg(
        F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    share = F.col("all_blocked") / F.col("all_labelled")
    spread = F.sqrt(share * (1 - share) / F.col("labelled"))
    alike = F.abs(F.col("blocked") / F.col("labelled") - share) <= F.lit(SIGNIFICANT) * spread
    compared = nodes.join(siblings, ["host", "parent"], "left").withColumn(
        "merged", F.when(F.col("labelled") > 0, alike).otherwise(F.lit(False)))
    pooled = compared.where("merged").groupBy("host", "parent").agg(
        F.sum("labelled").alias("pool_labelled"), F.sum("blocked").alias("pool_blocked"))
    evidence = compared.join(pooled, ["host", "parent"], "left").select(
        "host", "node", F.when(F.col("merged"), F.col("pool_labelled")).otherwise(F.col("labelled")).alias("labelled"),
        F.when(F.col("merged"), F.col("pool_blocked")).otherwise(F.col("blocked")).alias("blocked"))
    leaves = grown.select("shape", "host", F.element_at("nodes", -1).alias("node"))
    return (leaves.join(evidence, ["host", "node"]).join(general, "node")
            .select("shape", _smoothed(F.col("blocked"), F.col("labelled"), F.col("general")).alias("purity")))


def filter_urls(pages: DataFrame, rules: tuple = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, template_purity) of every page of (page_id, url).

    ``rule`` is the rule that decides, else NULL, and then the path
    template decides: ``block`` above one half. With no labelled pages at
    all, every template is allowed. Repeated rows are judged alike.
    """
    stages = Stages(pages.sparkSession, "urls")
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = apply_rules(F.col("host"), F.col("path"), rules)
    judged = split.withColumns({"rule": rule, "ruled": verdict, "parts": segments(F.col("path"))})
    shapes = judged.groupBy("host", "parts").agg(
        F.count(F.lit(1)).alias("pages"), F.count("ruled").alias("labelled"), F.count_if(F.col("ruled") == "block").alias("blocked"))
    grown = stages.store(grow_templates(stages.store(shapes, "shapes"), stages), "templates")
    purity = stages.store(template_purity(grown, stages), "purity")
    rated = salted_lookup(judged.withColumn("shape", _shape(F.col("host"), F.col("parts"))), purity, "shape",
                          F.col("page_id"), "left")
    learnt = F.when(F.col("purity") > 0.5, "block").otherwise("allow")
    return rated.select("page_id", "host", "path", "rule", F.coalesce("ruled", learnt).alias("verdict"),
                        F.col("purity").alias("template_purity"))
