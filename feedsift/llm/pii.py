"""Personal data in text: fixed formats, and identifiers learnt from their context.

E-mail addresses, IP addresses, payment cards and phone numbers in their
usual formats are found by expressions. They are also the seeds of a search
for identifiers in other formats, such as phone numbers without a country
code:

1. Every number or address-like token is a mention: its value, and the word
   in front of it, the cue.
2. Cues and values form a graph. A cue scores the smoothed share of its
   values that are known identifiers of a kind; an unknown value scores as
   its best cue. Scores are computed in rounds, so that newly found values
   support further cues, until a round changes nothing.
3. Values that reach ACCEPT are reported wherever they are mentioned after
   such a cue.

All of it is made of SQL functions. The expressions never back up over
what they have read, so their time is linear in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.operators.salting import salted_lookup
from feedsift.sources.workspace import Stages

#: Kinds in the order in which spans with the same start are listed.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
MENTION = (r"(?<![0-9])[+(]{0,2}[0-9](?:[\x20().-]{0,2}+[0-9]){5,}+"
           r"|(?<![^\x20\x09-\x0D@])[^\x20\x09-\x0D@]++@[^\x20\x09-\x0D@]++")
CUE_CHARACTERS = 40

SMOOTHING = 2.0
#: An unknown value speaks against a cue by so much of a value of another kind.
UNKNOWN_WEIGHT = 0.25
MIN_SEEDS = 3
ACCEPT = 0.6


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_valid(kind: str, value: Column) -> Column:
    """Whether text in the format of ``kind`` can be one."""
    if kind == "ip":
        part = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|(?<=0))"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str) -> Column:
    """Every match as (gap, value): the text since the match before, and the matched text."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    return F.zip_with(F.slice(gaps, 1, F.size(values)), values,
                      lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))


def _located(matches: Column, keep, make) -> Column:
    """``make(start, end, match)`` of all matches for which ``keep(match)`` holds."""

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + F.char_length(match["gap"])
        end = start + F.char_length(match["value"])
        found = F.when(keep(match), F.array_append(state["found"], make(start, end, match))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    sample = F.struct(F.lit("").alias("gap"), F.lit("").alias("value"))
    none = F.slice(F.array(make(F.lit(0), F.lit(0), sample)), 1, 0)
    return F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda state: state["found"])


def _span(start: Column, end: Column, order: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), order.cast("int").alias("kind"), end.cast("int").alias("end"))


def base_spans(text: Column, kind: str) -> Column:
    """(start, kind, end) of the valid matches of one format; code points, end exclusive."""
    order = F.lit(list(FORMATS).index(kind))
    return _located(_matches(text, FORMATS[kind]), lambda m: is_valid(kind, m["value"]), lambda s, e, _: _span(s, e, order))


def _known_kind(value: Column) -> Column:
    """Kind of a mention that is, or holds, an identifier in its usual format; else NULL."""
    kind = F.lit(None).cast("int")
    for order, (name, pattern) in reversed(list(enumerate(FORMATS.items()))):
        inside = F.regexp_extract(value, pattern, 0)
        kind = F.when((inside != "") & is_valid(name, inside), F.lit(order)).otherwise(kind)
    return kind


def mentions(text: Column) -> Column:
    """(start, end, cue, value, known) of every number or address-like token."""
    cue = lambda gap: F.lower(F.regexp_extract(F.right(gap, F.lit(CUE_CHARACTERS)), r"([^\x20\x09-\x0D]++)[\x20\x09-\x0D]*+$", 1))
    return _located(
        _matches(text, MENTION), lambda m: F.lit(True),
        lambda s, e, m: F.struct(s.alias("start"), e.alias("end"), cue(m["gap"]).alias("cue"), m["value"].alias("value"),
                                 _known_kind(m["value"]).alias("known")))


def learn_identifiers(graph: DataFrame, stages: Stages) -> DataFrame:
    """(cue, value, kind) of unknown values accepted as identifiers.

    ``graph`` has one row per (cue, value, known). The kind of an unknown
    address is e-mail; a number takes the kind of its cue's numbers.

    Scores are passed on in steps of 0.01, at most 1, the score of a known
    identifier. So their sum cannot grow forever, and the search ends with
    the first round that does not raise it.
    """
    address = F.col("value").contains("@")
    edges = graph.where("cue != ''").withColumn("address", address)
    scored = edges.where("known is not null").select("cue", "value", "address", F.col("known").alias("kind"), F.lit(1.0).alias("score"))
    seeds = stages.store(scored, "seeds")
    weight = F.when(F.col("known").isNull(), F.lit(UNKNOWN_WEIGHT)).otherwise(F.lit(1.0))
    totals = stages.store(edges.groupBy("cue", "address").agg(F.sum(weight).alias("n")), "cues")
    unknown = edges.where("known is null").select("cue", "value", "address")
    step = F.least(F.ceil(F.round(F.col("score") * 100, 6)) / 100, F.lit(1.0))
    reached, turn = -1, 0
    while True:
        cues = (scored.groupBy("cue", "address", "kind").agg(F.sum("score").alias("support"), F.count(F.lit(1)).alias("values"))
                .where(F.col("values") >= MIN_SEEDS).join(totals, ["cue", "address"])
                .withColumn("score", F.col("support") / (F.col("n") + F.lit(SMOOTHING))).where(F.col("score") >= ACCEPT)
                .select("cue", "address", "kind", step.alias("score")))
        keyed = lambda df: df.withColumn("key", F.concat(F.col("address").cast("string"), "cue"))
        found = salted_lookup(keyed(unknown), keyed(cues).drop("cue", "address"), "key", F.col("value")).drop("key")
        best = found.groupBy("value").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"), F.max("score").alias("score"))
        spread = salted_lookup(unknown, best, "value", F.col("cue"))
        scored = stages.store(seeds.union(spread.select(seeds.columns)), f"scores{turn}")
        total = scored.agg(F.sum(F.round(F.col("score") * 100).cast("bigint"))).first()[0] or 0
        if total <= reached:
            return found.select("cue", "value", "kind")
        stages.discard(f"scores{turn - 1}")
        reached, turn = total, turn + 1


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans) of every row of (doc_id, text).

    The counts and ``base_sha256`` cover the usual formats; ``spans`` also
    lists what was learnt. A span is kind:start:end in code points, end
    exclusive; spans are sorted by start, then kind, and comma-joined. NULL
    and empty texts have none. Repeated rows are searched one by one.
    """
    stages = Stages(docs.sparkSession, "pii")
    text = F.coalesce(F.col("text"), F.lit(""))
    scanned = docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), *[base_spans(text, kind).alias(kind) for kind in FORMATS],
        mentions(text).alias("mentions"))
    scanned = stages.store(scanned, "scanned")
    mentioned = scanned.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    graph = stages.store(mentioned.select("cue", "value", "known").distinct(), "graph")
    learnt = learn_identifiers(graph, stages).withColumn("key", F.concat_ws(" ", "cue", "value"))
    unknown = mentioned.where("known is null").withColumn("key", F.concat_ws(" ", "cue", "value"))
    added = salted_lookup(unknown.select("row", "start", "end", "key"), learnt.select("key", "kind"), "key", F.col("row"))
    added = added.groupBy("row").agg(F.collect_list(_span(F.col("start"), F.col("end"), F.col("kind"))).alias("added"))

    names = F.array(*[F.lit(kind) for kind in FORMATS])
    listed = lambda spans: F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.concat(*FORMATS)
    everything = F.when(F.col("added").isNull(), base).otherwise(F.concat(base, "added"))
    return scanned.drop("mentions").join(added, "row", "left").select(
        "doc_id", *[F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in FORMATS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(everything).alias("spans"))
