"""Hand-assigned codes from the two coding sources and the authoritative training set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.functions.values import parse_id, usable_code
from feedsift.schema import CODE_CLASSES

def _epoch():
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
MANUAL, LEGACY = "manual", "legacy"


def _micros(col):
    return F.timestamp_diff("MICROSECOND", _epoch(), col.cast("timestamp_ntz"))


def code_events(manual: DataFrame, legacy: DataFrame, classes=CODE_CLASSES) -> DataFrame:
    """Usable coding acts of both sources as (respondent_id, code1, code_source, coded_us).

    Codes are normalised; NULL, empty and unknown codes and legacy rows with
    unparseable ids are dropped.
    """
    m = manual.select(
        F.col("respondent_ID").cast("bigint").alias("respondent_id"),
        usable_code(F.col("code1"), classes).alias("code1"),
        F.lit(MANUAL).alias("code_source"),
        _micros(F.col("coded_at")).alias("coded_us"),
    )
    lg = legacy.select(
        parse_id(F.col("resp")).alias("respondent_id"),
        usable_code(F.col("Code"), classes).alias("code1"),
        F.lit(LEGACY).alias("code_source"),
        _micros(F.col("sheet_date")).alias("coded_us"),
    )
    return m.unionByName(lg).where(F.col("respondent_id").isNotNull() & F.col("code1").isNotNull())


def _pick(events: DataFrame, keys) -> DataFrame:
    """One row per key: manual before legacy, then latest time, then smallest code.

    A min over a struct in one hash aggregation (map-side combine), so a
    respondent coded many times never gathers all its rows in one task.
    """
    order = F.struct(
        (F.col("code_source") != MANUAL).alias("k0"),
        (-F.col("coded_us")).alias("k1"),
        F.col("code1").alias("code1"),
        F.col("code_source").alias("code_source"),
    )
    picked = [F.col("_w.code1").alias("code1")]
    if "code_source" not in keys:
        picked.append(F.col("_w.code_source").alias("code_source"))
    return events.groupBy(*keys).agg(F.min(order).alias("_w")).select(*keys, *picked)


def build_training_set(manual: DataFrame, legacy: DataFrame, classes=CODE_CLASSES) -> DataFrame:
    """One authoritative code per respondent; a manual code beats any legacy code."""
    return _pick(code_events(manual, legacy, classes), ["respondent_id"])


def per_source_picks(manual: DataFrame, legacy: DataFrame, classes=CODE_CLASSES) -> DataFrame:
    """One code per (respondent, source): the latest in that source, ties to the smallest code."""
    return _pick(code_events(manual, legacy, classes), ["respondent_id", "code_source"])


def coder_disagreement(manual: DataFrame, legacy: DataFrame, classes=CODE_CLASSES) -> DataFrame:
    """Respondents whose manual and legacy picks differ."""
    picks = per_source_picks(manual, legacy, classes)
    m = picks.where(F.col("code_source") == MANUAL).select("respondent_id", F.col("code1").alias("manual_code"))
    lg = picks.where(F.col("code_source") == LEGACY).select("respondent_id", F.col("code1").alias("legacy_code"))
    return m.join(lg, "respondent_id").where(F.col("manual_code") != F.col("legacy_code"))


def class_balance_by_source(manual: DataFrame, legacy: DataFrame, classes=CODE_CLASSES) -> DataFrame:
    """Rows and distinct respondents per (source, normalised code), copies and recodes counted.

    Unusable codes count under a NULL code; legacy ids that do not parse are
    not counted as respondents.
    """
    rows = manual.select(
        F.lit(MANUAL).alias("source"),
        usable_code(F.col("code1"), classes).alias("code1"),
        F.col("respondent_ID").cast("bigint").alias("rid"),
    ).unionByName(
        legacy.select(
            F.lit(LEGACY).alias("source"),
            usable_code(F.col("Code"), classes).alias("code1"),
            parse_id(F.col("resp")).alias("rid"),
        )
    )
    return rows.groupBy("source", "code1").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("rid").alias("respondents")
    )


def one_vs_all(training: DataFrame, positives=("ok",)) -> DataFrame:
    """Binary label: 1 when the normalised code is one of ``positives``, else 0."""
    return training.select(
        "respondent_id", "code1", F.col("code1").isin(list(positives)).cast("int").alias("label")
    )


def coder_choices(double_codes: DataFrame, classes=CODE_CLASSES) -> DataFrame:
    """(respondent_id, coder, code1): each coder's latest usable code per respondent, ties to the smallest code."""
    usable = double_codes.select(
        F.col("respondent_ID").cast("bigint").alias("respondent_id"), "coder",
        F.struct((-_micros(F.col("coded_at"))).alias("age"), usable_code(F.col("code1"), classes).alias("code1")).alias("act"))
    latest = usable.where(F.col("act.code1").isNotNull()).groupBy("respondent_id", "coder").agg(F.min("act").alias("act"))
    return latest.select("respondent_id", "coder", F.col("act.code1").alias("code1"))


def inter_coder_agreement(double_codes: DataFrame, classes=CODE_CLASSES) -> DataFrame:
    """Agreement and Cohen's kappa of every two coders over the respondents both coded.

    Chance agreement e is the sum over classes of the product of both coders'
    shares. With whole counts, (agreement - e) / (1 - e) becomes one division,
    which is NULL when both always use the same single class.
    """
    choices = coder_choices(double_codes, classes)
    one = choices.select("respondent_id", F.col("coder").alias("coder_a"), F.col("code1").alias("code_a"))
    other = choices.select("respondent_id", F.col("coder").alias("coder_b"), F.col("code1").alias("code_b"))
    pairs = one.join(other, "respondent_id").where(F.col("coder_a") < F.col("coder_b"))
    used = {f"{side}{k}": F.count_if(F.col(f"code_{side}") == c) for k, c in enumerate(classes) for side in "ab"}
    counts = pairs.groupBy("coder_a", "coder_b").agg(
        F.count(F.lit(1)).alias("respondents"), F.count_if(F.col("code_a") == F.col("code_b")).alias("agreed"),
        *[n.alias(name) for name, n in used.items()])
    n, agreed = F.col("respondents"), F.col("agreed")
    chance = sum((F.col(f"a{k}") * F.col(f"b{k}") for k in range(1, len(classes))), F.col("a0") * F.col("b0"))
    return counts.select(
        "coder_a", "coder_b", "respondents", "agreed", (agreed / n).alias("agreement"),
        F.round(F.try_divide((agreed * n - chance).cast("double"), n * n - chance), 9).alias("kappa"))
