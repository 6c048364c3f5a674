"""Mixing text sources to target weights along a training curriculum.

Every source has a weight that changes linearly over the training run. The
integral of that schedule is the source's share of the mix; its running
integral is the demand for the source's words up to a moment. Documents of
a source queue in a fixed random order, again from the start when the mix
needs more than the source has, and each use is placed at the moment when
the demand reaches it. Sorting by that position gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsift.llm.order import running_start
from feedsift.llm.text import word_count
from feedsift.sources.workspace import Stages

#: Weights by rank of the source name, repeating, and how each changes from
#: start to end as a part of it: +0.5 goes from half to one and a half times.
WEIGHTS = (5.0, 2.0, 1.0)
RAMPS = (-0.5, 0.0, 0.5)
MAX_EPOCHS = 3


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, ramps: tuple = RAMPS,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Targets of each source from (source, source_size): adds target and ramp.

    The targets share the total of all sizes by weight. None exceeds
    ``max_epochs`` times its source; what it cannot take goes to the others
    by weight. In the order of capacity over weight, the capped sources
    come first, and one level per unit of weight serves all others.
    """
    one = Window.partitionBy(F.lit(1))
    cycle = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]),
                                        (F.col("_rank") % len(values) + 1).cast("int"))
    ranked = sizes.withColumn("_rank", F.row_number().over(one.orderBy(F.col("source").asc_nulls_last())) - 1)
    cap = F.col("source_size") * F.lit(float(max_epochs))
    by_room = one.orderBy(F.col("_cap") / F.col("_weight"), "_rank")
    filled = ranked.withColumns({"_weight": cycle(weights), "ramp": cycle(ramps), "_cap": cap}).withColumns({
        "_capped": F.coalesce(F.sum("_cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
        "_open": F.sum("_weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)),
        "_total": F.sum("source_size").over(one),
    }).withColumn("_level", (F.col("_total") - F.col("_capped")) / F.col("_open"))
    fits = F.col("_level") * F.col("_weight") <= F.col("_cap")
    level = filled.withColumn("_final", F.min(F.when(fits, F.struct("_capped", "_level"))).over(one)["_level"])
    target = F.least(F.col("_cap"), F.coalesce(F.col("_final") * F.col("_weight"), F.col("_cap")))
    return level.select("source", "source_size", target.alias("target"), "ramp")


def _moment(share: Column, ramp: Column) -> Column:
    """When a schedule of weight 1 + ramp * (2t - 1) has asked for ``share`` of its whole demand."""
    low = 1 - ramp
    return 2 * share / (low + F.sqrt(low * low + 4 * ramp * share))


def plan_mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
             weights: tuple = WEIGHTS, ramps: tuple = RAMPS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``docs`` plus size, source_size, target, taken and uses.

    ``size`` counts words, ``taken`` the words that the mix takes, repeats
    counted. ``uses`` lists every use as (epoch, words, position), position
    in [0, 1); the last use in a source is cut to meet its target exactly.
    Documents without words have no uses; NULL is a source of its own.
    Repeated rows are documents of their own. Input columns named like the
    added ones are replaced.
    """
    sized = docs.withColumns({"size": word_count(F.col(text)), "_mix_source": F.col(source),
                              "_mix_tie": F.xxhash64(text)})
    return _plan_sized(sized, key, weights, ramps, max_epochs).drop("_mix_source", "_mix_tie")


def _plan_sized(sized: DataFrame, key: str, weights: tuple, ramps: tuple, max_epochs: int) -> DataFrame:
    """The plan for documents with size, _mix_source and _mix_tie, which tells rows of one key apart."""
    sizes = sized.groupBy(F.col("_mix_source").alias("source")).agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, ramps, max_epochs).withColumnsRenamed(
        {"source": "_mix_source", "ramp": "_mix_ramp"})
    queued = running_start(sized, "_mix_source", [key, "_mix_tie"], "size", "_mix_start", targets)
    wanted, size, start = F.round("target").cast("bigint"), F.col("size"), F.col("_mix_start")
    epochs = F.transform(
        F.array(*[F.lit(e) for e in range(max_epochs)]),
        lambda e: F.struct(
            e.alias("epoch"),
            F.least(size, wanted - e * F.col("source_size") - start).alias("words"),
            _moment((e * F.col("source_size") + start) / F.greatest(wanted, F.lit(1)), F.col("_mix_ramp"))
            .alias("position"),
        ),
    )
    taken = F.aggregate("uses", F.lit(0).cast("bigint"), lambda total, use: total + use["words"])
    planned = queued.withColumn("uses", F.filter(epochs, lambda use: use["words"] > 0)).withColumn("taken", taken)
    added = ["size", "source_size", "target", "taken", "uses"]
    return planned.select(*[c for c in sized.columns if c not in added], *added)


def arrange(planned: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per use of a document in training order, with ``epoch`` and ``position``.

    Documents are kept whole: a cut use stays if it takes half of the words.
    """
    used = planned.withColumn("_use", F.explode("uses")).where(F.col("_use.words") * 2 >= F.col("size"))
    return used.withColumns({"epoch": F.col("_use.epoch"), "position": F.col("_use.position")}).drop(
        "_use", "uses").orderBy("position", key, "epoch")


def mix_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken, position): each document's part in the mix.

    Sorted by the position of its first use, then doc_id; documents that the mix does
    not take come last, with a NULL position. Texts are read once; the plan
    works on their stored sizes.
    """
    narrow = docs.select("doc_id", word_count(F.col("text")).alias("size"), F.col("source").alias("_mix_source"),
                         F.xxhash64("text").alias("_mix_tie"))
    sized = Stages(docs.sparkSession, "mix").store(narrow, "sizes")
    planned = _plan_sized(sized, "doc_id", WEIGHTS, RAMPS, MAX_EPOCHS)
    first = F.array_min(F.transform("uses", lambda use: use["position"]))
    return planned.select("doc_id", "size", "source_size", "target", "taken", first.alias("position")).orderBy(
        F.col("position").asc_nulls_last(), "doc_id")
