"""One code per response from several coders, weighing each coder by how reliable their codes prove."""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsift.operators.codes import coder_choices
from feedsift.schema import CODE_CLASSES

ROUNDS = 100
TIED = 1e-6
PATTERNS_PER_BLOCK = 200_000


def consensus_codes(double_codes: DataFrame, classes=CODE_CLASSES, rounds: int = ROUNDS) -> DataFrame:
    """The most probable class of every response coded at least once (expectation maximisation).

    Each round learns from the current class probabilities how common each
    class is and which codes each coder gives to it, then works the
    probabilities out again from that. Respondents to whom the same people
    gave the same codes always have equal probabilities, so the rounds run
    over the distinct patterns of codes, whose number depends on the staff
    and not on the responses. What a round returns is one small table of
    rates per coder. Classes within 0.000001 of the best are tied; the first
    in alphabetical order wins.
    """
    classes = sorted(classes)
    choices = coder_choices(double_codes, classes)
    # One row per coder, so numbering them in one task is cheap.
    staff = choices.select(F.col("coder").alias("_coder")).distinct().withColumn(
        "_number", F.row_number().over(Window.orderBy("_coder")) - 1)
    place = F.array_position(F.array(*map(F.lit, classes)), F.col("code1")) - 1
    marked = choices.join(staff, F.col("coder").eqNullSafe(F.col("_coder"))).select(
        "respondent_id", (F.col("_number") * len(classes) + place).cast("int").alias("mark"))
    respondents = marked.groupBy("respondent_id").agg(F.sort_array(F.collect_list("mark")).alias("marks"))
    learnt = _learn(respondents.groupBy("marks").agg(F.count(F.lit(1)).alias("n")), staff.count(), len(classes), rounds)
    return respondents.mapInPandas(
        _decide(learnt, classes), "respondent_id bigint, coders bigint, agreed boolean, code1 string, probability double")


def _probabilities(classes: int):
    """Function giving the class probabilities of patterns (marks laid end to end, first mark of each).

    Built as a closure, like all functions here that run in tasks, so that
    workers need only NumPy.
    """

    def probabilities(marks, starts, learnt):
        if learnt is None:
            chosen = np.add.reduceat(np.eye(classes)[marks % classes], starts, axis=0)
            return chosen / chosen.sum(axis=1, keepdims=True)
        # Logarithms, as a product over many coders would vanish.
        log_prior, log_rates = learnt
        score = log_prior + np.add.reduceat(log_rates[marks], starts, axis=0)
        share = np.exp(score - score.max(axis=1, keepdims=True))
        return share / share.sum(axis=1, keepdims=True)

    return probabilities


def _learn(patterns: DataFrame, coders: int, classes: int, rounds: int):
    """Logarithms of the class shares and of each coder's rates after ``rounds`` rounds; None without codes."""
    probabilities = _probabilities(classes)

    def pack(rows):
        block = []
        for row in rows:
            block.append(row)
            if len(block) == PATTERNS_PER_BLOCK:
                yield arrays(block)
                block = []
        if block:
            yield arrays(block)

    def arrays(rows):
        sizes = np.array([len(r["marks"]) for r in rows])
        return np.concatenate([r["marks"] for r in rows]), np.cumsum(sizes) - sizes, sizes, np.array([r["n"] for r in rows], float)

    def expected(learnt):
        def run(block):
            marks, starts, sizes, n = block
            weight = probabilities(marks, starts, learnt) * n[:, None]
            per_mark = np.repeat(weight, sizes, axis=0)
            given = [np.bincount(marks, weights=per_mark[:, c], minlength=coders * classes) for c in range(classes)]
            return weight.sum(axis=0), np.stack(given, axis=1)

        return run

    # Few, large blocks: a round's cost is mostly per-task overhead.
    parts = max(1, math.ceil(patterns.count() / PATTERNS_PER_BLOCK))
    blocks = patterns.coalesce(parts).sortWithinPartitions("marks").rdd.mapPartitions(pack).persist(StorageLevel.MEMORY_AND_DISK)
    learnt = None
    try:
        for _ in range(rounds):
            found = blocks.map(expected(learnt)).collect()
            if not found:
                return None
            totals, given = (sum(part) for part in zip(*found))
            coded = given.reshape(coders, classes, classes).sum(axis=1)
            coded = np.repeat(coded, classes, axis=0)
            rates = np.divide(given, coded, out=np.zeros_like(given), where=coded > 0)
            with np.errstate(divide="ignore"):
                learnt = np.log(totals / totals.sum()), np.log(rates)
    finally:
        blocks.unpersist()
    return learnt


def _decide(learnt, classes: list[str]):
    """Function settling batches of respondents by what has been learnt."""
    probabilities, tied = _probabilities(len(classes)), TIED

    def run(batches):
        for batch in batches:
            if not len(batch):
                continue
            sizes = batch["marks"].map(len).to_numpy()
            marks, starts = np.concatenate(batch["marks"].to_numpy()), np.cumsum(sizes) - sizes
            share = probabilities(marks, starts, learnt)
            best = np.argmax(share >= share.max(axis=1, keepdims=True) - tied, axis=1)
            codes = marks % len(classes)
            same = np.minimum.reduceat(codes, starts) == np.maximum.reduceat(codes, starts)
            yield batch[["respondent_id"]].assign(
                coders=sizes, agreed=same, code1=np.array(classes, dtype=object)[best], probability=share[np.arange(len(best)), best])

    return run
