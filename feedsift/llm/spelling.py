"""Groups the spelling variants of words by their frequency.

Two words are near when one inserted, deleted or replaced letter separates
them. Near words are found by pivotal grams. All bigrams are ranked by
rarity. The rarest three of a word, with any as common as the third, are its
prefix; of these, two that share no letter are its pivots, chosen for the
least total frequency by dynamic programming. One edit spoils at most one of
two pivots. The other one stands in the near word too, and if that word's
prefix reaches at least as far up the ranking, in its prefix. So every near
pair is found by looking up the pivots of all words among the prefixes.

The place of the gram limits the search. The edit is either behind the gram,
and all up to it is equal, or before it, and all from it on is equal. The
letter at the other end is equal too, unless the edit is right there; such
words are looked up without their first or last letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.sources.workspace import Stages

#: Runs of Latin letters, accented ones included; the pattern bounds the number of bigrams.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

MIN_LETTERS = 6
MIN_COUNT = 5
FORM_FACTOR = 5  # a form is at least this many times as frequent as its variant
GRAM = 2
PREFIX_GRAMS = GRAM + 1  # one edit spoils up to GRAM grams, so one of these is left
HELD_WORDS = 300_000  # distinct words a task counts before it passes them on


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): every word of the texts that is long and frequent enough; only A-Z are lower-cased."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(LETTERS.findall(text))
                if len(held) >= HELD_WORDS:
                    yield counted(held)
                    held = Counter()
        yield counted(held)

    def counted(held: Counter) -> pd.DataFrame:
        rows = [(word.translate(_LOWER), n) for word, n in held.items() if len(word) >= min_letters]
        return pd.DataFrame(rows, columns=["word", "n"])

    found = docs.select("text").where(F.col("text").isNotNull()).mapInPandas(count, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def rank_grams(words: DataFrame) -> dict[str, int]:
    """How many places of the given words hold each bigram; at most 90 letters squared."""
    starts = F.sequence(F.lit(1), F.char_length("word") - (GRAM - 1))
    grams = words.select(F.explode(F.transform(starts, lambda i: F.substr("word", i, F.lit(GRAM)))).alias("gram"))
    return {r["gram"]: r["count"] for r in grams.groupBy("gram").count().collect()}


def choose_pivots(places: list[int], weights: list[int]) -> list[int]:
    """Two of the ascending ``places`` whose grams share no letter, with the least total weight."""
    pairs, lightest, passed = [], None, 0
    for place, weight in zip(places, weights):
        while places[passed] <= place - GRAM:  # grams that end before this one
            lightest = min(filter(None, (lightest, (weights[passed], places[passed]))))
            passed += 1
        if lightest:
            pairs.append((lightest[0] + weight, lightest[1], place))
    return list(min(pairs)[1:])


def gram_keys(word: str, counts: dict[str, int]) -> Iterator[tuple[str, int, bool]]:
    """(key, place, is a pivot) of every prefix gram, for each side that may be equal, and of the word without an end letter."""
    grams = [(counts[word[i:i + GRAM]], word[i:i + GRAM], i) for i in range(len(word) - GRAM + 1)]
    rarest = sorted(grams)[:PREFIX_GRAMS]
    by_place = sorted((place, count) for count, _, place in rarest)
    pivots = choose_pivots([p for p, _ in by_place], [c for _, c in by_place])
    for count, gram, place in grams:
        if (count, gram) <= rarest[-1][:2]:
            yield f"<{word[:place + GRAM]}|{word[-1]}", place, place in pivots
            yield f">{word[0]}|{word[place:]}", place, place in pivots
    for rest in (f"^{word}", f"^{word[1:]}", f"{word}$", f"{word[:-1]}$"):
        yield rest, 0, True


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every two of ``words`` (word, n; unique, of four letters or more) that are near."""
    counts = rank_grams(words)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(word, n, *key) for word, n in zip(batch["word"], batch["n"]) for key in gram_keys(word, counts)]
            yield pd.DataFrame(rows, columns=["word", "n", "key", "place", "pivot"])

    stages = Stages(words.sparkSession, "spelling")
    prefixes = stages.store(words.mapInPandas(index, "word string, n bigint, key string, place int, pivot boolean"), "grams")
    pivots = prefixes.where("pivot").select("key", F.col("place").alias("at"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    one_edit = (F.abs(F.col("place") - F.col("at")) <= 1) & (F.levenshtein("word", "near", 1) == 1)
    found = prefixes.drop("pivot").join(pivots, "key").where(one_edit).select("word", "n", "near", "near_n")
    turned = found.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return found.union(turned).distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): the last form reached from each word of ``forms`` (word, form).

    Every form is several times as frequent as its variant, so chains are
    short; each round halves what is left of them.
    """
    stages = Stages(forms.sparkSession, "forms")
    links = stages.store(forms.select("word", F.col("form").alias("root")), "links")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = stages.store(links.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "links")
        if links.where("moved").isEmpty():
            return links.drop("moved")
        links = links.drop("moved")


def group_spellings(docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every long and frequent word of ``docs`` (text).

    ``form`` is the most frequent near word, the first in code-point order
    among equals, if it is FORM_FACTOR times as frequent as the word;
    ``root`` is where the forms end. A text that is NULL has no words.
    """
    stages = Stages(docs.sparkSession, "words")
    words = stages.store(count_words(docs), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.rank") >= FORM_FACTOR * F.col("n")
    judged = stages.store(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.rank")).alias("form_n")), "judged")
    roots = follow_forms(judged.where(F.col("form").isNotNull()))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
