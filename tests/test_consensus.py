"""Consensus codes against the same rounds in plain Python."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from feedsift.operators.consensus import consensus_codes
from feedsift.schema import CODE_CLASSES

SCHEMA = "respondent_ID bigint, code1 string, coder string, coded_at timestamp_ntz"


def settle(given, rounds):
    """{respondent: {coder: class}} to {respondent: {class: probability}}."""
    chance = {r: {c: list(codes.values()).count(c) / len(codes) for c in CODE_CLASSES} for r, codes in given.items()}
    for _ in range(rounds):
        prior = {c: sum(p[c] for p in chance.values()) / len(chance) for c in CODE_CLASSES}
        gave, coded = defaultdict(float), defaultdict(float)
        for r, codes in given.items():
            for coder, code in codes.items():
                for c in CODE_CLASSES:
                    gave[coder, c, code] += chance[r][c]
                    coded[coder, c] += chance[r][c]
        for r, codes in given.items():
            new = dict(prior)
            for coder, code in codes.items():
                for c in CODE_CLASSES:
                    new[c] *= gave[coder, c, code] / coded[coder, c] if coded[coder, c] else 0
            chance[r] = {c: p / sum(new.values()) for c, p in new.items()}
    return chance


def test_same_as_plain_rounds(spark):
    # Made-up coders: "xy" guesses, the others are mostly right.
    rng, noon = random.Random(3), dt.datetime(2026, 5, 1, 12)
    rows, given = [], defaultdict(dict)
    for respondent in range(300):
        truth = rng.choice(CODE_CLASSES[:4])
        for coder in rng.sample(["ab", "cd", "ef", "xy"], rng.choice([1, 2, 2, 3])):
            right = rng.random() < (0.3 if coder == "xy" else 0.85)
            given[respondent][coder] = code = truth if right else rng.choice(CODE_CLASSES)
            rows.append((respondent, code.replace("-", " - ").upper(), coder, noon))
    # A code corrected later, exact copies and codes that cannot be used change nothing.
    earlier = [(r, "other", c, noon - dt.timedelta(days=1)) for r, _, c, _ in rows[:40]]
    table = spark.createDataFrame(rows + rows[:50] + earlier + [(7, None, "zz", noon), (999, "?", "ab", noon)], SCHEMA)
    found = {r["respondent_id"]: r for r in consensus_codes(table).collect()}
    want = settle(given, 100)
    assert found.keys() == want.keys()
    for respondent, chance in want.items():
        row, codes = found[respondent], given[respondent]
        best = min(c for c, p in chance.items() if p >= max(chance.values()) - 1e-6)
        assert (row["coders"], row["agreed"], row["code1"]) == (len(codes), len(set(codes.values())) == 1, best)
        assert row["probability"] == pytest.approx(chance[best], abs=1e-9)


def test_ties_and_tables_without_codes(spark):
    noon = dt.datetime(2026, 5, 1, 12)
    tied = consensus_codes(spark.createDataFrame([(1, "other", "ab", noon), (1, "complaint", "cd", noon)], SCHEMA)).collect()
    assert [tuple(r) for r in tied] == [(1, 2, False, "complaint", pytest.approx(0.5))]
    assert consensus_codes(spark.createDataFrame([], SCHEMA)).collect() == []
    # Codes of very many people do not vanish in their product.
    many = spark.createDataFrame([(r, "ok" if r else "other", f"c{i}", noon) for i in range(400) for r in range(3)], SCHEMA)
    assert {(r["respondent_id"], r["code1"], round(r["probability"], 6)) for r in consensus_codes(many, rounds=3).collect()} == {
        (0, "other", 1.0), (1, "ok", 1.0), (2, "ok", 1.0)}
