"""Suggested and settled codes, coder agreement and feature values, on hand-worked rows."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from feedsift.operators import codes, features, metrics
from feedsift.operators.suggest import CodeSuggester
from feedsift.plans import coding
from feedsift.schema import CLEANED_COLUMNS, COMMENT_COLUMNS, FEATURE_COLUMNS

SCHEMA = ", ".join(f"{c} {'bigint' if c in ('respondent_id', 'file_id') else 'timestamp_ntz' if c.endswith('_date') else 'string'}"
                   for c in CLEANED_COLUMNS)


def response(number, why="none", section=None, further="none", start=None, end=None, device=None):
    return (number, 1, start, end, "Completed", None, None, section, None, None, device, why, "none", "none", further)


def test_suggestions_follow_the_words(spark, scratch):
    # Made-up comments: each class has words of its own.
    rng, words = random.Random(1), {"ok": "great easy quick", "complaint": "broken slow useless", "other": "blue moon river"}
    kinds = [("ok", "complaint", "other")[i % 3] for i in range(150)]
    rows = [(*response(i, " ".join(rng.choices(words[k].split(), k=4)), further=None if i % 5 == 0 else "none"), k) for i, k in enumerate(kinds)]
    table = spark.createDataFrame(rows, f"{SCHEMA}, code1 string")
    CodeSuggester.fit(table.where("respondent_id < 100"), f"{scratch}/model")
    found = CodeSuggester.load(f"{scratch}/model").suggest(table.drop("code1"))
    assert [r["suggested_code"] for r in found.orderBy("respondent_id").collect()] == kinds
    only = CodeSuggester.fit(table.where("code1 = 'ok'"), f"{scratch}/only").suggest(table)
    assert {r[0] for r in only.select("suggested_code").distinct().collect()} == {"ok"}
    with pytest.raises(ValueError, match="no coded responses"):
        CodeSuggester.fit(table.where("code1 = 'none'"), f"{scratch}/none")


def test_suggestions_beat_the_commonest_class(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = coding.suggest_codes(spark, folder).where("is_test").collect()
    given = [r["code1"] for r in found]
    assert len(found) >= 100 and sum(r["code1"] == r["suggested_code"] for r in found) > max(map(given.count, set(given)))
    report = {r["class"]: r for r in coding.suggestion_report(spark, folder).collect()}
    hits = sum(r["code1"] == r["suggested_code"] == "ok" for r in found)
    assert report["ok"]["support"] == given.count("ok") and report["ok"]["recall"] == hits / given.count("ok")


def test_quality_per_class(spark):
    rows = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b"), ("c", "b")], "code string, said string")
    found = {r["class"]: tuple(r)[1:] for r in metrics.class_quality(rows, "code", "said").collect()}
    assert found == {"a": (1.0, 0.5, 2), "b": (1 / 3, 1.0, 1), "c": (0.0, 0.0, 1)}


class _OkModel:
    """Says ok to responses from the section 'easy'."""

    stumps = property(lambda self: self)

    def features(self, rows, keep):
        return rows.select(*keep)

    def transform(self, rows):
        return rows.withColumn("prediction", F.coalesce((F.col("section") == "easy").cast("int"), F.lit(0)))


def test_settled_codes_name_who_decided(spark):
    rows = [response(1, "x", "easy"), response(2, "x", "easy"), response(3, "none", "easy"), response(4, "x", "hard"), response(5), response(6, "None")]
    coded = [(2, "complaint"), (5, "other"), (77, "ok")]
    settle = lambda given: {r["respondent_id"]: (r["final_code"], r["decided_by"]) for r in coding.settle_codes(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(given, "respondent_id bigint, code1 string"), _OkModel()).collect()}
    before = settle(coded)
    assert before == {1: ("ok", "model"), 2: ("complaint", "person"), 3: ("none", "rule"), 4: (None, None), 5: ("other", "person"), 6: (None, None)}
    assert settle([*coded, (4, "ok")]) == before | {4: ("ok", "person")}


def test_agreement_of_coders(spark):
    at = lambda hour: dt.datetime(2026, 3, 1, hour)
    acts = [(1, "ok", "A"), (1, "OK ", "B"), (2, "ok", "A"), (2, "complaint", "B"), (3, "complaint", "A"), (3, "complaint", "B"), (4, "none", "A"),
            (4, "none", "B"), (4, "none", "a"), (5, None, "A"), (5, "ok", "B"), (6, "strange", "A"), (6, "ok", "B")]
    rows = [(i, code, coder, at(5)) for i, code, coder in acts] * 2
    rows += [(3, "ok", "A", at(1)), (4, "other", "B", at(5)), (1, "other", "B", at(4))]  # older codes, and a tie
    found = codes.inter_coder_agreement(spark.createDataFrame(rows, "respondent_ID long, code1 string, coder string, coded_at timestamp_ntz"))
    # A: ok ok complaint none; B: ok complaint complaint none. Chance: (2*1 + 1*2 + 1*1) / 16 = 5/16.
    kappa = round((3 / 4 - 5 / 16) / (1 - 5 / 16), 9)
    assert sorted(map(tuple, found.collect())) == [("A", "B", 4, 3, 0.75, kappa), ("A", "a", 1, 1, 1.0, None), ("B", "a", 1, 1, 1.0, None)]


def test_feature_values(spark):
    start = dt.datetime(2026, 3, 4, 15, 30)  # a Wednesday
    train = spark.createDataFrame([response(1, "x", "pay", device="Mobile"), response(2, "x", "tax", device="Desktop"), response(3, "x")], SCHEMA)
    rows = [response(4, "Hi, ÀB!", "tax", start=start, end=start + dt.timedelta(minutes=2), device="Tablet"), response(5, further="🙂a")]
    found = features.encode_features(spark.createDataFrame(rows, SCHEMA), features.fit_category_index(train)).collect()
    got = {r["respondent_id"]: {c: r[c] for c in FEATURE_COLUMNS if r[c] != 0.0} for r in found}
    assert got[4] == {"why_len": 7.0, "why_upper": 2 / 7, "why_punct": 2 / 7, "start_hour": 15.0, "start_weekday": 3.0, "duration_s": 120.0,
                      "section_ix": 1.0, "device_ix": 2.0}
    # Missing and unseen categories come after the learnt ones: 2 sections, 2 devices, no org and no reason.
    assert got[5] == {"further_len": 2.0, "start_hour": -1.0, "start_weekday": -1.0, "duration_s": -1.0, "section_ix": 2.0, "device_ix": 2.0}
