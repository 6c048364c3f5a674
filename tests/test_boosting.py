"""Boosted stumps against a direct NumPy implementation, and the evaluation tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedsift.operators.boosting import BoostedStumps, BoostedStumpsModel, TrainingDataError, _block_count, _block_packer
from feedsift.operators.metrics import classification_report, confusion_matrix


def numpy_real_adaboost(X, y, edges, rounds, lr):
    """Row-by-row Real AdaBoost with stumps at the given edges (no binning, no grouping)."""
    n, d = X.shape
    yy = np.where(y == 1, 1.0, -1.0)
    score = np.zeros(n)
    stumps = []
    for rnd in range(1, rounds + 1):
        w = np.exp(-yy * score)
        w /= w.sum()
        best = None
        for f in range(d):
            for j, e in enumerate(edges[f]):
                left = X[:, f] <= e
                if left.all() or (~left).all():
                    continue
                wl = np.array([w[left & (y == 0)].sum(), w[left & (y == 1)].sum()])
                wr = np.array([w[~left & (y == 0)].sum(), w[~left & (y == 1)].sum()])
                if wl.sum() <= 0 or wr.sum() <= 0:
                    continue
                g = 2 * wl[0] * wl[1] / wl.sum() + 2 * wr[0] * wr[1] / wr.sum()
                key = (round(g, 12), f, j)
                if best is None or key < best[0]:
                    best = (key, f, e, wl, wr)
        if best is None:
            break
        _, f, e, wl, wr = best

        def leaf(v):
            p = min(max(v[1] / v.sum(), 1e-15), 1 - 1e-15)
            return lr * 0.5 * math.log(p / (1 - p))

        lv, rv = leaf(wl), leaf(wr)
        stumps.append((rnd, f, e, lv, rv))
        score += np.where(X[:, f] <= e, lv, rv)
        err = (wl[0] if lv > 0 else wl[1]) + (wr[0] if rv > 0 else wr[1])
        if err == 0:
            break
    return stumps, score


def make_data(seed=7, n=300):
    rng = np.random.default_rng(seed)
    X = np.column_stack([rng.integers(0, 10, n), rng.integers(0, 5, n), rng.normal(size=n).round(1)])
    logit = 0.8 * (X[:, 0] - 4.5) - 0.6 * (X[:, 1] - 2) + X[:, 2]
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    return X, y


def frame(spark, X, y):
    rows = [(float(a), float(b), float(c), int(t)) for (a, b, c), t in zip(X, y)]
    return spark.createDataFrame(rows, "f0 double, f1 double, f2 double, label int")


def test_matches_numpy_reference(spark):
    X, y = make_data()
    edges = {"f0": [1, 3, 5, 7], "f1": [0, 1, 2, 3], "f2": [-1.0, -0.3, 0.0, 0.4, 1.1]}
    model = BoostedStumps(["f0", "f1", "f2"], rounds=25, learning_rate=0.1, edges=edges).fit(frame(spark, X, y))
    ref, ref_score = numpy_real_adaboost(X, y, [edges["f0"], edges["f1"], edges["f2"]], 25, 0.1)
    assert len(model.stumps) == len(ref)
    for got, want in zip(model.stumps, ref):
        assert got[0] == want[0] and got[1] == f"f{want[1]}" and got[2] == want[2]
        assert got[3] == pytest.approx(want[3], rel=1e-9, abs=1e-12)
        assert got[4] == pytest.approx(want[4], rel=1e-9, abs=1e-12)
    scored = model.transform(frame(spark, X, y)).select("score").collect()
    assert np.allclose([r[0] for r in scored], ref_score, atol=1e-9)


def test_save_load_scores_the_same(spark, scratch):
    X, y = make_data(3)
    df = frame(spark, X, y)
    model = BoostedStumps(["f0", "f1", "f2"], rounds=10).fit(df)
    model.save(spark, f"{scratch}/m")
    again = BoostedStumpsModel.load(spark, f"{scratch}/m")
    a = [tuple(r) for r in model.transform(df).select("score", "prediction").collect()]
    b = [tuple(r) for r in again.transform(df).select("score", "prediction").collect()]
    assert a == b


def test_separable_data_stops_after_one_stump(spark):
    rows = [(float(i), 1 if i >= 5 else 0) for i in range(10)]
    df = spark.createDataFrame(rows, "x double, label int")
    model = BoostedStumps(["x"], rounds=50, edges={"x": [4.0]}).fit(df)
    assert len(model.stumps) == 1 and model.stumps[0][2] == 4.0


def test_one_class_and_empty_fail(spark):
    one = spark.createDataFrame([(1.0, 1), (2.0, 1)], "x double, label int")
    with pytest.raises(TrainingDataError):
        BoostedStumps(["x"], rounds=3).fit(one)
    with pytest.raises(TrainingDataError):
        BoostedStumps(["x"], rounds=3).fit(one.where("x > 5"))


def test_truncated_is_a_prefix(spark):
    X, y = make_data(5)
    model = BoostedStumps(["f0", "f1", "f2"], rounds=12).fit(frame(spark, X, y))
    assert model.truncated(5).stumps == model.stumps[:5]


def test_confusion_matrix_and_report(spark):
    scored = spark.createDataFrame([(1, 1), (1, 1), (1, 1), (0, 1)], "label int, prediction int")
    cm = {(r["label"], r["prediction"]): r["n"] for r in confusion_matrix(scored).collect()}
    assert cm == {(0, 0): 0, (0, 1): 1, (1, 0): 0, (1, 1): 3}
    rep = {r["class"]: r for r in classification_report(confusion_matrix(scored)).collect()}
    assert rep["1"]["precision"] == pytest.approx(0.75)
    assert rep["1"]["recall"] == pytest.approx(1.0)
    assert rep["1"]["f1"] == pytest.approx(0.857143, abs=1e-6)
    assert (rep["0"]["precision"], rep["0"]["recall"], rep["0"]["f1"]) == (0.0, 0.0, 0.0)
    assert rep["weighted avg"]["support"] == 4


def test_large_training_sets_use_all_cores():
    assert _block_count(300, 12) == 1
    assert _block_count(600_000, 12) == 12
    assert _block_count(30_000_000, 12) == 30


def test_blocks_hold_a_byte_per_bin():
    rows = [{"bins": [3, 31], "y": 1, "n": 2.0}, {"bins": [0, 7], "y": -1, "n": 1.0}]
    bins, n, negatives = next(_block_packer()(iter(rows)))
    assert bins.dtype == np.uint8 and bins.tolist() == [[0, 3], [7, 31]]
    assert n.tolist() == [1.0, 2.0] and negatives == 1


def test_scoring_computes_a_feature_once_not_per_threshold(spark):
    model = BoostedStumpsModel([(1, "x", 1.0, -0.5, 0.25), (2, "x", 3.0, -0.5, 0.75)], ["x"])
    texts = spark.createDataFrame([("b",), ("ab",), ("aaab",), ("aaaa",)], "text string")
    letters = F.length("text") - F.length(F.regexp_replace("text", "a", ""))
    scored = model.transform(texts.select("text", letters.cast("double").alias("x"))).select("text", "score")
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("regexp_replace") < plan.index("lambdafunction")
    assert {r["text"]: r["score"] for r in scored.collect()} == {"b": -1.0, "ab": -1.0, "aaab": -0.25, "aaaa": 1.0}
