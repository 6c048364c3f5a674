"""Saved models follow their input tables, survive stopped fits and can be rolled back."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from feedsift.functions.values import comment_free
from feedsift.plans import classify, cleaning, training
from feedsift.sources.fs import path_exists
from feedsift.sources.models import ModelStore
from feedsift.sources.tables import SurveyTables


@pytest.fixture()
def survey(data_root, scratch):
    return shutil.copytree(os.path.join(data_root, "sf0.001"), f"{scratch}/survey", copy_function=shutil.copyfile)


def test_new_codes_give_a_new_model_and_the_old_one_stays(spark, survey, monkeypatch):
    monkeypatch.setattr(training, "ROUNDS", 10)
    _, first = training.current_model(spark, survey)
    assert training.current_model(spark, survey)[1] == first

    codes = spark.read.parquet(f"{survey}/manual_codes.parquet")
    fewer = codes.where(F.col("respondent_ID") % 3 != 0).toPandas()
    fewer.to_parquet(f"{survey}/manual_codes.parquet", coerce_timestamps="us")
    store = ModelStore(spark, survey)
    # A fit that stopped half way: its folder exists, but nothing names it.
    os.makedirs(f"{store.new_path().removeprefix('file:')}/model")
    assert store.current() == first

    kept = training.retrain_on_new_codes(spark, survey).collect()
    assert {r["model"] for r in kept} == {"previous", "new"} and sum(r["kept"] for r in kept) == 1
    second = training.fit_current(SurveyTables(spark, survey))
    assert second != first and training.current_model(spark, survey)[1] == second
    assert training.roll_back_model(spark, survey) != second
    assert training.current_model(spark, survey)[1] != second


def test_scoring_keeps_the_model_in_use(spark, survey, monkeypatch):
    monkeypatch.setattr(training, "ROUNDS", 5)
    first, second = (training.fit_current(SurveyTables(spark, survey)) for _ in range(2))
    lines = spark.read.parquet(f"{survey}/survey_export.parquet").toPandas()
    lines.head(500).to_parquet(f"{survey}/survey_export.parquet")
    assert training.saved_model(spark, survey)[1] == second
    assert training.roll_back_model(spark, survey) == first
    lines.head(600).to_parquet(f"{survey}/survey_export.parquet")
    assert classify.predict_with_model(spark, survey).count() > 0
    assert training.saved_model(spark, survey)[1] == ModelStore(spark, survey).current() == first


def test_classified_rows_follow_the_rules_and_the_model(spark, survey, scratch, monkeypatch):
    monkeypatch.setattr(training, "ROUNDS", 10)
    model, _ = training.current_model(spark, survey)
    t = SurveyTables(spark, survey)
    stored = classify.run_classify(t, model, f"{scratch}/out")
    assert stored.count() == cleaning.cleaned_table(t).count()
    assert stored.where((F.col("target") == "none") != comment_free()).isEmpty()
    ok = {r[0] for r in stored.where("target = 'ok'").select("respondent_id").collect()}
    assert ok and ok == {r[0] for r in classify.predicted_ok_ids(spark, survey).collect()}
    settled = classify.auto_coded_ids(spark, survey)
    assert {r[0] for r in settled.where("source = 'ok'").select("respondent_id").collect()} == ok
    text = classify.read_classified(spark, f"{scratch}/out/classified")
    assert text.exceptAll(stored).isEmpty() and stored.exceptAll(text).isEmpty()


def test_classifier_beats_the_majority_class(spark, data_root):
    held = training.train_ok_classifier(spark, os.path.join(data_root, "sf0.01"))
    right, positive = held.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")), F.avg("label")).first()
    assert right > max(positive, 1 - positive)


def test_rows_of_a_fit_are_read_in_as_many_partitions_as_their_size_needs(spark):
    with training.stored(spark.range(100).repartition(60)) as rows:
        assert rows.rdd.getNumPartitions() < 60
        assert sorted(r[0] for r in rows.collect()) == list(range(100))
        folder = rows.inputFiles()[0].rsplit("/", 1)[0]
    assert not path_exists(spark, folder)
