"""Jobs that build the training set, fit the classifier and evaluate it."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.operators import cleaning, codes, features, latest, metrics, triage
from feedsift.operators.boosting import BoostedStumps, quantile_edges
from feedsift.operators.classifier import OkClassifier
from feedsift.plans.cleaning import clean_lines, cleaned_table
from feedsift.schema import FEATURE_COLUMNS
from feedsift.sources.models import ModelStore, fingerprint
from feedsift.sources.store import load_table, store_table
from feedsift.sources.tables import SurveyTables
from feedsift.sources.workspace import Stages, work_dir

ROUNDS = 500
LEARNING_RATE = 0.1
TEST_SIZE = 0.2
SEED = 42


def latest_responses(t: SurveyTables) -> DataFrame:
    """One current cleaned row per respondent (see :func:`latest.latest_per_respondent`)."""
    return latest.latest_per_respondent(latest.with_file_order(cleaned_table(t), t.export_files))


def training_set(t: SurveyTables) -> DataFrame:
    return codes.build_training_set(t.manual_codes, t.legacy_codes)


def labelled_rows(t: SurveyTables, positives=("ok",)) -> DataFrame:
    """Coded respondents with their latest cleaned row, binary label and hold-out flag."""
    labels = codes.one_vs_all(training_set(t), positives)
    # Only lines of coded respondents are cleaned, so beyond reading ids
    # training work grows with the coded set, not with the whole export.
    lines = cleaning.with_parsed_id(t.survey_export, name="_coded_id").join(
        labels.select(F.col("respondent_id").alias("_coded_id")), "_coded_id", "left_semi").drop("_coded_id")
    cleaned = clean_lines(lines, t.export_files, t.content_pages, t.url_rules)
    latest_rows = latest.latest_per_respondent(latest.with_file_order(cleaned, t.export_files))
    rows = latest_rows.join(labels, "respondent_id")
    return features.train_test_split(rows, TEST_SIZE, SEED)


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows`` as a table for the time of a fit, which reads them many times.

    Read back, they come in as many partitions as their size asks for, not in
    one for every partition of the shuffles that found them among all lines.
    """
    stages = Stages(rows.sparkSession, "training")
    try:
        yield stages.store(rows, "rows")
    finally:
        stages.discard()


def model_inputs(t: SurveyTables) -> str:
    """Fingerprint of the tables a model is trained on."""
    tables = ("export_files", "content_pages", "url_rules", "manual_codes", "legacy_codes")
    return fingerprint(t.spark, [t.export_path, *[t.path(name) for name in tables]])


def fit_and_save(rows: DataFrame, path: str) -> OkClassifier:
    """Fit on the training rows of ``rows``, save model and hold-out evaluation under ``path``.

    The labelled rows are read several times, so the caller passes them :func:`stored`.
    """
    spark = rows.sparkSession
    model = OkClassifier.fit(rows.where(~F.col("is_test")), ROUNDS, LEARNING_RATE)
    model.save(spark, f"{path}/model")
    scored = model.score(rows.where(F.col("is_test")), keep=("respondent_id", "label"))
    store_table(scored.select("respondent_id", "label", "prediction"), f"{path}/holdout")
    store_table(metrics.confusion_matrix(load_table(spark, f"{path}/holdout")), f"{path}/confusion_matrix")
    store_table(metrics.classification_report(load_table(spark, f"{path}/confusion_matrix")),
                f"{path}/classification_report")
    return model


def train_from_table(cleaned: DataFrame, path: str) -> DataFrame:
    """Fit on a saved cleaned table whose ``code1`` holds the hand codes; returns the hold-out predictions.

    Every coded row counts, repeated ones too; all rows of a respondent fall
    on one side of the split. The model is saved to ``path``/model, with its
    evaluation and the number of rows per class beside it.
    """
    coded = cleaned.where(F.col("code1").isNotNull()).withColumn("label", (F.col("code1") == "ok").cast("int"))
    with stored(features.train_test_split(coded, TEST_SIZE, SEED)) as rows:
        store_table(triage.value_counts(rows, "code1"), f"{path}/classes")
        fit_and_save(rows, path)
    return load_table(cleaned.sparkSession, f"{path}/holdout")


def fit_current(t: SurveyTables) -> str:
    """Fit a model on the tables as they are and make it the current one; returns its folder."""
    store, inputs = ModelStore(t.spark, t.folder), model_inputs(t)
    path = store.new_path()
    with stored(labelled_rows(t)) as rows:
        fit_and_save(rows, path)
    store.choose(path, inputs)
    return path


def saved_model(spark: SparkSession, folder: str) -> tuple[OkClassifier, str]:
    """The current model of ``folder`` for scoring, whatever has arrived since its fit; trained first if there is none.

    New exports are scored by the model that is in use. Only a fit or a
    rollback changes it.
    """
    path = ModelStore(spark, folder).current() or fit_current(SurveyTables(spark, folder))
    return OkClassifier.load(spark, f"{path}/model"), path


def current_model(spark: SparkSession, folder: str) -> tuple[OkClassifier, str]:
    """The saved model for the tables of ``folder`` as they are now, trained first if there is none."""
    t = SurveyTables(spark, folder)
    path = ModelStore(spark, folder).current(model_inputs(t)) or fit_current(t)
    return OkClassifier.load(spark, f"{path}/model"), path


def roll_back_model(spark: SparkSession, folder: str) -> str:
    """Make the model before the current one current again; returns its folder."""
    store = ModelStore(spark, folder)
    path = store.previous()
    if path is None:
        raise LookupError(f"no earlier model is saved for {folder}")
    store.choose(path, model_inputs(SurveyTables(spark, folder)))
    return path


def build_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """The authoritative training set, written as a table and read back."""
    path = f"{work_dir(spark, 'training-set')}/training_set"
    store_table(training_set(SurveyTables(spark, folder)), path)
    return load_table(spark, path)


def one_vs_all(spark: SparkSession, folder: str) -> DataFrame:
    t = SurveyTables(spark, folder)
    return codes.one_vs_all(training_set(t))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    t = SurveyTables(spark, folder)
    return features.train_test_split(training_set(t).select("respondent_id"), TEST_SIZE, SEED)


def code_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return training_set(SurveyTables(spark, folder)).groupBy("code1").agg(F.count(F.lit(1)).alias("n"))


def coder_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    t = SurveyTables(spark, folder)
    return codes.coder_disagreement(t.manual_codes, t.legacy_codes)


def class_balance_by_source(spark: SparkSession, folder: str) -> DataFrame:
    t = SurveyTables(spark, folder)
    return codes.class_balance_by_source(t.manual_codes, t.legacy_codes)


def encoded_rows(t: SurveyTables, keep=("respondent_id",)) -> DataFrame:
    """Features of every coded respondent's latest row, stored; categories learned from training rows."""
    path = f"{work_dir(t.spark, 'features')}/features"
    with stored(labelled_rows(t)) as rows:
        index = features.fit_category_index(rows.where(~F.col("is_test")))
        store_table(features.encode_features(rows, index, keep=keep), path)
    return load_table(t.spark, path)


def encode_features(spark: SparkSession, folder: str) -> DataFrame:
    return encoded_rows(SurveyTables(spark, folder))


def train_ok_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the training rows, save the model with its encoding, return hold-out predictions."""
    return load_table(spark, f"{fit_current(SurveyTables(spark, folder))}/holdout")


def fit_adaboost(spark: SparkSession, folder: str) -> DataFrame:
    model, _ = current_model(spark, folder)
    return model.stumps.stumps_frame(spark)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    _, path = current_model(spark, folder)
    return load_table(spark, f"{path}/confusion_matrix")


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    _, path = current_model(spark, folder)
    return load_table(spark, f"{path}/classification_report")


def stump_feature_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Rounds and total leaf spread |left - right| per feature of the saved model."""
    model, _ = current_model(spark, folder)
    stumps = model.stumps.stumps_frame(spark)
    per = stumps.groupBy("feature").agg(
        F.count(F.lit(1)).alias("stumps"), F.sum(F.abs(F.col("left_value") - F.col("right_value"))).alias("weight")
    )
    total = stumps.select(F.sum(F.abs(F.col("left_value") - F.col("right_value")))).scalar()
    return per.withColumn("share", F.coalesce(F.try_divide(F.col("weight"), total), F.lit(0.0)))


def approx_feature_bin_edges(spark: SparkSession, folder: str) -> DataFrame:
    """k/32 quantile estimates of each feature over the training rows."""
    train = encoded_rows(SurveyTables(spark, folder), keep=("respondent_id", "is_test")).where(~F.col("is_test"))
    return quantile_edges(train, FEATURE_COLUMNS, 32)


def cross_validate_boosting(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """Five-fold cross-validation over the non-hold-out coded rows."""
    t = SurveyTables(spark, folder)
    rows = labelled_rows(t).where(~F.col("is_test")).withColumn("fold", features.fold_of(F.col("respondent_id"), folds))
    results = []
    with stored(rows) as rows:
        for k in range(folds):
            model = OkClassifier.fit(rows.where(F.col("fold") != k), ROUNDS, LEARNING_RATE)
            scored = model.score(rows.where(F.col("fold") == k), keep=("respondent_id", "label"))
            results.append(scored.select(F.lit(k).alias("fold"), "label", "prediction"))
        out = results[0]
        for r in results[1:]:
            out = out.unionByName(r)
        path = f"{work_dir(spark, 'cv')}/predictions"
        store_table(out, path)
    pred = load_table(spark, path)
    tp = F.sum(((F.col("label") == 1) & (F.col("prediction") == 1)).cast("bigint"))
    return pred.groupBy("fold").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("label").cast("bigint").alias("positives"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
        F.coalesce(F.try_divide(tp.cast("double"), F.sum("prediction").cast("double")), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(tp.cast("double"), F.sum("label").cast("double")), F.lit(0.0)).alias("recall"),
    ).select(F.col("fold").cast("int"), "rows", "positives", "accuracy", "precision", "recall")


def tune_boosting_rounds(spark: SparkSession, folder: str, rounds_grid=(50, 100, 200, 500),
                         rates=(0.05, 0.1, 0.5)) -> DataFrame:
    """Hold-out accuracy over a grid of rounds and learning rates; the best point is chosen.

    Boosting is stage-wise, so one fit per learning rate with the largest
    round count yields every smaller round count as a prefix of its stumps.
    """
    t = SurveyTables(spark, folder)
    scored = []
    with stored(labelled_rows(t)) as rows:
        train, held = rows.where(~F.col("is_test")), rows.where(F.col("is_test"))
        for lr in rates:
            model = OkClassifier.fit(train, max(rounds_grid), lr)
            for r in rounds_grid:
                s = model.truncated(r).score(held, keep=("label",))
                scored.append(s.select(F.lit(r).alias("rounds"), F.lit(float(lr)).alias("learning_rate"),
                                       "label", "prediction"))
        out = scored[0]
        for s in scored[1:]:
            out = out.unionByName(s)
        path = f"{work_dir(spark, 'tune')}/predictions"
        store_table(out, path)
    acc = load_table(spark, path).groupBy("rounds", "learning_rate").agg(
        F.count(F.lit(1)).alias("holdout_rows"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
    )
    best = acc.orderBy(F.desc("accuracy"), "rounds", "learning_rate").limit(1).select(
        "rounds", "learning_rate", F.lit(True).alias("chosen"))
    return acc.join(best, ["rounds", "learning_rate"], "left").select(
        F.col("rounds").cast("int"), "learning_rate", "holdout_rows", "accuracy",
        F.coalesce(F.col("chosen"), F.lit(False)).alias("chosen"))


def _holdout_accuracy(model: OkClassifier, held: DataFrame) -> tuple[int, float]:
    right = (F.col("label") == F.col("prediction")).cast("double")
    scored = model.score(held, keep=("label",)).agg(F.count(F.lit(1)), F.coalesce(F.avg(right), F.lit(0.0)))
    rows, accuracy = scored.first()
    return rows, accuracy


def retrain_on_new_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Refit on the current codes; the new model becomes current unless the previous one scores better."""
    t, store = SurveyTables(spark, folder), ModelStore(spark, folder)
    inputs, previous, new = model_inputs(t), store.current(), store.new_path()
    with stored(labelled_rows(t)) as rows:
        candidates = {"new": (new, fit_and_save(rows, new))}
        if previous is not None:
            candidates["previous"] = (previous, OkClassifier.load(spark, f"{previous}/model"))
        held = rows.where(F.col("is_test"))
        scores = {name: (path, *_holdout_accuracy(model, held)) for name, (path, model) in candidates.items()}
    keep = "previous" if previous is not None and scores["previous"][2] > scores["new"][2] else "new"
    store.choose(scores[keep][0], inputs)
    rows = [(name, count, accuracy, name == keep) for name, (_, count, accuracy) in scores.items()]
    return spark.createDataFrame(rows, "model string, holdout_rows bigint, accuracy double, kept boolean")
