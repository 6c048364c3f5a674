"""Jobs around hand coding: suggested and settled codes, and how far coders agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.functions.values import comment_free
from feedsift.operators import codes, features, metrics, triage
from feedsift.operators.classifier import OkClassifier
from feedsift.operators.consensus import consensus_codes as settle_consensus
from feedsift.operators.suggest import CodeSuggester
from feedsift.plans.training import SEED, TEST_SIZE, labelled_rows, latest_responses, model_inputs, saved_model, stored, training_set
from feedsift.schema import CLEANED_COLUMNS
from feedsift.sources.models import ModelStore
from feedsift.sources.store import load_table, store_table
from feedsift.sources.tables import SurveyTables
from feedsift.sources.workspace import work_dir


def fit_suggester(t: SurveyTables, path: str) -> None:
    """Learn to suggest codes, saving the model and its hold-out report under ``path``.

    Training and hold-out rows are the coded respondents' current responses
    with comments, split as for the ok-versus-rest classifier.
    """
    with stored(triage.commented_responses(labelled_rows(t))) as rows:
        model = CodeSuggester.fit(rows.where(~F.col("is_test")), f"{path}/model")
        held = model.suggest(rows.where(F.col("is_test"))).select("respondent_id", "code1", "suggested_code")
        store_table(held, f"{path}/holdout")
    store_table(metrics.class_quality(load_table(t.spark, f"{path}/holdout"), "code1", "suggested_code"), f"{path}/report")


def current_suggester(t: SurveyTables) -> str:
    """Folder of the suggestion model learnt from the tables as they are now, trained first if there is none."""
    store, inputs = ModelStore(t.spark, t.folder, "suggested-codes"), model_inputs(t)
    path = store.current(inputs)
    if path is None:
        path = store.new_path()
        fit_suggester(t, path)
        store.choose(path, inputs)
    return path


def suggest_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A suggested class for every current response with comments, beside its hand code."""
    t = SurveyTables(spark, folder)
    model = CodeSuggester.load(f"{current_suggester(t)}/model")
    coded = features.train_test_split(training_set(t).select("respondent_id", "code1"), TEST_SIZE, SEED)
    suggested = model.suggest(triage.commented_responses(latest_responses(t))).select("respondent_id", "suggested_code")
    return suggested.join(coded, "respondent_id", "left").select("respondent_id", "code1", "is_test", "suggested_code")


def suggestion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of the suggestions per class, on the hold-out rows."""
    return load_table(spark, f"{current_suggester(SurveyTables(spark, folder))}/report")


def settle_codes(responses: DataFrame, coded: DataFrame, model: OkClassifier) -> DataFrame:
    """One final class per response and who decided: a person, else the no-comment rule, else the model.

    ``responses`` are cleaned rows, one per respondent, ``coded`` has one
    code1 per respondent. Responses that nobody settles have two NULLs.
    """
    scored = model.stumps.transform(model.features(responses, keep=CLEANED_COLUMNS))
    rows = scored.join(coded.select("respondent_id", "code1"), "respondent_id", "left")
    by_person, by_rule, by_model = F.col("code1").isNotNull(), comment_free(), F.col("prediction") == 1
    return rows.select(
        "respondent_id", "start_date", "page", "section", "org",
        F.when(by_person, F.col("code1")).when(by_rule, "none").when(by_model, "ok").alias("final_code"),
        F.when(by_person, "person").when(by_rule, "rule").when(by_model, "model").alias("decided_by"),
    )


def run_settle(t: SurveyTables, model: OkClassifier, path: str) -> DataFrame:
    """Write the settled codes of all current responses to ``path``; returns them as read back."""
    store_table(settle_codes(latest_responses(t), training_set(t), model), path)
    return load_table(t.spark, path)


def settle_response_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The final class of every respondent as far as it is settled, written as a table."""
    model, _ = saved_model(spark, folder)
    return run_settle(SurveyTables(spark, folder), model, f"{work_dir(spark, 'settled')}/settled")


def inter_coder_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often each two coders gave a response the same class, and Cohen's kappa."""
    return codes.inter_coder_agreement(SurveyTables(spark, folder).double_codes)


def consensus_codes(spark: SparkSession, folder: str) -> DataFrame:
    """One class per response coded by several people, trusting each coder as far as their codes prove reliable."""
    return settle_consensus(SurveyTables(spark, folder).double_codes)
