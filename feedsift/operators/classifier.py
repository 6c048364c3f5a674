"""The saved ok-versus-rest classifier: category encoding plus boosted stumps."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession

from feedsift.operators.boosting import BoostedStumps, BoostedStumpsModel
from feedsift.operators.features import encode_features, fit_category_index
from feedsift.schema import FEATURE_COLUMNS


class OkClassifier:
    """Category index learned from training rows and the fitted stump ensemble."""

    def __init__(self, index: StringIndexerModel, stumps: BoostedStumpsModel):
        self.index = index
        self.stumps = stumps

    @classmethod
    def fit(cls, train_rows: DataFrame, rounds: int = 500, learning_rate: float = 0.1,
            edges: dict | None = None) -> "OkClassifier":
        """Fit on cleaned rows carrying ``label``; the category index sees these rows only."""
        index = fit_category_index(train_rows)
        feats = encode_features(train_rows, index, keep=("label",)).persist()
        try:
            model = BoostedStumps(FEATURE_COLUMNS, rounds=rounds, learning_rate=learning_rate, edges=edges).fit(feats)
        finally:
            feats.unpersist()
        return cls(index, model)

    def features(self, rows: DataFrame, keep=("respondent_id",)) -> DataFrame:
        return encode_features(rows, self.index, keep=keep)

    def score(self, rows: DataFrame, keep=("respondent_id",)) -> DataFrame:
        """Cleaned rows to ``keep`` columns plus ``score`` and ``prediction``."""
        return self.stumps.transform(self.features(rows, keep)).select(*keep, "score", "prediction")

    def truncated(self, rounds: int) -> "OkClassifier":
        return OkClassifier(self.index, self.stumps.truncated(rounds))

    def save(self, spark: SparkSession, path: str) -> None:
        self.index.write().overwrite().save(f"{path}/index")
        self.stumps.save(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OkClassifier":
        return cls(StringIndexerModel.load(f"{path}/index"), BoostedStumpsModel.load(spark, path))
