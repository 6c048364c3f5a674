"""A model that suggests a hand-coding class from the words and other answers of a response.

Everything a response says becomes a token: each word of its comments, which
questions it answers and at what length, and its categories. Tokens are
hashed into a fixed number of places, so the model stays the same size
however many different words the comments hold.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.schema import CATEGORY_COLUMNS, COMMENT_COLUMNS, COMMENT_SHORT

TOKEN_PLACES = 1 << 16
ITERATIONS = 50
PENALTY = 0.01
_WORD = r"[\p{L}\p{M}]+"


def response_tokens() -> Column:
    """The tokens of a cleaned response; a question answered 'none' or left out gives none."""
    parts = []
    for c in COMMENT_COLUMNS:
        comment, short = F.col(c), COMMENT_SHORT[c]
        words = F.regexp_extract_all(F.lower(comment), F.lit(_WORD), F.lit(0))
        length = F.concat(F.lit(f"{short}:length="), F.length(F.bin(F.char_length(comment).cast("bigint"))).cast("string"))
        parts.append(F.when(comment != "none", F.concat(words, F.array(length))).otherwise(F.array().cast("array<string>")))
    categories = [F.concat(F.lit(f"{c}="), F.col(c)) for c in CATEGORY_COLUMNS]
    return F.array_distinct(F.concat(*parts, F.array_compact(F.array(*categories))))


class CodeSuggester:
    """Multinomial logistic regression over the tokens of responses."""

    def __init__(self, model: PipelineModel):
        self.model = model

    @classmethod
    def fit(cls, coded: DataFrame, path: str) -> "CodeSuggester":
        """Learn from cleaned rows with ``code1`` and save the model to ``path``, from where it is loaded.

        Only classes found in these rows are ever suggested.
        """
        rows = coded.select(F.col("code1"), response_tokens().alias("tokens"))
        if rows.isEmpty():
            raise ValueError("no coded responses with comments to learn from")
        classes = StringIndexer(inputCol="code1", outputCol="class", stringOrderType="alphabetAsc").fit(rows)
        stages = [
            HashingTF(inputCol="tokens", outputCol="hashed", numFeatures=TOKEN_PLACES, binary=True),
            LogisticRegression(featuresCol="hashed", labelCol="class", predictionCol="suggested", family="multinomial",
                               maxIter=ITERATIONS, regParam=PENALTY, standardization=False),
            IndexToString(inputCol="suggested", outputCol="suggested_code", labels=classes.labels),
        ]
        Pipeline(stages=stages).fit(classes.transform(rows)).write().overwrite().save(path)
        return cls.load(path)

    def suggest(self, responses: DataFrame) -> DataFrame:
        """``responses`` (cleaned rows) with ``suggested_code``, which is never NULL."""
        found = self.model.transform(responses.withColumn("tokens", response_tokens()))
        return found.select(*[c for c in responses.columns if c != "suggested_code"], "suggested_code")

    @classmethod
    def load(cls, path: str) -> "CodeSuggester":
        return cls(PipelineModel.load(path))
