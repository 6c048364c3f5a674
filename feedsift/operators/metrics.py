"""Hold-out evaluation tables computed from (label, prediction) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_matrix(scored: DataFrame, classes=(0, 1)) -> DataFrame:
    """Counts per (label, prediction), every cell of the class grid present.

    One aggregation with one sum per cell, then unpivoted, so empty cells
    are 0 without a join.
    """
    aggs = [
        F.sum(((F.col("label") == a) & (F.col("prediction") == p)).cast("bigint")).alias(f"c{a}_{p}")
        for a in classes
        for p in classes
    ]
    cells = [
        F.struct(F.lit(a).cast("int").alias("label"), F.lit(p).cast("int").alias("prediction"),
                 F.coalesce(F.col(f"c{a}_{p}"), F.lit(0).cast("bigint")).alias("n"))
        for a in classes
        for p in classes
    ]
    return scored.agg(*aggs).select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def classification_report(matrix: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class and a support-weighted average row."""
    per_class = matrix.groupBy().agg(
        *[F.sum(F.when((F.col("label") == c) & (F.col("prediction") == c), F.col("n")).otherwise(0)).alias(f"tp{c}")
          for c in (0, 1)],
        *[F.sum(F.when(F.col("prediction") == c, F.col("n")).otherwise(0)).alias(f"pp{c}") for c in (0, 1)],
        *[F.sum(F.when(F.col("label") == c, F.col("n")).otherwise(0)).alias(f"s{c}") for c in (0, 1)],
    )

    def ratio(a, b):
        return F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b).cast("double")), F.lit(0.0))

    cols = {}
    for c in (0, 1):
        cols[f"p{c}"] = ratio(f"tp{c}", f"pp{c}")
        cols[f"r{c}"] = ratio(f"tp{c}", f"s{c}")
    staged = per_class.withColumns(cols)
    staged = staged.withColumns({
        f"f{c}": F.coalesce(F.try_divide(2 * F.col(f"p{c}") * F.col(f"r{c}"), F.col(f"p{c}") + F.col(f"r{c}")),
                            F.lit(0.0))
        for c in (0, 1)
    })
    total = F.col("s0") + F.col("s1")

    def weighted(m):
        return F.coalesce(F.try_divide(F.col(f"{m}0") * F.col("s0") + F.col(f"{m}1") * F.col("s1"),
                                       total.cast("double")), F.lit(0.0))

    rows = [
        F.struct(F.lit(str(c)).alias("class"), F.col(f"p{c}").alias("precision"), F.col(f"r{c}").alias("recall"),
                 F.col(f"f{c}").alias("f1"), F.col(f"s{c}").cast("bigint").alias("support"))
        for c in (0, 1)
    ] + [
        F.struct(F.lit("weighted avg").alias("class"), weighted("p").alias("precision"), weighted("r").alias("recall"),
                 weighted("f").alias("f1"), total.cast("bigint").alias("support"))
    ]
    return staged.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def class_quality(scored: DataFrame, actual: str, predicted: str) -> DataFrame:
    """(class, precision, recall, support) for every class that occurs in either column; 0 where undefined."""
    right = F.col(actual) == F.col(predicted)
    sides = F.array(F.struct(F.col(actual).alias("class"), F.lit(1).alias("given"), F.lit(0).alias("said")),
                    F.struct(F.col(predicted).alias("class"), F.lit(0).alias("given"), F.lit(1).alias("said")))
    counts = scored.select(right.alias("right"), F.explode(sides).alias("side")).groupBy("side.class").agg(
        F.sum("side.given").alias("given"), F.sum("side.said").alias("said"),
        F.sum((F.col("right") & (F.col("side.given") == 1)).cast("bigint")).alias("hits"))
    share = lambda of: F.coalesce(F.try_divide(F.col("hits").cast("double"), F.col(of)), F.lit(0.0))
    return counts.select("class", share("said").alias("precision"), share("given").alias("recall"), F.col("given").alias("support"))


def accuracy(scored: DataFrame) -> DataFrame:
    """One row: rows and the share whose prediction equals the label."""
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.avg((F.col("label") == F.col("prediction")).cast("double")), F.lit(0.0)).alias("accuracy"),
    )
