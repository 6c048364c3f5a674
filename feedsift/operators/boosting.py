"""Real AdaBoost with decision stumps, trained as Spark aggregations.

MLlib has no AdaBoost, so this estimator implements two-class Real AdaBoost
(Friedman, Hastie and Tibshirani, "Additive Logistic Regression", 2000) with
depth-1 trees chosen by weighted Gini impurity:

* Each feature is cut once into at most ``bins`` intervals at approximate
  quantiles of the training rows; stumps split at those edges (a value at or
  below the threshold goes left).
* Rows with equal bins and label are grouped with a count (a Spark
  aggregation) and each partition is packed once into NumPy arrays, cached.
* A sum of stumps is additive per feature, so the current score is held as
  one small array per feature, indexed by bin. Every round is one pass
  over the cached blocks, the pattern MLlib's iterative learners use: each partition scores its rows from the arrays, weights
  them by ``n * exp(-y * score - log_norm)`` and sums the weights per
  (feature, bin, label). Only that histogram reaches the driver; its size
  is features x bins x 2 whatever the row count. A round is a single stage
  with no shuffle and no plan to re-optimise.
* The driver picks the split with the lowest weighted Gini (ties to the
  earlier feature, then the smaller edge) and adds
  ``learning_rate * 0.5 * ln(p / (1 - p))`` per leaf, ``p`` being the leaf's
  weighted share of positives clipped to [1e-15, 1 - 1e-15].
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLIP = 1e-15
# A training set is spread over all cores once each has a block worth a task.
LEAST_ROWS_PER_BLOCK = 50_000
MOST_ROWS_PER_BLOCK = 1_000_000

STUMP_SCHEMA = T.StructType(
    [
        T.StructField("round", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left_value", T.DoubleType()),
        T.StructField("right_value", T.DoubleType()),
    ]
)


class TrainingDataError(ValueError):
    """Raised when training rows are empty or hold one class only."""


def quantile_edges(df: DataFrame, features, bins: int = 32, accuracy: int = 10000) -> DataFrame:
    """Per-feature k/bins quantile estimates (k = 1..bins-1) as rows (feature, k, edge).

    One aggregation pass; each estimate is a value of the column whose rank
    error is at most rows / ``accuracy``.
    """
    probs = [k / bins for k in range(1, bins)]
    row = df.agg(*[F.percentile_approx(F.col(f), probs, accuracy).alias(f) for f in features])
    cells = [
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("edges")) for f in features
    ]
    return (
        row.select(F.explode(F.array(*cells)).alias("c"))
        .select("c.feature", F.posexplode("c.edges").alias("pos", "edge"))
        .select("feature", (F.col("pos") + 1).cast("int").alias("k"), F.col("edge").cast("double"))
    )


def _bin_index(x: Column, edges: list[float]) -> Column:
    """Number of edges strictly below ``x``: values at or below edge j fall in bins 0..j."""
    if not edges:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(float(e)) for e in edges]), lambda e: e < x))


class BoostedStumps(Estimator):
    """Estimator for :class:`BoostedStumpsModel` on numeric feature columns and a 0/1 label."""

    def __init__(self, features, label: str = "label", rounds: int = 500, learning_rate: float = 0.1,
                 bins: int = 32, edges: dict | None = None, accuracy: int = 10000):
        super().__init__()
        self.features = list(features)
        self.label = label
        self.rounds = rounds
        self.learning_rate = learning_rate
        self.bins = bins
        self.edges = edges
        self.accuracy = accuracy

    def _edges(self, df: DataFrame) -> dict[str, list[float]]:
        if self.edges is not None:
            return {f: sorted(set(float(e) for e in self.edges.get(f, []))) for f in self.features}
        out = {f: set() for f in self.features}
        for r in quantile_edges(df, self.features, self.bins, self.accuracy).collect():
            if r["edge"] is not None:
                out[r["feature"]].add(float(r["edge"]))
        return {f: sorted(v) for f, v in out.items()}

    def _fit(self, df: DataFrame) -> "BoostedStumpsModel":
        counts = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(self.label)).alias("pos")).first()
        n, pos = counts["n"], counts["pos"] or 0
        if n == 0:
            raise TrainingDataError("no training rows")
        if pos == 0 or pos == n:
            raise TrainingDataError(f"training rows hold one class only ({pos} positives of {n})")

        edges = self._edges(df)
        nbins = [len(edges[f]) + 1 for f in self.features]
        offsets = np.concatenate([[0], np.cumsum(nbins)[:-1]]).astype(int)

        grouped = (
            df.select(
                F.array(*[_bin_index(F.col(f), edges[f]) for f in self.features]).alias("bins"),
                (F.col(self.label).cast("int") * 2 - 1).alias("y"),
            )
            .groupBy("bins", "y")
            .agg(F.count(F.lit(1)).cast("double").alias("n"))
        )
        parts = _block_count(n, df.sparkSession.sparkContext.defaultParallelism)
        blocks = grouped.rdd.coalesce(parts).mapPartitions(_block_packer()).persist(StorageLevel.MEMORY_AND_DISK)
        cells = int(sum(nbins))
        table = np.zeros(cells)
        log_norm = math.log(n)
        stumps = []
        lr = self.learning_rate
        try:
            for rnd in range(1, self.rounds + 1):
                # One small partial histogram per block (features x bins x 2 values).
                parts_hist = blocks.map(_block_histogram(table, offsets, nbins, log_norm)).collect()
                flat = np.sum(parts_hist, axis=0).reshape(cells, 2)
                hist = [flat[o: o + k] for o, k in zip(offsets, nbins)]
                best = _best_split(hist)
                if best is None:
                    break
                fi, j, wl, wr = best
                left = _leaf(wl, lr)
                right = _leaf(wr, lr)
                stumps.append((rnd, self.features[fi], float(edges[self.features[fi]][j]), left, right))
                start = offsets[fi]
                table[start: start + j + 1] += left
                table[start + j + 1: start + nbins[fi]] += right
                # New total weight from the chosen feature's histogram keeps weights normalised.
                z = (wl[1] * math.exp(-left) + wl[0] * math.exp(left)
                     + wr[1] * math.exp(-right) + wr[0] * math.exp(right))
                if z <= 0 or not math.isfinite(z):
                    break
                log_norm += math.log(z)
                if _zero_error(wl, wr, left, right):
                    break
        finally:
            blocks.unpersist()
        return BoostedStumpsModel(stumps, self.features)


def _block_count(rows: int, cores: int) -> int:
    """Few, large blocks while a round's cost is mostly per-task overhead, then one per core."""
    return max(1, min(math.ceil(rows / LEAST_ROWS_PER_BLOCK), cores), math.ceil(rows / MOST_ROWS_PER_BLOCK))


def _block_packer():
    """Function packing one partition of grouped rows into NumPy arrays: bins by feature, n, number of negatives.

    Negatives come first. Blocks travel to the Python workers in every round,
    so bins take the smallest type that holds them, usually one byte.

    Task functions are built as closures so they travel by value and need
    only NumPy on the workers.
    """

    def pack(rows):
        rows = list(rows)
        if rows:
            rows.sort(key=lambda r: r["y"])
            bins = np.array([r["bins"] for r in rows], dtype=np.int32).T
            yield (
                np.ascontiguousarray(bins, dtype=np.min_scalar_type(bins.max())),
                np.array([r["n"] for r in rows], dtype=np.float64),
                sum(r["y"] < 0 for r in rows),
            )

    return pack


def _block_histogram(table: np.ndarray, offsets: np.ndarray, nbins: list[int], log_norm: float):
    """Per-partition weighted histogram over (feature bin cell, class) for one round."""

    def run(block):
        bins, n, negatives = block
        margin = np.zeros(len(n))
        for column, start, size in zip(bins, offsets, nbins):
            margin += table[start: start + size][column]
        margin[:negatives] *= -1
        w = n * np.exp(-margin - log_norm)
        hist = np.empty((len(table), 2))
        for column, start, size in zip(bins, offsets, nbins):
            for cls, side in enumerate((slice(None, negatives), slice(negatives, None))):
                hist[start: start + size, cls] = np.bincount(column[side], weights=w[side], minlength=size)
        return hist.ravel()

    return run


def _leaf(w: np.ndarray, lr: float) -> float:
    p = w[1] / (w[0] + w[1])
    p = min(max(p, CLIP), 1 - CLIP)
    return lr * 0.5 * math.log(p / (1 - p))


def _zero_error(wl, wr, left: float, right: float) -> bool:
    err = (wl[0] if left > 0 else wl[1]) + (wr[0] if right > 0 else wr[1])
    return err == 0.0


def _best_split(hist):
    """(feature index, edge index, left weights, right weights) of the lowest-Gini split."""
    best_key, best = None, None
    for fi, h in enumerate(hist):
        if h.shape[0] < 2:
            continue
        cum = np.cumsum(h, axis=0)
        total = cum[-1]
        for j in range(h.shape[0] - 1):
            wl = cum[j]
            wr = total - wl
            sl, sr = wl.sum(), wr.sum()
            if sl <= 0 or sr <= 0:
                continue
            gini = 2 * wl[0] * wl[1] / sl + 2 * wr[0] * wr[1] / sr
            key = (round(gini / (sl + sr), 12), fi, j)
            if best_key is None or key < best_key:
                best_key, best = key, (fi, j, wl.copy(), wr.copy())
    return best


def _step_value(x: Column, thresholds: list[float], values: list[float]) -> Column:
    """The value of the interval that holds ``x``; ``values`` has one more entry than the sorted ``thresholds``.

    ``x`` is bound to a variable first. Named inside the comparison, its whole
    expression would move there when Spark merges projections, and a regular
    expression over a comment would run once for every threshold.
    """
    def value(v: Column) -> Column:
        below = F.size(F.filter(F.array(*[F.lit(t) for t in thresholds]), lambda t: t < v))
        return F.element_at(F.array(*[F.lit(a) for a in values]), below + 1)

    return F.element_at(F.transform(F.array(x), value), 1)


class BoostedStumpsModel(Model):
    """A fitted sum of stumps. ``transform`` adds ``score`` and ``prediction``.

    Scoring folds the stumps of each feature into one step function (sorted
    thresholds and the summed leaf value of each interval), so a row costs a
    few comparisons per feature however many rounds were fitted.
    """

    def __init__(self, stumps, features):
        super().__init__()
        self.stumps = [tuple(s) for s in stumps]
        self.features = list(features)

    def step_functions(self) -> dict[str, tuple[list[float], list[float]]]:
        out = {}
        for f in self.features:
            mine = [s for s in self.stumps if s[1] == f]
            if not mine:
                continue
            thresholds = sorted({s[2] for s in mine})
            values = []
            for k in range(len(thresholds) + 1):
                # Interval k holds values above thresholds[k-1] and at or below thresholds[k].
                total = 0.0
                for s in sorted(mine, key=lambda s: s[0]):
                    total += s[3] if thresholds.index(s[2]) >= k else s[4]
                values.append(total)
            out[f] = (thresholds, values)
        return out

    def score_column(self) -> Column:
        total = F.lit(0.0)
        for f, (thresholds, values) in self.step_functions().items():
            total = total + _step_value(F.col(f), thresholds, values)
        return total

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("score", self.score_column()).withColumn(
            "prediction", (F.col("score") > 0).cast("int")
        )

    def stumps_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.stumps, STUMP_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        self.stumps_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/stumps")
        features = spark.createDataFrame([(i, f) for i, f in enumerate(self.features)], "pos int, feature string")
        features.coalesce(1).write.mode("overwrite").parquet(f"{path}/features")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedStumpsModel":
        stumps = [tuple(r) for r in spark.read.parquet(f"{path}/stumps").orderBy("round").collect()]
        features = [r["feature"] for r in spark.read.parquet(f"{path}/features").orderBy("pos").collect()]
        return cls(stumps, features)

    def truncated(self, rounds: int) -> "BoostedStumpsModel":
        """The model after its first ``rounds`` stumps (boosting is stage-wise)."""
        return BoostedStumpsModel([s for s in self.stumps if s[0] <= rounds], self.features)
