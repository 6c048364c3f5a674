"""Connected components of an edge table of any size and shape.

Alternates the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SOCC 2014). Every step
rewires each edge to the smallest neighbour of one of its ends; the edges
turn into stars around the smallest node of each component in a number of
rounds that grows with the logarithm of the longest chain.

Between these rounds every task joins up a bounded number of edges on its
own. The loop ends when one task holds all that is left, or when a round
changes nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.operators.salting import salted_lookup
from feedsift.sources.workspace import Stages

EDGES_PER_TASK = 500_000


def _rewire(pairs: DataFrame) -> DataFrame:
    """Each (u, v) as (v, m) with m the smallest of u and its neighbours in ``pairs``.

    Where u itself is that smallest node the edge stays as it is, so the
    join only sees edges whose centre has to move.
    """
    low = pairs.groupBy("u").agg(F.min("v").alias("_m"))
    moved = salted_lookup(pairs, low.where(F.col("_m") < F.col("u")), "u", F.col("v"), "left")
    return moved.select(F.col("v"), F.coalesce("_m", "u").alias("m"), "u")


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("a") != F.col("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    return _rewire(both).where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    wired = _rewire(down)
    ends = F.explode(F.array(F.col("u"), F.col("v")))
    return wired.select(ends.alias("a"), F.col("m").alias("b"))


def _contract(edges: DataFrame) -> DataFrame:
    """The components within each task's edges, as stars around their smallest nodes."""

    def contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parent: dict = {}

        def root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = node = parent[parent[node]]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
                a, b = root(a), root(b)
                parent[max(a, b)] = min(a, b)
        yield pd.DataFrame([(node, root(node)) for node in list(parent)], columns=["a", "b"])

    return edges.mapInPandas(contract, edges.schema)


def connected_components(edges: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """(node, label) for every node on an edge (a, b); label is the smallest node of its component.

    Loops (a = b), repeated and reversed edges are allowed; edges with a
    NULL end are ignored. An empty table gives an empty result.
    """
    stages = Stages(edges.sparkSession, "components")
    current = stages.store(edges.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull()), "edges")
    before = None
    while True:
        tasks = math.ceil(current.count() / edges_per_task) or 1
        current = stages.store(_contract(current.coalesce(tasks)), "contracted")
        if tasks == 1:
            return current.select(F.col("a").alias("node"), F.col("b").alias("label"))
        if before is None:
            nodes = stages.store(current.select(F.col("a").alias("node")).distinct(), "nodes")
        current = stages.store(_tidy(_small_star(_tidy(_large_star(_tidy(current))))), "round")
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            labels = current.select(F.col("a").alias("node"), F.col("b").alias("label"))
            return nodes.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
        before = state
