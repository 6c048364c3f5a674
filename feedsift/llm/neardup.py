"""Groups of near-duplicate documents by min-max hashing.

1. Every document becomes its set of word shingles. Each of several random
   orders of all shingles gives two values, the least and the greatest
   shingle of the set, so a hash evaluation serves twice (Ji et al.,
   "Min-Max Hash for Jaccard Similarity", ICDM 2013). Either value agrees
   between two sets with a probability equal to their similarity.
2. Values are banded. Sets that agree in a whole band fall into one bucket.
   There are so many bands that at the least similarity that counts, all of
   them miss with a probability of at most MISSED, 4 in 10 million.
   Documents connected by buckets form a cluster.
3. Inside each cluster, links are confirmed on the full sets. Blocks of
   bounded size are compared as matrices and return only a spanning forest
   of their links, never all pairs. In a cluster that needs more than one
   block, all members outside its largest component are then compared with
   every block, so no link between two components goes unseen.

Documents with equal sets are one node from the start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsift.llm.columns import bring_back, set_aside
from feedsift.llm.shingles import mix, shingle_set
from feedsift.operators.components import connected_components
from feedsift.operators.salting import salted_lookup
from feedsift.sources.workspace import Stages

BAND_VALUES = 4
MISSED = 4e-7
SIMILAR_PERCENT = 85
#: From this similarity on, a document adds too little to a training corpus to stay beside its near copy.
CORPUS_PERCENT = 80
BLOCK = 512
PIVOTS = 8

SIGNATURE = "n_shingles bigint, node binary, bands array<bigint>"
SETS = "node binary, cluster binary, shingles binary"
LINK = "a binary, b binary"

_FOLD = np.random.Generator(np.random.PCG64(13)).integers(0, 2**62, BAND_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SLICE = 1 << 13


def bands_for(percent: int) -> int:
    """The least even number of bands that miss a pair of this similarity no more often than MISSED."""
    agree = min(percent / 100, 0.99) ** BAND_VALUES
    return 2 * math.ceil(math.log(MISSED) / math.log1p(-agree) / 2)


@lru_cache
def _orders(bands: int) -> np.ndarray:
    drawn = np.random.Generator(np.random.PCG64(11)).integers(0, 2**62, bands * BAND_VALUES // 2, dtype=np.uint64)
    return drawn * np.uint64(2) + np.uint64(1)


def min_max_bands(shingles: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band: half of the bands hold minima, half maxima."""
    orders = _orders(bands)
    low = np.full(len(orders), np.iinfo(np.uint64).max, dtype=np.uint64)
    high = np.zeros(len(orders), dtype=np.uint64)
    for at in range(0, len(shingles), _SLICE):
        ordered = shingles[at:at + _SLICE] * orders[:, None]
        low, high = np.minimum(low, ordered.min(axis=1)), np.maximum(high, ordered.max(axis=1))
    values = np.concatenate((low, high)).reshape(-1, BAND_VALUES)
    folded = (mix(values) * _FOLD).sum(axis=1, dtype=np.uint64)
    return mix(folded + np.arange(len(values), dtype=np.uint64)).view(np.int64)


def set_key(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def signatures(docs: DataFrame, percent: int) -> DataFrame:
    """(doc_id, n_shingles, node, bands) of (doc_id, text); node is NULL for an empty set."""
    n_bands = bands_for(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, nodes, bands = [], [], []
            for text in batch["text"]:
                found = shingle_set(text.as_py())
                counts.append(len(found))
                nodes.append(set_key(found) if len(found) else None)
                bands.append(min_max_bands(found, n_bands) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(nodes, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "node", "bands"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(sign, f"doc_id bigint, {SIGNATURE}")


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of which pairs of sets reach the similarity, from exact intersections."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owner, values = np.repeat(np.arange(len(sets)), sizes)[order], values[order]
    column = np.concatenate(([0], np.cumsum(values[1:] != values[:-1])))
    often = np.bincount(column) > 1
    shared = often[column]
    owner, column = owner[shared], (np.cumsum(often) - 1)[column[shared]]
    common = np.zeros((len(sets), len(sets)), dtype=np.int64)
    width = 4096
    for first in range(0, int(often.sum()), width):
        lo, hi = np.searchsorted(column, (first, first + width))
        member = np.zeros((len(sets), width), dtype=np.float32)
        member[owner[lo:hi], column[lo:hi] - first] = 1
        common += (member @ member.T).astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links of a forest with the same components as the matrix."""
    links, waiting = [], np.ones(len(linked), dtype=bool)
    for root in range(len(linked)):
        if not waiting[root]:
            continue
        waiting[root] = False
        reached = [root]
        while reached:
            at = reached.pop()
            new = np.flatnonzero(linked[at] & waiting)
            waiting[new] = False
            links += [(at, k) for k in new.tolist()]
            reached += new.tolist()
    return links


def _link_part(part: pd.DataFrame, percent: int) -> pd.DataFrame:
    rows: list[tuple[bytes, bytes]] = []
    for _, members in part.drop_duplicates(["cluster", "node"]).groupby("cluster", sort=False):
        if len(members) > 1:
            nodes = members["node"].tolist()
            sets = [np.frombuffer(s, dtype=np.uint64) for s in members["shingles"]]
            rows += [(nodes[a], nodes[b]) for a, b in spanning_links(similar(sets, percent))]
    return pd.DataFrame(rows, columns=["a", "b"])


def confirm(parts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) of SETS rows that share ``part`` and cluster."""
    return parts.select("part", "node", "cluster", "shingles").groupBy("part").applyInPandas(
        lambda part: _link_part(part, percent), LINK)


def _cluster_sets(docs: DataFrame, nodes: DataFrame, clusters: DataFrame) -> DataFrame:
    """SETS of one document per node of ``clusters``; the text is read again for these only."""
    wanted = nodes.join(clusters, "node").select("doc_id", "node", "cluster")
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(wanted, "doc_id")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py()) for t in batch["text"]]
            own = pa.array([len(s) > 0 and set_key(s) == n.as_py() for s, n in zip(sets, batch["node"])], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch["node"], batch["cluster"], pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["node", "cluster", "shingles"]).filter(own)

    return texts.select("node", "cluster", "text").mapInArrow(build, SETS)


def _links(sets: DataFrame, stages: Stages, percent: int) -> DataFrame:
    """Links with the same components as all links inside the clusters of ``sets``."""
    sizes = sets.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"))
    total = sets.count()
    small = sets.join(sizes.where(F.col("members") <= BLOCK), "cluster")
    packs = math.ceil(total / BLOCK) or 1
    packed = small.withColumn("part", F.pmod(F.xxhash64("cluster"), F.lit(packs)))
    links = stages.store(confirm(packed, percent), "links")

    large = sizes.where(F.col("members") > BLOCK).withColumn("blocks", F.ceil(F.col("members") / BLOCK))
    if large.isEmpty():
        return links
    members = salted_lookup(sets, large, "cluster", F.col("node")).withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    members = stages.store(members, "members")
    first = Window.partitionBy("cluster").orderBy("node")
    pivots = members.withColumn("n", F.row_number().over(first)).where(F.col("n") <= PIVOTS).drop("n")
    everywhere = pivots.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    blocks = members.union(everywhere.select(members.columns)).withColumn("part", F.xxhash64("cluster", "block"))
    links = stages.store(links.union(confirm(blocks, percent)), "links")

    joined = members.select("node", "cluster").join(connected_components(links), "node", "left").select(
        "node", "cluster", F.coalesce("label", "node").alias("label"))
    joined = stages.store(joined, "components")
    counts = joined.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("n"))
    largest = counts.groupBy("cluster").agg(F.max_by("label", F.struct("n", "label")).alias("label"))
    outside = joined.join(largest, ["cluster", "label"], "left_anti")
    rounds = outside.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("rounds"))
    members = salted_lookup(members, rounds, "cluster", F.col("node"))
    queries = members.join(outside.select("node"), "node", "left_semi").withColumns({
        "round": F.pmod(F.xxhash64("node"), F.col("rounds")),
        "block": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
    })
    against = members.withColumn("round", F.explode(F.sequence(F.lit(0), F.col("rounds") - 1)))
    pairs = queries.select(against.columns).union(against).withColumn("part", F.xxhash64("cluster", "block", "round"))
    return stages.store(links.union(confirm(pairs, percent)), "links")


def group_near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document of (doc_id, text).

    Two documents are linked when 100 times the shared shingles reach
    ``percent`` times all their shingles. ``component_id`` is the
    smallest doc_id that links reach, and ``kept`` is true for that
    document. NULL texts and texts without words have no shingles and stand
    alone. Rows that repeat a doc_id are documents of their own; rows
    without one get a NULL component and are kept.
    """
    stages = Stages(docs.sparkSession, "neardup")
    signed = stages.store(signatures(docs, percent), "signatures")
    nodes = signed.where("node is not null and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"))
    nodes = stages.store(nodes, "nodes")
    banded = nodes.select("node", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    near = salted_lookup(banded, buckets.drop("n"), "band", F.col("node")).where(F.col("node") != F.col("hub"))
    clusters = stages.store(connected_components(near.select(F.col("node").alias("a"), F.col("hub").alias("b")))
                            .withColumnRenamed("label", "cluster"), "clusters")
    sets = stages.store(_cluster_sets(docs, nodes.select("node", "doc_id"), clusters), "sets")
    linked = nodes.select("node", "doc_id").join(connected_components(_links(sets, stages, percent)), "node")
    first = linked.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    alone = nodes.where(F.col("copies") > 1).join(linked, "node", "left_anti").select(
        "node", F.col("doc_id").alias("component_id"))
    grouped = stages.store(linked.join(first, "label").select("node", "component_id").union(alone), "grouped")
    found = salted_lookup(signed.drop("bands"), grouped, "node", F.col("doc_id"), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def remove_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of every group of CORPUS_PERCENT similarity, with the columns of ``docs``."""
    dropped = group_near_duplicates(docs.select("doc_id", "text"), CORPUS_PERCENT).where("not kept").select("doc_id")
    dropped = Stages(docs.sparkSession, "neardup").store(dropped, "dropped")
    return bring_back(set_aside(docs, "doc_id").join(dropped, "doc_id", "left_anti"), docs.columns)
