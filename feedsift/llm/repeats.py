"""Removing passages that occur more than once in a corpus.

A byte goes when it lies in a string of WINDOW bytes that starts at another
place too, in the same or in any other document.

1. Texts are cut into pieces that end up the same wherever a passage stands:
   each window belongs to the place of its least hashed run of GRAM bytes,
   the anchor, and a piece is all windows in a row with one anchor. Equal
   windows always lie in pieces with equal anchors.
2. Pieces with equal contents are counted. Those that occur twice are
   repeated as a whole; those whose anchor occurs once have no repeats.
3. Other pieces share only a part with pieces of the same anchor. They are
   put together, without ends that no other piece shares, and their suffix
   array (see ``suffixes``) brings equal windows side by side.
4. Where very many different pieces share an anchor, as around a common
   phrase shorter than a window, they would not fit in one task. Their
   windows are counted by hash instead, which Spark spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.llm.shingles import mix, running_sums
from feedsift.llm.suffixes import suffix_array
from feedsift.operators.salting import salted_lookup
from feedsift.sources.workspace import Stages

WINDOW = 200
GRAM = 64
PACK = 2_000  # pieces compared in one task, and with one anchor at most

_PLACE_BITS = 28
_PIECE = ["first", "last", "middle", "anchor", "content"]


def pieces(raw: np.ndarray) -> tuple[np.ndarray, ...]:
    """(first, last, middle, anchor, content) of every piece of a text of at least WINDOW bytes.

    ``first`` and ``last`` are the starts of its windows, ``middle`` is the
    place of its anchor, ``anchor`` and ``content`` are hashes.
    """
    sums, inverse = running_sums(raw)
    grams = len(raw) - GRAM + 1
    hashes = mix((sums[GRAM:] - sums[:-GRAM]) * inverse[:grams])
    place = np.uint64((1 << _PLACE_BITS) - 1)
    least = (hashes & ~place) | np.arange(grams, dtype=np.uint64)
    span, width = 1, WINDOW - GRAM + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    windows = len(raw) - WINDOW + 1
    least = np.minimum(least[:windows], least[width - span:][:windows])
    anchor = (least & place).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], windows) - 1
    content = mix((sums[last + WINDOW] - sums[first]) * inverse[first] + (last - first).astype(np.uint64))
    return first, last, anchor[first], hashes[anchor[first]].view(np.int64), content.view(np.int64)


def cut(texts: DataFrame) -> DataFrame:
    """(k1, k2, pieces) of (k1, k2, text); shorter texts have no pieces."""
    kinds = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pieces(np.frombuffer(t.as_py(), dtype=np.uint8)) for t in batch["text"]]
            columns = [pa.array([f[i] for f in found], pa.list_(kind)) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch["k1"], batch["k2"], *columns], names=["k1", "k2", *_PIECE])

    schema = ("k1 bigint, k2 bigint, first array<int>, last array<int>, middle array<int>, "
              "anchor array<bigint>, content array<bigint>")
    return texts.where(F.octet_length("text") >= WINDOW).select("k1", "k2", "text").mapInArrow(run, schema)


def _common(one: bytes, other: bytes) -> int:
    """Length of the common prefix."""
    size = min(len(one), len(other))
    differ = int.from_bytes(one[:size], "big") ^ int.from_bytes(other[:size], "big")
    return size - (differ.bit_length() + 7) // 8


def _shared_reach(sides: list[bytes]) -> list[int]:
    """How much of each string starts another of them too; neighbours in order share most."""
    order = sorted(range(len(sides)), key=sides.__getitem__)
    reach = [0] * len(sides)
    for one, other in zip(order, order[1:]):
        common = _common(sides[one], sides[other])
        reach[one], reach[other] = max(reach[one], common), max(reach[other], common)
    return reach


def repeated_windows(contents: list[bytes], middles: list[int]) -> list[list[int]]:
    """Starts, in each of some different pieces with one anchor, of windows that another piece has too."""
    left = _shared_reach([c[:m][::-1] for c, m in zip(contents, middles)])
    right = _shared_reach([c[m:] for c, m in zip(contents, middles)])
    joined, starts, owners = bytearray(), [], []
    for piece, (content, middle) in enumerate(zip(contents, middles)):
        if left[piece] + right[piece] >= WINDOW:
            part = content[middle - left[piece]:middle + right[piece]]
            starts += [middle - left[piece] + at if at + WINDOW <= len(part) else -1 for at in range(len(part))]
            owners += [piece] * len(part)
            joined += part
    found: list[list[int]] = [[] for _ in contents]
    text = bytes(joined)
    ranked = [at for at in suffix_array(text) if starts[at] >= 0]
    equal = [text[a:a + WINDOW] == text[b:b + WINDOW] for a, b in zip(ranked, ranked[1:])]
    for at, before, after in zip(ranked, [False, *equal], [*equal, False]):
        if before or after:
            found[owners[at]].append(starts[at])
    return found


def _compare(part: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for anchor, group in part.groupby("anchor", sort=False):
        found = repeated_windows(group["bytes"].tolist(), group["at"].tolist())
        rows += [(anchor, content, starts) for content, starts in zip(group["content"], found) if starts]
    return pd.DataFrame(rows, columns=["anchor", "content", "starts"])


def _cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(p["anchor"], p["content"], p["middle"] - p["first"], text[p["first"]:p["last"] + WINDOW])
                for text, wanted in zip(batch["text"], batch["wanted"]) for p in wanted]
        yield pd.DataFrame(rows, columns=["anchor", "content", "at", "bytes"])


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per window of the cut out pieces, known by its hash."""
    for batch in _cut_out(batches):
        for anchor, content, _, raw in batch.itertuples(index=False):
            sums, inverse = running_sums(np.frombuffer(raw, dtype=np.uint8))
            count = len(raw) - WINDOW + 1
            hashes = mix((sums[WINDOW:] - sums[:-WINDOW]) * inverse[:count]).view(np.int64)
            yield pd.DataFrame({"anchor": anchor, "content": content, "start": np.arange(count, dtype=np.int32),
                                "window": hashes})


def _with_texts(chosen: DataFrame, texts: DataFrame) -> DataFrame:
    """(text, wanted): the texts that the given pieces are cut from, with those pieces."""
    wanted = chosen.groupBy("p.k1", "p.k2").agg(F.collect_list(
        F.struct("anchor", "content", "p.first", "p.last", "p.middle")).alias("wanted"))
    return texts.select("k1", "k2", "text").join(wanted, ["k1", "k2"]).select("text", "wanted")


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, copied, starts in batch.itertuples(index=False):
            cover = np.zeros(len(text) + 1, dtype=np.int64)
            if copied and len(text) >= WINDOW:
                cover[0] = 1
            elif starts is not None:
                np.add.at(cover, starts, 1)
                np.add.at(cover, np.asarray(starts) + WINDOW, -1)
            gone = np.cumsum(cover[:-1]) > 0
            kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
            spans = int(np.count_nonzero(np.diff(gone, prepend=False) & gone))
            rows.append((doc_id, len(text), len(text) - len(kept), spans, sha256(kept).hexdigest(), kept))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame, crowd: int = PACK) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) of every row of (doc_id, text).

    ``kept`` is what is left of the UTF-8 text, and may end inside a
    character. NULL is an empty text. Texts under WINDOW bytes stay whole.
    Repeated rows are copies of each other, so all of them go. Anchors with
    more than ``crowd`` different pieces are compared by window hashes; the
    result is the same.
    """
    stages = Stages(docs.sparkSession, "repeats")
    raw = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select("doc_id", raw.alias("text")).withColumns(
        {"k1": F.xxhash64("text"), "k2": F.xxhash64("text", F.lit(1))})
    found = stages.store(cut(texts), "pieces")
    copies = stages.store(found.groupBy("k1", "k2").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "copies")
    single = found.select("k1", "k2", F.explode(F.arrays_zip(*_PIECE)).alias("p")).select("k1", "k2", "p.*")
    anchors = single.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    shared = stages.store(salted_lookup(single, anchors, "anchor", F.col("k1")), "shared")
    stages.discard("pieces")
    contents = stages.store(shared.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("k1", "k2", "first", "last", "middle")).alias("p")), "contents")
    kinds = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    partial = stages.store(salted_lookup(contents, kinds, "anchor", F.col("content")), "partial")
    few, many = partial.where(F.col("kinds") <= crowd), partial.where(F.col("kinds") > crowd)
    cut_out = _with_texts(few, texts).mapInPandas(
        _cut_out, "anchor bigint, content bigint, at int, bytes binary").dropDuplicates(["anchor", "content"])
    packs = few.count() // PACK + 1
    partly = stages.store(
        cut_out.withColumn("pack", F.pmod(F.xxhash64("anchor"), F.lit(packs))).groupBy("pack").applyInPandas(
            lambda part: _compare(part), "anchor bigint, content bigint, starts array<int>"), "partly")
    if not many.isEmpty():
        windows = stages.store(_with_texts(many, texts).mapInPandas(
            _windows, "anchor bigint, content bigint, start int, window bigint"), "windows")
        keyed = windows.select(F.struct("anchor", "window").alias("same"), "anchor", "content", "start")
        again = keyed.groupBy("same").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("same")
        partly = partly.union(salted_lookup(keyed, again, "same", F.col("content")).groupBy("anchor", "content").agg(
            F.collect_set("start").alias("starts")))

    rest = shared.join(copies, ["k1", "k2"], "left_anti")
    piece = F.struct("anchor", "content").alias("piece")
    whole = salted_lookup(rest.select(piece, "k1", "k2", "first", "last"), contents.where("n > 1").select(piece),
                          "piece", F.col("k1")).select("k1", "k2", F.sequence("first", "last").alias("starts"))
    # A piece found once is where ``contents`` says.
    parts = contents.where("n = 1").join(partly, ["anchor", "content"]).select(
        "p.k1", "p.k2", F.transform("starts", lambda s: s + F.col("p.first")).alias("starts"))
    starts = whole.union(parts).groupBy("k1", "k2").agg(F.flatten(F.collect_list("starts")).alias("starts"))
    marks = starts.withColumn("copied", F.lit(False)).unionByName(copies.withColumns(
        {"copied": F.lit(True), "starts": F.lit(None).cast("array<int>")}))
    return texts.join(marks, ["k1", "k2"], "left").select(
        "doc_id", "text", F.coalesce("copied", F.lit(False)).alias("copied"), "starts").mapInPandas(
        _remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
