"""Finding benchmark passages in training text with suffix arrays.

Training text is cut into shards of whole documents. Each task builds the
suffix array of the words of a shard and searches it for every suffix of
every benchmark item. The suffixes that share a window of words with the
item form one interval of the array; following the search to greater
depth gives the longest verbatim match at each place.

Only words that the benchmark uses can be part of a match. All others
become breaks, and stretches shorter than the shortest window are left out
of the array, which keeps it small and changes no result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.llm.columns import bring_back, set_aside
from feedsift.sources.workspace import Stages

WINDOW_WORDS = 10
SHARD_BYTES = 3 << 20
ITEMS_PER_BLOCK = 5_000
#: A shorter match can be chance: common words, or a phrase that everyone uses.
TELLING_WORDS = 8

#: Words are runs of digits, letters and anything beyond ASCII; A-Z count as a-z.
_FOLD = bytes(b if chr(b).isalnum() and b < 128 or b >= 128 else 32 for b in bytes(range(256)).lower())

FOUND = "n_words bigint, n_hit bigint, items array<string>, longest bigint, longest_at bigint"
_FOUND_ARROW = [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                ("longest", pa.int64()), ("longest_at", pa.int64())]


def split_words(text: bytes | None) -> list[bytes]:
    return text.translate(_FOLD).split() if text else []


class Block:
    """Benchmark items ready for the search: one query per suffix that starts a window."""

    def __init__(self, ids: list[str | None], texts: list[bytes | None], window: int):
        items = [split_words(t) for t in texts]
        self.ids = ids
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for words in items for w in words}), 1)}
        codes, item, start, need = [], [], [], []
        for k, words in enumerate(items):
            for at in range(max(1, len(words) - window + 1) if words else 0):
                item.append(k)
                start.append(len(codes) + at)
                need.append(min(window, len(words)))
            codes += [self.vocabulary[w] for w in words] + [0]
        self.codes = np.array([*codes, 0], dtype=np.int64)
        self.item, self.start, self.need = (np.array(x, dtype=np.int64) for x in (item, start, need))
        self.shortest = int(self.need.min()) if len(need) else 0


@lru_cache(maxsize=2)
def load_block(uri: str, window: int) -> Block:
    files, path = pafs.FileSystem.from_uri(uri)
    table = pq.read_table(path, filesystem=files)
    return Block(table["item_id"].to_pylist(), table["text"].to_pylist(), window)


def long_stretches(codes: np.ndarray, shortest: int) -> np.ndarray:
    """Places of nonzero codes in unbroken stretches of at least ``shortest``."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], codes != 0, [0])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    keep = ends - starts >= shortest
    inside = np.zeros(len(codes) + 1, dtype=np.int32)
    inside[starts[keep]] += 1
    inside[ends[keep]] -= 1
    return np.flatnonzero(np.cumsum(inside[:-1]))


def suffix_array(codes: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """``places`` sorted by the codes that follow, up to a 0 or at least ``depth`` codes.

    Prefix doubling: as many codes as fit make the first key of 63 bits,
    then every round sorts by the ranks of two halves.
    """
    bits = max(1, int(codes.max(initial=0)).bit_length())
    span = max(1, 62 // bits)
    padded = np.concatenate((codes, np.zeros(span, dtype=np.int64)))
    key, alive = np.zeros(len(places), dtype=np.int64), np.ones(len(places), dtype=bool)
    for k in range(span):
        code = padded[places + k]
        alive &= code != 0
        key = (key << bits) | np.where(alive, code, 0)
    rank = np.zeros(len(codes) + 1, dtype=np.int64)
    while True:
        order = np.argsort(key, kind="stable")
        new = np.concatenate(([1], np.diff(key[order]) != 0)).cumsum()
        if span >= depth or new[-1:] == len(places):
            return places[order]
        rank[places[order]] = new
        after = np.minimum(places + span, len(codes))
        key = (rank[places] << 31) | np.where(_unbroken(codes, places, span), rank[after], 0)
        span *= 2


def _unbroken(codes: np.ndarray, places: np.ndarray, span: int) -> np.ndarray:
    """Whether the ``span`` codes from each place on are all nonzero."""
    breaks = np.concatenate(([0], np.cumsum(codes == 0)))
    return breaks[np.minimum(places + span, len(codes))] == breaks[places]


def _bound(column, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, right: bool) -> np.ndarray:
    """Vectorised bisection: where ``wanted`` goes in each sorted stretch [low, high)."""
    low, high = low.copy(), high.copy()
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        value = column(middle)
        less = value <= wanted[open_] if right else value < wanted[open_]
        low[open_] = np.where(less, middle + 1, low[open_])
        high[open_] = np.where(less, high[open_], middle)
    return low


def search(codes: np.ndarray, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest match at each place of ``codes`` (0: none), and (place, item) of every window found."""
    longest = np.zeros(len(codes), dtype=np.int64)
    none = np.zeros(0, dtype=np.int64)
    places = long_stretches(codes, block.shortest) if block.shortest else none
    if not len(places):
        return longest, none, none
    deepest = int(np.diff(np.flatnonzero(block.codes == 0), prepend=-1).max())
    order = suffix_array(codes, places, deepest)
    padded = np.concatenate((codes, np.zeros(deepest + 1, dtype=np.int64)))
    query = np.arange(len(block.start))
    low, high = np.zeros(len(query), dtype=np.int64), np.full(len(query), len(order), dtype=np.int64)
    found_places, found_items = [], []
    depth = 0
    while len(query):
        wanted = block.codes[block.start[query] + depth]
        column = lambda at: padded[order[at] + depth]
        low, high = _bound(column, low, high, wanted, False), _bound(column, low, high, wanted, True)
        going = (low < high) & (wanted != 0)
        query, low, high = query[going], low[going], high[going]
        depth += 1
        full = block.need[query] == depth
        for at, lo, hi in zip(query[full], low[full], high[full]):
            found_places.append(order[lo:hi])
            found_items.append(np.full(hi - lo, block.item[at]))
        deep = block.need[query] <= depth
        if deep.any():
            cover = np.zeros(len(order) + 1, dtype=np.int64)
            np.add.at(cover, low[deep], 1)
            np.add.at(cover, high[deep], -1)
            longest[order[np.cumsum(cover[:-1]) > 0]] = depth
    return longest, np.concatenate(found_places or [none]), np.concatenate(found_items or [none])


def scan_shard(texts: list[bytes | None], blocks: Iterator[Block]) -> pa.RecordBatch:
    """FOUND for every text of one shard."""
    words = [split_words(t) for t in texts]
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    ends = np.cumsum(sizes + 1)
    starts = ends - sizes - 1
    longest = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.int64)
    items: dict[int, set[str]] = {}
    for block in blocks:
        codes = np.zeros(len(longest), dtype=np.int64)
        for at, w in zip(starts, words):
            codes[at:at + len(w)] = np.fromiter(map(block.vocabulary.get, w, repeat(0)), np.int64, len(w))
        reach, places, found = search(codes, block)
        longest = np.maximum(longest, reach)
        pairs = np.unique(np.stack((np.searchsorted(ends, places, "right"), found)), axis=1)
        for doc, item in pairs.T.tolist():
            items.setdefault(doc, set()).add(block.ids[item])
    cover = np.zeros(len(longest) + 1, dtype=np.int64)
    hits = np.flatnonzero(longest)
    np.add.at(cover, hits, 1)
    np.add.at(cover, hits + longest[hits], -1)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(cover[:-1]) > 0)))
    best = [int(np.argmax(longest[a:b])) if d in items else None for d, (a, b) in enumerate(zip(starts, ends))]
    return pa.RecordBatch.from_arrays([
        pa.array(sizes), pa.array(covered[ends] - covered[starts]),
        pa.array([sorted(i for i in items.get(d, ()) if i is not None) for d in range(len(texts))], pa.list_(pa.string())),
        pa.array([0 if b is None else int(longest[a + b]) for a, b in zip(starts, best)], pa.int64()),
        pa.array(best, pa.int64()),
    ], schema=pa.schema(_FOUND_ARROW))


def shards(batch: pa.RecordBatch, column: str, limit: int = SHARD_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose ``column`` holds about ``limit`` bytes; a longer document stands alone."""
    lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    start = filled = 0
    for row, length in enumerate(lengths.tolist()):
        if row > start and filled + length > limit:
            yield batch.slice(start, row - start)
            start, filled = row, 0
        filled += length
    if start < batch.num_rows:
        yield batch.slice(start)


def find_overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW_WORDS,
                  keep: list[str] | None = None) -> DataFrame:
    """``docs``, or its columns ``keep``, plus n_words, n_hit, items, longest and longest_at (see below).

    A window is ``window`` consecutive words of a benchmark item (item_id,
    text), or a whole shorter item. ``n_hit`` counts the document's words
    inside windows, ``items`` lists the item ids found, ``longest`` and
    ``longest_at`` give the length and first word of the longest match.

    NULL and empty texts have no words. Items without an id count as hits
    and are not listed. Input columns named like the added ones are
    replaced. Tasks read the benchmark in blocks from the shared folder, so
    its size is not limited by memory.
    """
    stages = Stages(docs.sparkSession, "benchmark")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    path = f"{stages.folder}/items"
    written = items.where("text is not null")
    # Every task reads all blocks, so they are full however many partitions the benchmark has.
    written.repartition(max(1, math.ceil(written.count() / ITEMS_PER_BLOCK))).write.parquet(path)
    uris = sorted(docs.sparkSession.read.schema(items.schema).parquet(path).inputFiles())
    added = [name for name, _ in _FOUND_ARROW]
    kept = docs.select(*[c for c in keep or docs.columns if c not in added], F.col(text).cast("binary").alias("_scan"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in shards(batch, "_scan"):
                found = scan_shard(shard["_scan"].to_pylist(), (load_block(uri, window) for uri in uris))
                columns = [c for c in shard.schema.names if c != "_scan"]
                yield pa.RecordBatch.from_arrays([shard[c] for c in columns] + found.columns, names=columns + added)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.drop("_scan").schema)
    return kept.mapInArrow(scan, f"{schema}, {FOUND}" if schema else FOUND)


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated, longest, longest_at) of every document."""
    found = find_overlaps(docs, benchmark, keep=["doc_id"])
    listed = F.array_join(F.array_sort("items"), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "longest", "longest_at")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark text, with their columns.

    A window found counts if it has TELLING_WORDS or more. Shorter items
    count only where they make up more than half of a document.
    """
    leaked = (F.col("longest") >= TELLING_WORDS) | (F.col("n_hit") * 2 > F.col("n_words"))
    return bring_back(find_overlaps(set_aside(docs, "text"), benchmark).where(~leaked), docs.columns)
