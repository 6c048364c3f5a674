"""Token ids of texts in compact binary files.

A file holds the ids of many documents one after another, cut into blocks of
256. A block keeps its smallest id and, for every id, the distance from it,
in as many bits as nine tenths of the distances need; the few larger ones
follow as exceptions. The footer says where every block starts and how many
ids each document has, so any stretch of ids is read without the rest.

    magic | blocks | block starts | doc_ids | ids per document | counts | magic
    block: smallest id (4 bytes), bits (1), exceptions (1), packed distances,
           places of the exceptions (1 each), their distances (4 each)

All numbers are little-endian.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsift.sources.workspace import Stages

MAGIC = b"TOKENID1"
BLOCK = 256
PLAIN_SHARE = 90  # percent of the distances of a block that its packed bits hold
FLUSH_IDS = 1 << 18  # ids packed, or read, at a time
FILE_IDS = 1 << 26  # a file that reached this many ids takes no further document
PIECE_CHARS = 1 << 18
TEXTS_AT_ONCE = 500
KNOWN_WORDS = 1_000_000  # words whose ids a task remembers

_HEAD = np.dtype([("low", "<u4"), ("width", "u1"), ("exceptions", "u1")])
_COUNTS = struct.Struct("<QQQ")  # ids, documents, blocks
FILES = "part int, number int, file string, docs bigint, ids bigint"
TOKENS = "doc_id bigint, place bigint, n_tokens bigint, ids binary"


def _word_and_shift(width: int) -> Iterator[tuple[int, int, int]]:
    """For each of 32 values of ``width`` bits in a row: its number, and where it starts among 32-bit words."""
    return ((k, *divmod(k * width, 32)) for k in range(32))


def _to_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Each row of ``values`` as bytes, with ``width`` bits a value."""
    columns = values.reshape(-1, 32).T.astype("u8")
    words = np.zeros((width + 1, columns.shape[1]), "u8")
    for k, word, shift in _word_and_shift(width):
        moved = columns[k] << np.uint64(shift)
        words[word] |= moved & np.uint64(0xFFFFFFFF)
        words[word + 1] |= moved >> np.uint64(32)
    return np.ascontiguousarray(words[:width].T.astype("<u4")).reshape(len(values), -1).view("u1")


def _from_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = packed.view("<u4").reshape(-1, width).T.astype("u8")
    columns = np.empty((32, words.shape[1]), "<u4")
    mask = np.uint64((1 << width) - 1)
    for k, word, shift in _word_and_shift(width):
        moved = words[word] >> np.uint64(shift)
        if shift + width > 32:
            moved |= words[word + 1] << np.uint64(32 - shift)
        columns[k] = moved & mask
    return columns.T.reshape(len(packed), -1)


def _exceptions(body: np.ndarray, head: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Block of every exception, and where its place and its distance are stored."""
    counts = head["exceptions"].astype("i8")
    block = np.repeat(np.arange(len(head)), counts)
    rank = np.arange(len(block)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = (body + BLOCK // 8 * head["width"].astype("i8"))[block]
    return block, start + rank, (start + counts[block] + 4 * rank)[:, None] + np.arange(4)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``values`` (whole numbers from 0 below 2**32) as bytes, and the size of each block."""
    if not len(values):
        return np.zeros(0, "u1"), np.zeros(0, "<u8")
    short = -len(values) % BLOCK
    rows = np.concatenate([values, np.repeat(values[-1:], short)]).astype("<u4").reshape(-1, BLOCK)
    head = np.zeros(len(rows), _HEAD)
    head["low"] = rows.min(axis=1)
    rest = rows - head["low"][:, None]
    rank = BLOCK * PLAIN_SHARE // 100
    # The exponent of a float is the number of bits of its whole part.
    head["width"] = np.frexp(np.partition(rest, rank, axis=1)[:, rank].astype("f8"))[1]
    largest = ((np.uint64(1) << head["width"].astype("u8")) - np.uint64(1)).astype("<u4")
    outside = rest > largest[:, None]
    head["exceptions"] = outside.sum(axis=1)
    sizes = _HEAD.itemsize + BLOCK // 8 * head["width"].astype("i8") + 5 * head["exceptions"].astype("i8")
    starts = np.cumsum(sizes) - sizes
    body = starts + _HEAD.itemsize
    out = np.empty(sizes.sum(), "u1")
    out[starts[:, None] + np.arange(_HEAD.itemsize)] = head.view("u1").reshape(len(head), -1)
    for width in np.unique(head["width"][head["width"] > 0]).tolist():
        chosen = np.flatnonzero(head["width"] == width)
        packed = _to_bits(rest[chosen] & largest[chosen, None], width)
        out[body[chosen][:, None] + np.arange(packed.shape[1])] = packed
    block, places, distances = _exceptions(body, head)
    where = np.nonzero(outside)
    out[places] = where[1]
    out[distances] = rest[where].view("u1").reshape(-1, 4)
    return out, sizes.astype("<u8")


def unpack(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """All values of the blocks that start at ``starts`` in ``data`` (bytes); the last block comes padded."""
    starts = starts.astype("i8")
    head = data[starts[:, None] + np.arange(_HEAD.itemsize)].view(_HEAD)[:, 0]
    rest = np.zeros((len(starts), BLOCK), "<u4")
    body = starts + _HEAD.itemsize
    for width in np.unique(head["width"][head["width"] > 0]).tolist():
        chosen = np.flatnonzero(head["width"] == width)
        rest[chosen] = _from_bits(data[body[chosen][:, None] + np.arange(BLOCK // 8 * width)], width)
    block, places, distances = _exceptions(body, head)
    rest[block, data[places]] = data[distances].view("<u4")[:, 0]
    return (rest + head["low"][:, None]).reshape(-1)


class TokenFileWriter:
    """Writes the ids of documents, one after another, to an open binary stream."""

    def __init__(self, stream):
        self.stream = stream
        self.stream.write(MAGIC)
        self.waiting: list[np.ndarray] = []
        self.held = self.ids = 0
        self.sizes: list[np.ndarray] = []
        self.doc_ids: list[int] = []
        self.counts: list[int] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.counts.append(len(ids))
        self.waiting.append(ids)
        self.ids += len(ids)
        self.held += len(ids)
        if self.held >= FLUSH_IDS:
            self._flush(self.held - self.held % BLOCK)

    def _flush(self, count: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, "<u4")
        for at in range(0, count, FLUSH_IDS):
            data, sizes = pack(ids[at:min(at + FLUSH_IDS, count)])
            self.stream.write(data.tobytes())
            self.sizes.append(sizes)
        self.waiting, self.held = [ids[count:]], len(ids) - count

    def close(self) -> None:
        self._flush(self.held)
        sizes = np.concatenate([np.array([len(MAGIC)], "<u8"), *self.sizes])
        starts = np.cumsum(sizes)[:-1].astype("<u8")
        for table in (starts, np.array(self.doc_ids, "<i8"), np.array(self.counts, "<u8")):
            self.stream.write(table.tobytes())
        self.stream.write(_COUNTS.pack(self.ids, len(self.doc_ids), len(starts)) + MAGIC)
        self.stream.close()


class TokenFile:
    """Reads any stretch of ids of a file; ``source`` has ``size()`` and ``read_at(bytes, start)``."""

    def __init__(self, source):
        self.source = source
        end = source.size() - len(MAGIC) - _COUNTS.size
        trailer = source.read_at(_COUNTS.size + len(MAGIC), end)
        if trailer[_COUNTS.size:] != MAGIC:
            raise ValueError("not a complete file of token ids")
        self.ids, docs, blocks = _COUNTS.unpack(trailer[:_COUNTS.size])
        self.blocks_end = end - 8 * (blocks + 2 * docs)
        tables = np.frombuffer(source.read_at(end - self.blocks_end, self.blocks_end), "<u8")
        self.starts = tables[:blocks]
        self.doc_ids = tables[blocks:blocks + docs].view("<i8")
        self.ends = np.cumsum(tables[blocks + docs:]).astype("i8")

    def read(self, first: int, last: int) -> np.ndarray:
        """The ids from place ``first`` up to ``last`` (exclusive), reading only their blocks."""
        if first >= last:
            return np.zeros(0, "<u4")
        blocks = self.starts[first // BLOCK:(last - 1) // BLOCK + 2]
        start = int(blocks[0])
        whole = (last - 1) // BLOCK + 1 < len(self.starts)
        end = int(blocks[-1]) if whole else self.blocks_end
        data = np.frombuffer(self.source.read_at(end - start, start), "u1")
        skipped = first - first % BLOCK
        return unpack(data, (blocks[:-1] if whole else blocks) - np.uint64(start))[first - skipped:last - skipped]

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """(doc_id, place of the first id, ids) of every document, many read at a time."""
        done = 0
        while done < len(self.ends):
            first = int(self.ends[done - 1]) if done else 0
            until = max(done + 1, int(np.searchsorted(self.ends, first + FLUSH_IDS, "right")))
            ids, at = self.read(first, int(self.ends[until - 1])), first
            for k in range(done, until):
                end = int(self.ends[k])
                yield int(self.doc_ids[k]), at, ids[at - first:end - first]
                at = end
            done = until


class Encoder:
    """Token ids of texts by a tokenizer whose tokens never span a space or line end.

    Such a text has the ids of its words one after another, so every
    distinct word is encoded once and remembered.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread per task
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {"": b""}

    def _learn(self, words: set[str]) -> None:
        """Encode the new ones of ``words`` as one text; each takes the tokens that start within it."""
        new = list(words.difference(self.known))
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known, new = {"": b""}, list(words - {""})
        found = self.tokenizer.encode(" ".join(new), add_special_tokens=False)
        ends = np.cumsum(np.fromiter(map(len, new), "i8", len(new)) + 1)
        starts = np.fromiter((start for start, _ in found.offsets), "i8", len(found))
        ids, at = np.array(found.ids, "<u4").tobytes(), 0
        for word, cut in zip(new, (4 * np.searchsorted(starts, ends)).tolist()):
            self.known[word] = ids[at:cut]
            at = cut

    def __call__(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text; long texts are taken in pieces that end before a space."""
        split = [text.replace("\n", " ").split(" ") if len(text) <= PIECE_CHARS else None for text in texts]
        self._learn(set().union(*filter(None, split)))
        for text, words in zip(texts, split):
            if words is not None:
                yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")
                continue
            pieces, at = [], 0
            while at < len(text):
                cut = text.find(" ", at + PIECE_CHARS)
                cut = len(text) if cut < 0 else cut
                words = text[at:cut].replace("\n", " ").split(" ")
                self._learn(set(words))
                pieces.append(b"".join(map(self.known.__getitem__, words)))
                at = cut
            self._learn({word for words in filter(None, split) for word in words})
            yield np.frombuffer(b"".join(pieces), "<u4")


def _encoded(encode: Encoder, texts: list[str]) -> Iterator[np.ndarray]:
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        yield from encode(texts[at:at + TEXTS_AT_ONCE])


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> Encoder:
    """The encoder of a Python worker, which keeps its words from task to task."""
    return Encoder(tokenizer_json)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files under ``folder`` in ascending doc_id order; returns FILES.

    ``end_id`` follows every document; a NULL text has only that. Documents
    with equal doc_id stay apart. A task that is run again writes files of
    new names, and FILES lists only those of the run that counts.
    """
    with open(tokenizer_path, encoding="utf-8") as source:
        shared = docs.sparkSession.sparkContext.broadcast(source.read())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = pafs.FileSystem.from_uri(folder)
        files.create_dir(root)
        encode, end, part = _encoder(shared.value), np.array([end_id], "<u4"), TaskContext.get().partitionId()
        writer, number, name = None, 0, ""

        def finish() -> pd.DataFrame:
            writer.close()
            return pd.DataFrame([(part, number, name, len(writer.doc_ids), writer.ids)],
                                columns=["part", "number", "file", "docs", "ids"])

        for batch in batches:
            for doc_id, found in zip(batch["doc_id"], _encoded(encode, batch["text"].tolist())):
                if writer is None:
                    name = f"{uuid.uuid4().hex}.ids"
                    writer = TokenFileWriter(files.open_output_stream(f"{root}/{name}", compression=None))
                writer.add(doc_id, np.concatenate([found, end]))
                if writer.ids >= FILE_IDS:
                    yield finish()
                    writer, number = None, number + 1
        if writer is not None:
            yield finish()

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInPandas(write, FILES)


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files that FILES names.

    ``start`` counts the ids of all documents before it, ``ids`` holds
    unsigned 32-bit numbers.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, first in zip(batch["file"], batch["first"]):
                with system.open_input_file(f"{root}/{name}") as source:
                    rows, held = [], 0
                    for doc_id, at, ids in TokenFile(source).documents():
                        rows.append((doc_id, first + at, len(ids), ids.tobytes()))
                        held += len(ids)
                        if held >= FLUSH_IDS:
                            yield pd.DataFrame(rows, columns=["doc_id", "place", "n_tokens", "ids"])
                            rows, held = [], 0
                    yield pd.DataFrame(rows, columns=["doc_id", "place", "n_tokens", "ids"])

    # One row per file of up to FILE_IDS ids, so the list is short enough to be numbered in one task.
    earlier = Window.partitionBy(F.lit(0)).orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("first"))
    found = placed.repartition(max(1, files.count()), "file").mapInPandas(read, TOKENS)
    return found.withColumnRenamed("place", "start")


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of documents that are encoded, written and read back."""
    stages = Stages(docs.sparkSession, "tokens")
    folder = f"{stages.folder}/ids"
    files = stages.store(write_token_files(docs, folder, tokenizer_path, end_id), "files")
    return read_token_files(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
