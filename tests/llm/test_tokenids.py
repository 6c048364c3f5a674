"""Files of token ids: exact round trips of blocks, files and whole documents."""

import os
import zlib

import numpy as np
import pytest
from pyarrow.fs import LocalFileSystem
from tokenizers import Tokenizer

from feedsift.llm import tokenids

TEXTS = ["The end.\n\nIt's\tover, isn't it?", None, "", " ", "caf\u00e9 cafe\u0301 \u0301x \u03a3\u03a3", "one <|endoftext|>two",
         "word " * 3000, "x" * 4000, "# # #", "The end.\n\nIt's\tover, isn't it?"]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 5000])
@pytest.mark.parametrize("largest", [0, 1, 300, 49_407, 2**32 - 1])
def test_blocks_hold_any_numbers(count, largest):
    rng = np.random.default_rng(count)
    values = rng.integers(0, largest, count, dtype="u4", endpoint=True) >> rng.integers(0, 20, count, dtype="u4")
    data, sizes = tokenids.pack(values)
    assert (tokenids.unpack(data, np.cumsum(sizes) - sizes)[:count] == values).all() if count else not len(data)


def test_any_stretch_of_a_file(scratch, monkeypatch):
    monkeypatch.setattr(tokenids, "FLUSH_IDS", 512)
    rng = np.random.default_rng(1)
    docs = [rng.integers(0, 49_408, n, dtype="u4") for n in (5, 0, 2000, 1, 300)]
    files, everything = LocalFileSystem(), np.concatenate(docs)
    writer = tokenids.TokenFileWriter(files.open_output_stream(f"{scratch}/ids", compression=None))
    for k, ids in enumerate(docs):
        writer.add(10 * k, ids)
    writer.close()
    with files.open_input_file(f"{scratch}/ids") as source:
        file = tokenids.TokenFile(source)
        for first in range(0, len(everything), 97):
            for last in (first, first + 1, min(first + 700, len(everything)), len(everything)):
                assert (file.read(first, last) == everything[first:last]).all()
        assert [(d, ids.tolist()) for d, _, ids in file.documents()] == [(10 * k, d.tolist()) for k, d in enumerate(docs)]


def test_documents_come_back_as_encoded(spark, tokenizer_path):
    docs = spark.createDataFrame([(7 * i % 10, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, start string")
    rows = {r["doc_id"]: r for r in tokenids.encode_documents(docs.repartition(3), tokenizer_path, 2).collect()}
    whole, start = Tokenizer.from_file(tokenizer_path), 0
    for doc_id in range(10):
        text = next(t for i, t in enumerate(TEXTS) if 7 * i % 10 == doc_id)
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        row = rows[doc_id]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_long_texts_are_taken_in_pieces(tokenizer_path, monkeypatch):
    monkeypatch.setattr(tokenids, "PIECE_CHARS", 50)
    monkeypatch.setattr(tokenids, "KNOWN_WORDS", 3)
    with open(tokenizer_path, encoding="utf-8") as source:
        encode = tokenids.Encoder(source.read())
    texts = [t or "" for t in TEXTS]
    assert [ids.tolist() for ids in encode(texts)] == [
        encode.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_no_documents(spark, tokenizer_path):
    assert tokenids.encode_documents(spark.createDataFrame([], "doc_id bigint, text string"), tokenizer_path, 2).count() == 0
