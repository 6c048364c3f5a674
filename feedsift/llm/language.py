"""Language identification by cross-parsing.

For each language a sample of labelled text becomes a suffix automaton,
which accepts exactly the substrings of the sample. A document is parsed
into phrases, each the longest match of what follows in the sample (the
cross-parsing of Ziv and Merhav, "A Measure of Relative Entropy between
Individual Sequences", 1993). Text in the sample's language needs few long
phrases, text in another language many short ones. Phrases times the log
of the sample's length, per letter, estimate the cross entropy; the
language with the least wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Labelled text per language that the automata are built from, in bytes,
#: taken from the first characters of so many documents.
SAMPLE_BYTES = 40_000
SAMPLE_DOCUMENTS = 200
SAMPLE_CHARACTERS = 2_000

#: Texts are parsed side by side in pieces of this many letters; a phrase
#: never crosses a border, which adds at most one phrase per piece.
PIECE = 256
SLICE_BYTES = 2 << 20

UNKNOWN = "und"
#: Below this score, the two best languages fit a text about equally well, as with a few letters.
NEARLY_TIED = 0.05
PREDICTION = "lang_pred string, score double"

_LETTERS = bytes(b if chr(b).isalpha() and b < 128 or b >= 128 else 32 for b in range(256))


def letters(text: str) -> np.ndarray:
    """UTF-8 bytes of the lower-cased text; runs of anything else in ASCII become one blank."""
    raw = np.frombuffer(text.lower().encode("utf-8", "replace").translate(_LETTERS), dtype=np.uint8)
    if not len(raw):
        return raw
    blank = raw == 32
    return raw[~(blank & np.concatenate(([True], blank[:-1])))]


def suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Transitions of the automaton of all substrings of ``sample``; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for byte in sample:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at != -1 and byte not in moves[at]:
            moves[at][byte] = state
            at = link[at]
        if at != -1:
            target = moves[at][byte]
            if length[at] + 1 == length[target]:
                link[state] = target
            else:
                clone = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at != -1 and moves[at].get(byte) == target:
                    moves[at][byte] = clone
                    at = link[at]
                link[target] = link[state] = clone
        last = state
    return moves


def parsing_table(sample: bytes) -> tuple[np.ndarray, np.ndarray, float]:
    """(table, code of each byte, bits per phrase) for parsing against ``sample``.

    Entry [state * codes + code] holds twice the next state's row, plus 1
    where a phrase ends: no longer match exists, so the next phrase starts
    with this byte. Code 0 stands for bytes that the sample lacks, the last
    code for the padding behind a text, which changes nothing.
    """
    moves = suffix_automaton(sample)
    known = sorted(set(sample))
    codes = len(known) + 2
    code = np.zeros(257, dtype=np.int32)
    code[known] = np.arange(1, len(known) + 1)
    code[256] = codes - 1
    restart = np.zeros(codes, dtype=np.int32)
    for byte, target in moves[0].items():
        restart[code[byte]] = target
    table = np.tile(restart * codes * 2 + 1, (len(moves), 1)).astype(np.int32)
    for state, out in enumerate(moves):
        for byte, target in out.items():
            table[state, code[byte]] = target * codes * 2
    table[:, -1] = np.arange(len(moves)) * codes * 2
    return table.ravel(), code, float(np.log2(len(sample) + 1))


def count_phrases(pieces: np.ndarray, table: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Phrases that each column of ``pieces`` (bytes, 256 behind the end) needs."""
    state = np.zeros(pieces.shape[1], dtype=np.int32)
    ended = np.zeros(pieces.shape[1], dtype=np.int32)
    for row in pieces:
        step = table[state + code[row]]
        ended += step & 1
        state = step >> 1
    return ended + (pieces[0] < 256)


def rate(texts: list[str], tables: list[tuple]) -> np.ndarray:
    """Estimated cross entropy in bits per letter, [text, table]; NaN for texts without letters."""
    coded = [letters(t) for t in texts]
    sizes = np.array([len(c) for c in coded], dtype=np.int64)
    parts = -(-sizes // PIECE)
    flat = np.full((int(parts.sum()), PIECE), 256, dtype=np.int16)
    firsts = np.concatenate(([0], np.cumsum(parts)))
    for first, c in zip(firsts, coded):
        flat.reshape(-1)[first * PIECE:first * PIECE + len(c)] = c
    bits = np.full((len(texts), len(tables)), np.nan)
    full = np.flatnonzero(sizes)
    if len(full):
        pieces = np.ascontiguousarray(flat.T)
        for k, (table, code, weight) in enumerate(tables):
            phrases = np.add.reduceat(count_phrases(pieces, table, code), firsts[full])
            bits[full, k] = phrases * weight / sizes[full]
    return bits


def reference_samples(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> dict[str, bytes]:
    """Up to SAMPLE_BYTES of labelled text per language, from documents picked by a hash of their key."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key", "text")
    picked = (
        labelled.select(F.col(lang).alias("lang"), F.col(key).alias("key"),
                        F.substring(text, 1, SAMPLE_CHARACTERS).alias("text"))
        .where("lang is not null and text rlike '\\\\p{L}'")
        .withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_DOCUMENTS)
    )
    samples: dict[str, bytes] = {}
    for row in sorted(picked.collect(), key=lambda r: (r["lang"], r["n"])):
        sample = samples.get(row["lang"], b"")
        if len(sample) < SAMPLE_BYTES:
            samples[row["lang"]] = (sample + letters(row["text"]).tobytes() + b" ")[:SAMPLE_BYTES]
    return samples


def identify(docs: DataFrame, samples: dict[str, bytes], text: str = "text") -> DataFrame:
    """``docs`` plus lang_pred and score.

    ``score`` is how far the runner-up's bits per letter exceed the
    winner's, as a part of the former: 0 for a tie, 1 with one language.
    NULL and texts without a letter are ``und`` with score 0, and so is
    everything without samples. Ties go to the language first in the
    alphabet. Input columns named like the added ones are replaced.
    """
    names, references = list(samples), list(samples.values())

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tables = [parsing_table(sample) for sample in references]  # freed with the task, as workers live on
        for batch in batches:
            yield pd.concat([_predict(part, names, tables) for part in _slices(batch)] or [_predict([], names, tables)])

    if not names:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    # A filter on the prediction would else run the parser a second time.
    guess = F.pandas_udf(predict, PREDICTION).asNondeterministic()
    written = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.withColumn("_guess", guess(written)).select(*kept, "_guess.lang_pred", "_guess.score")


def _slices(batch: pd.Series) -> Iterator[list[str | None]]:
    part, filled = [], 0
    for text in batch:
        part.append(text)
        filled += len(text or "")
        if filled > SLICE_BYTES:
            yield part
            part, filled = [], 0
    if part:
        yield part


def _predict(texts: list[str | None], names: list[str], tables: list[tuple]) -> pd.DataFrame:
    written = [k for k, t in enumerate(texts) if t is not None]
    bits = rate([texts[k] for k in written], tables)
    lang, score = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
    if written:
        best = np.nan_to_num(bits, nan=np.inf).argmin(axis=1)
        ranked = np.sort(bits, axis=1)
        lang[written] = np.array(names, dtype=object)[best]
        score[written] = 1.0 if len(names) == 1 else 1 - ranked[:, 0] / ranked[:, 1]
    return pd.DataFrame({"lang_pred": lang, "score": score})


def held_out(key: str = "doc_id") -> Column:
    """The fifth of documents, by a checksum of the key, that no model learns from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def predict_languages(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every document, learnt from the labels of the others."""
    out = F.coalesce(held_out(), F.lit(False))
    samples = reference_samples(docs.where(~out))
    return identify(docs.select("doc_id", out.alias("held_out"), "text"), samples).drop("text")
