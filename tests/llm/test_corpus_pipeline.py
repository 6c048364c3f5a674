"""The whole way from documents to shards, on made-up texts, and what happens to extra columns."""

import random

import pytest

import corpus_pipeline

#: Every column that a stage adds on its way.
HELPERS = ["score", "lang_pred", "n_words", "n_hit", "items", "longest", "longest_at", "size", "source_size", "target", "taken", "uses",
           "position", "epoch", "node", "bands", "n_shingles", "component_id", "kept", "_guess", "_scan", "a b", "x.y"]
KINDS = {"aa": "la le lo mira tela sono", "bb": "krat zwit schup ngor plist grund"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(6)
    draw = lambda lang, n: " ".join(rng.choice(KINDS[lang].split()) + rng.choice("abcdefghijklmnop") for _ in range(n))
    texts = [draw(("aa", "bb")[i % 2], 60) for i in range(60)]
    leaked = draw("aa", 20)
    texts += [texts[0], texts[0] + " end", f"{texts[1]} {leaked}", None, "", "12 34", "one"]
    rows = [(i, t, ("aa", "bb")[i % 2] if i < 60 else None, "abc"[i % 3], *[f"{c} {i}" for c in HELPERS]) for i, t in enumerate(texts)]
    columns = ", ".join(f"`{c}` string" for c in ["text", "lang", "source", *HELPERS])
    spark.createDataFrame(rows, f"doc_id bigint, {columns}").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("i1", leaked)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_keeps_extra_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    given = {r["doc_id"]: tuple(r[c] for c in HELPERS) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        rows = kept.collect()
        assert kept.columns == docs.columns and rows, name
        assert all(tuple(r[c] for c in HELPERS) == given[r["doc_id"]] for r in rows), name


def test_whole_pipeline(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    found = {r["doc_id"] for r in rows}
    # Copies, the leaked passage and texts without letters go; clean documents stay unless the mix takes less of their source.
    assert not found & {60, 61, 62, 63, 64, 65} and len(found & set(range(60))) > 40
    shards = {}
    for r in rows:
        shards.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())


def test_empty_corpus(spark, folder, scratch):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
