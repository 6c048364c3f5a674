"""Corpus operators against brute force and round trips, on small made-up rows."""

import random
from collections import Counter
from hashlib import sha1, sha256

import pandas as pd
import pytest

import corpus_pipeline
from feedsift.llm import decontaminate, fingerprint, language, mixing, neardup, pii, repeats, sharding, urls, warc
from feedsift.llm import order as running
from feedsift.llm.suffixes import suffix_array

WORDS = "amber basin cedar delta ember fjord grove harbor island jungle kettle lagoon meadow nectar orchid".split()


def prose(rng, count):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = [prose(rng, 120) for _ in range(12)]
    near = [" ".join(t.split()[:118] + ["changed", "end"]) for t in base[:6]]
    shared = prose(rng, 60)
    mixed = [prose(rng, 20) + " " + shared + " " + prose(rng, 20) for _ in range(5)]
    return [*base, *near, *mixed, base[0], base[0], None, "", "  ", "one two", "ONE two", "x" * 5000, "ab" * 400]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "s" + str(i % 3) if i % 7 else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string")


def test_suffix_array_is_sorted():
    rng = random.Random(1)
    for _ in range(300):
        text = bytes(rng.choice(b"abc") for _ in range(rng.randrange(30)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("crowd", [1, 2_000])
def test_repeated_bytes_go(docs, texts, crowd):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + 200] for t in raw for i in range(len(t) - 199))
    for row in repeats.remove_repeats(docs, crowd).collect():
        text = raw[row["doc_id"]]
        gone = {k for i in range(len(text) - 199) if seen[text[i:i + 200]] > 1 for k in range(i, i + 200)}
        kept = bytes(b for k, b in enumerate(text) if k not in gone)
        assert (row["n_removed"], row["kept_sha256"]) == (len(gone), sha256(kept).hexdigest())


def test_near_duplicates_match_all_pairs(docs, texts, monkeypatch):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for _ in sets:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and 100 * len(one & other) >= 85 * len(one | other):
                    group[a] = group[b] = min(group[a], group[b])
    want = [(i, len(s), group[i], group[i] == i) for i, s in enumerate(sets)]
    assert sorted(map(tuple, neardup.group_near_duplicates(docs).collect())) == want
    monkeypatch.setattr(neardup, "BLOCK", 2)  # clusters that need several blocks
    assert sorted(map(tuple, neardup.group_near_duplicates(docs).collect())) == want


def test_corpus_keeps_one_of_copies_from_four_fifths_on(spark):
    words = [f"word{i}" for i in range(104)]
    texts = [words, words[:90] + ["changed"] * 14]
    one, other = ({tuple(t[i:i + 5]) for i in range(100)} for t in texts)
    assert 0.80 <= len(one & other) / len(one | other) < 0.85
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    assert [r["doc_id"] for r in neardup.remove_near_duplicates(table).collect()] == [0]
    assert all(r["kept"] for r in neardup.group_near_duplicates(table).collect())
    assert (neardup.bands_for(85), neardup.bands_for(80)) == (20, 28)


def test_benchmark_passages(spark, docs, texts):
    items = [(1, " ".join(texts[0].split()[5:30])), (2, "one TWO"), (3, None), (None, texts[13])]
    found = {r["doc_id"]: r for r in decontaminate.find_overlaps(
        docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    assert found[0]["items"] == ["1"] and (found[0]["n_hit"], found[0]["longest"], found[0]["longest_at"]) == (25, 25, 5)
    assert found[texts.index("one two")]["items"] == ["2"]
    assert found[13]["items"] == [] and found[13]["n_hit"] == 120
    assert found[9]["n_hit"] == 0 and found[texts.index(None)]["n_words"] == 0


def test_short_items_need_more_evidence(spark):
    benchmark = spark.createDataFrame([(1, "the"), (2, "of the"), (3, "one two three four five six seven eight")],
                                      "item_id bigint, text string")
    texts = ["the end of the long road to the sea", "The!", "we count one two three four five six seven eight " + "and on " * 20,
             "we count one two three four five six seven " + "and on " * 20, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert sorted(r["doc_id"] for r in decontaminate.remove_contaminated(docs, benchmark).collect()) == [0, 3, 4, 5]


def test_personal_data_formats_and_learnt_numbers(spark):
    # Made-up addresses and numbers.
    texts = ["é a@b.c_d@e.f 1.2.3.4.5 256.1.1.1", "4111 1111-1111 1111 and +1 (988) 555-2485 .", None, "9" * 50_000]
    texts += [f"phone +1 (988) 555-{i:04d} or phone 988 555 {i:04d} x" for i in range(20)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {r["doc_id"]: r for r in pii.find_personal_data(table).collect()}
    assert rows[0]["spans"] == "email:2:7,email:7:13,ip:14:21"
    assert rows[1]["spans"] == "card:0:19,phone:24:41"
    assert rows[2]["spans"] == rows[3]["spans"] == ""
    assert rows[9]["spans"] == "phone:6:23,phone:33:45" and rows[9]["n_phone"] == 1


def test_personal_data_behind_a_chain_of_words(spark):
    # Made-up numbers. Each word shares its numbers with the next; only the first has numbers in a usual format.
    texts = [f"a: +1 (988) 555-{i:04d}" for i in range(20)]
    texts += [f"{'abcdefgh'[k + more]}: {7000000 + 100 * k + i}" for k in range(7) for more in (0, 1) for i in range(20)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = pii.find_personal_data(table).collect()
    assert len(rows) == len(texts) and all(r["spans"] == f"phone:3:{len(texts[r['doc_id']])}" for r in rows)


def test_archive_round_trip(spark):
    big = "<p>same</p>" * 200
    pages = [(1, "http://a.example/x y", big), (2, None, big), (3, "http://b.example/", "small"), (4, "u", None), (5, "u", "small")]
    rows = {r["page_id"]: r for r in warc.archive_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in rows.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None)}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (rows[page_id]["payload_bytes"], rows[page_id]["payload_digest"]) == (len(payload), sha1(payload).hexdigest())


def test_archived_records_are_fetched_by_their_place(spark, scratch):
    rng = random.Random(8)
    pages = [(i, f"http://a.example/{i} é", rng.randbytes(300_000).hex()) for i in range(5)]  # two frames or more
    pages += [(7, "http://b.example/copy", pages[4][2]), (8, None, None), (None, "u", "x\r\n\r\ny")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1)
    warc.write_bundles(warc.link_revisits(table), f"{scratch}/bundles").write.parquet(f"{scratch}/index")
    index = spark.read.parquet(f"{scratch}/index")
    assert index.select("bundle", "frame").distinct().count() > 2
    found = warc.fetch_records(index.where("page_id in (1, 4, 8) or page_id is null"), f"{scratch}/bundles").collect()
    want = {i: (html or "").encode() for i, _, html in pages if i in (1, 8, None)} | {4: None}
    assert len(found) == 4 and {r["page_id"]: r["payload"] and bytes(r["payload"]) for r in found} == {
        k: v and bytes(v) for k, v in want.items()}

    place = index.where("page_id = 4").first()
    with open(f"{scratch}/bundles/{place['bundle']}", "rb") as file:
        raw = warc.zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    revisit = raw[raw.index(place["record_id"].encode()):]
    assert b"WARC-Refers-To-Target-URI: http://b.example/copy\r\n" in revisit.split(b"\r\n\r\n")[0] + b"\r\n"


def test_fingerprints_add_up():
    of = lambda text: fingerprint.encode(*fingerprint.paragraph_sum(text))
    assert of("first line\nsecond line") == of("second line\nfirst line") != of("first line")
    assert fingerprint.combine(of("first line"), of("second line")) == of("first line\nsecond line")
    assert fingerprint.combine(of("first line\nsecond line"), of("second line"), -1) == of("first line")


def test_long_repetitive_texts_stay_comparable():
    rng = random.Random(5)
    line = "".join(rng.choice("abcdefgh ") for _ in range(300))
    of = lambda text: fingerprint.encode(*fingerprint.paragraph_sum(text))
    assert fingerprint.likeness(pd.Series([of(line)]), pd.Series([of("\n".join([line] * 17_000))]))[0] > 0.999


def test_languages_of_held_out_text(spark):
    rng = random.Random(2)
    kinds = {"aa": "la le lo mira tela sono", "bb": "krat zwit schup ngor plist grund"}
    rows = [(i, " ".join(rng.choice(kinds[lang].split()) for _ in range(30)), lang) for i in range(60) for lang in [("aa", "bb")[i % 2]]]
    rows += [(100, None, "aa"), (101, "12 34", None)]
    found = language.predict_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {i: lang if i < 100 else "und" for i, _, lang in rows}
    assert all(0 <= r["score"] <= 1 for r in found) and any(r["held_out"] for r in found)


def test_corpus_corrects_wrong_labels(spark, monkeypatch):
    # Made-up words; the last five documents carry labels that are wrong, missing or not decidable.
    rng = random.Random(3)
    kinds = {"aa": "la le lo mira tela sono", "bb": "krat zwit schup ngor plist grund"}
    text = lambda lang: " ".join(rng.choice(kinds[lang].split()) for _ in range(30))
    rows = [(i, text(lang), lang) for i in range(60) for lang in [("aa", "bb")[i % 2]]]
    odd = [(100, text("aa"), "bb"), (101, text("bb"), "aa"), (102, text("bb"), None), (103, "q", "bb"), (104, "12", "aa")]
    table = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string")
    samples = language.reference_samples(table.where("doc_id < 100"))
    monkeypatch.setattr(language, "reference_samples", lambda docs: samples)
    found = {r["doc_id"]: r["lang"] for r in corpus_pipeline.identify_language(spark, table, "").collect()}
    assert found == {i: lang for i, _, lang in rows} | {100: "aa", 101: "bb", 102: "bb", 103: "bb"}


def test_mix_meets_its_targets(docs, texts):
    rows = mixing.plan_mix(docs).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").split()) and r["taken"] <= 3 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 3 * sizes[s] for s in sizes)
    assert abs(sum(target.values()) - sum(sizes.values())) < 1e-6
    report = {r["doc_id"]: r for r in mixing.mix_documents(docs).collect()}
    assert {k: (r["size"], r["taken"]) for k, r in report.items()} == {r["doc_id"]: (r["size"], r["taken"]) for r in rows}


def test_one_more_shard_only_takes_rows(spark):
    table = spark.range(3000).withColumnRenamed("id", "doc_id")
    rows = sharding.number_slots(sharding.assign_shards(table, "doc_id", 24), ["doc_id"]).collect()
    assert all(r["grown_shard"] in (r["shard"], 24) for r in rows)
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(slots) == 24 and all(sorted(s) == list(range(len(s))) and 70 < len(s) < 190 for s in slots.values())


def test_shards_keep_the_training_order(spark, scratch, monkeypatch):
    rows = [(i, f"text number {i} " * (1 + i % 5), "abc"[min(i % 7, 2)]) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    order = [r["doc_id"] for r in mixing.arrange(mixing.plan_mix(table)).collect()]
    corpus_pipeline.mix_sources(spark, table, scratch).write.parquet(f"{scratch}/mixed")
    monkeypatch.setattr(running, "ROWS_PER_BLOCK", 7)  # several blocks per file
    shards = {}
    for r in corpus_pipeline.assign_shards(spark, spark.read.parquet(f"{scratch}/mixed"), scratch).collect():
        shards.setdefault(r["shard"], {})[r["slot"]] = r["doc_id"]
    assert len(order) > len(set(order)) and sum(map(len, shards.values())) == len(order)
    for slots in shards.values():
        members = set(slots.values())
        assert [slots[k] for k in range(len(slots))] == [d for d in order if d in members]


def test_url_rules_come_first(spark):
    given = {"HTTPS://News.Example.ORG/es/1?x": "example.org/es/", "http://a.org/b": "org/", "http://x.com/de/7#y": "com/de/",
             "http://notcom/de/": None, "no address": None, None: None, "http://a.org": None}
    pages = spark.createDataFrame(list(enumerate(given)), "page_id bigint, url string")
    rows = {r["page_id"]: r for r in urls.filter_urls(pages).collect()}
    assert [rows[i]["rule"] for i in range(len(given))] == list(given.values())
    assert {r["verdict"] for r in rows.values()} == {"allow", "block"} and rows[0]["host"] == "news.example.org"


def test_deep_paths_are_told_apart(spark):
    rules = (("allow", "a.net/s/s/s/s/s/good/1"), ("block", "a.net/s/s/s/s/s/bad/1"))
    rows = [(i, f"http://a.net/s/s/s/s/s/{kind}/{i}") for i in range(200) for kind in ("good", "bad")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string")
    found = urls.filter_urls(pages, rules).where("rule is null").collect()
    assert found and all(r["verdict"] == ("block" if "/bad/" in r["path"] else "allow") for r in found)


def test_very_deep_paths_take_no_longer(spark):
    rows = [(i, f"http://a{i % 3}.org/x/{'es' if i % 2 else 'en'}/{i}") for i in range(60)] + [(99, "http://trap.net/" + "deep/er/" * 1000)]
    found = {r["page_id"]: r for r in urls.filter_urls(spark.createDataFrame(rows, "page_id bigint, url string")).collect()}
    assert len(found) == 61 and found[99]["verdict"] == "allow" and found[99]["path"].count("/") == 2001


def test_benchmark_blocks_are_full(spark, docs, texts, monkeypatch):
    read = []
    load = type(docs).inputFiles
    monkeypatch.setattr(type(docs), "inputFiles", lambda df: read.append(load(df)) or read[-1])
    items = spark.createDataFrame([(i, t) for i, t in enumerate(texts[:9])], "item_id bigint, text string")
    one, many = (decontaminate.contamination(docs, items.repartition(n)).orderBy("doc_id").collect() for n in (1, 40))
    assert one == many and [len(files) for files in read] == [1, 1]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string, lang string")
    for job in (repeats.remove_repeats, neardup.group_near_duplicates, pii.find_personal_data, language.predict_languages,
                mixing.mix_documents, sharding.shard_documents):
        assert job(docs).count() == 0
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert warc.archive_pages(pages).count() == urls.filter_urls(pages).count() == 0
