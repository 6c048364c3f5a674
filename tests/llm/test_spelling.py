"""Spelling groups against a comparison of all words, on made-up texts."""

import random
from collections import Counter

import pytest

from feedsift.llm import spelling


def edits(word, letters):
    """Every text one edit away from ``word``."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (found | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    letters = "abcé"
    words = ["".join(rng.choice(letters) for _ in range(rng.randrange(4, 10))) for _ in range(90)]
    words += [rng.choice(sorted(edits(w, letters))) for w in words for _ in range(6)]
    words += ["aaaaaa", "aaaaaaa", "aaaaaaaa", "chainsa", "chainsab", "chainsabc", "chainsabcd"]
    drawn = [w for k, w in enumerate(words) for _ in range(rng.choice((3, 5, 30, 160)))]
    drawn += ["chainsa"] * 5 + ["chainsab"] * 200 + ["chainsabc"] * 2000 + ["chainsabcd"] * 20_000
    rng.shuffle(drawn)
    return [" ".join(w.upper() if i % 9 == 0 and w.isascii() else w for w in drawn[i::40]) for i in range(40)] + [None, "", "12, - 34"]


def expected(texts):
    words = Counter()
    for text in texts:
        words.update("".join(c.lower() if c.isascii() else c for c in w) for w in spelling.LETTERS.findall(text or ""))
    words = {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}
    letters, forms, near = sorted(set("".join(words))), {}, {}
    for word, n in words.items():
        near[word] = [w for w in edits(word, letters) if w in words]
        best = min(near[word], key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= 5 * n else None
    rows = set()
    for word, n in words.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, len(near[word]), words.get(forms[word])))
    return rows


def test_groups_match_all_pairs(spark, texts):
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    want = expected(texts)
    assert len(want) > 200 and any(root != form for _, form, root, *_ in want if form)
    assert sorted(map(str, map(tuple, spelling.group_spellings(docs).collect()))) == sorted(map(str, want))


def test_pivots_share_no_letter():
    assert spelling.choose_pivots([0, 1, 2], [9, 1, 9]) == [0, 2]
    assert spelling.choose_pivots([0, 3, 5], [5, 1, 2]) == [3, 5]
    assert spelling.choose_pivots([0, 1, 4], [5, 1, 2]) == [1, 4]


def test_no_words(spark):
    for rows in ([], [(None,)], [("a b c",)]):
        assert spelling.group_spellings(spark.createDataFrame(rows, "text string")).count() == 0
