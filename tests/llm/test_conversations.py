"""Conversation repair against a search through all edits, on made-up turns."""

import re
from hashlib import sha256

import pytest

from feedsift.llm import conversations

# Made-up turns: (turn, role, text) per conversation.
CONVERSATIONS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hi."), (2, "assistant", "Hello!")],
    2: [(0, "user", "Hi."), (1, "user", "Hi."), (2, "assistant", "cut off"), (5, "assistant", "Yes. ")],
    3: [(None, "assistant", "Why?"), (3, "system", " \t"), (3, "user", "ok")],
    4: [(4, None, None)],
    5: [(1, "tool", "Done."), (2, "", "Done."), (2, "system", "S."), (9, "user", "Last.")],
    6: [(0, "assistant", "A."), (1, "assistant", "B."), (2, "user", "C."), (3, "user", "D."), (4, "system", "E.")],
    7: [(1, "user", "Same."), (1, "user", "Same."), (1, "user", "Same.")],
    8: [(2, "user", "Q?\n"), (3, "assistant", "no end"), (4, "user", "more"), (5, "assistant", "R.")],
    9: [(0, "system", "S."), (1, "system", "T.")],
}


def cheapest(rows):
    """All edits of a short conversation, tried one by one: (cost, letters, repaired turns) of the best."""
    seen, marked = set(), []
    for _, role, text in rows:
        fault = "blank" if not text.strip(" \t\n\r\x0b\x0c") else "duplicate" if (role, text) in seen else None
        seen.add((role, text))
        if fault is None and text.rstrip(" \t\n\r\x0b\x0c")[-1] not in ".!?":
            fault = "truncated"
        marked.append((role, text, fault))
    best = None
    waiting = [(0, 0, "", ())]
    while waiting:
        cost, at, letters, turns = waiting.pop()
        # A prefix of a repaired conversation; each further turn must keep it one.
        if not re.fullmatch("s?(ua)*u?", "".join(role[:1] or "-" for role, _ in turns)) or best and (cost, letters) > best[:2]:
            continue
        if at == len(marked) and re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in turns)):
            best = min(best or (cost, letters, turns), (cost, letters, turns))
        if letters[-3:] != "III":
            waiting += [(cost + 5, at, letters + "I", (*turns, (role, ""))) for role in ("user", "assistant")]
        if at < len(marked):
            role, text, fault = marked[at]
            waiting.append((cost + 2, at + 1, letters + "D", turns))
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault else 0
                waiting.append((cost + extra, at + 1, letters + "K", (*turns, (role, text))))
                waiting += [(cost + extra + 1, at + 1, letters + "R", (*turns, (r, text))) for r in ("user", "assistant")]
    return best, [fault for *_, fault in marked]


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(c, t, role, text, "x") for c, found in CONVERSATIONS.items() for t, role, text in found]
    return spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, cost string").repartition(3)


def test_repairs_are_the_cheapest(turns):
    reports = {r["conv_id"]: r for r in conversations.report_repairs(turns).collect()}
    repaired = {}
    for r in sorted(conversations.repair_conversations(turns).collect(), key=lambda r: (r["conv_id"], r["place"])):
        repaired.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert set(reports) == set(CONVERSATIONS)
    for conv_id, given in CONVERSATIONS.items():
        rows = sorted(((t, role or " ", text or " ") for t, role, text in given), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
        (cost, letters, best), faults = cheapest(rows)
        report = reports[conv_id]
        assert (report["cost"], report["audit"]) == (cost, letters), conv_id
        assert repaired.get(conv_id, []) == list(best)
        assert report["repaired_sha256"] == sha256("\n".join(f"{r}:{t}" for r, t in best).encode()).hexdigest()
        assert [report[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [role[:1] for _, role, _ in rows]
        assert report["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    assert [reports[c]["gaps"] for c in range(1, 9)] == [0, 2, 0, 0, 6, 0, 0, 0]


def test_long_conversation_passes_as_a_stream(spark):
    long = spark.range(30_000).selectExpr("1 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role",
                                          "concat('Turn ', id, '.') as text")
    row = conversations.report_repairs(long).first()
    assert (row["cost"], row["audit"]) == (0, "K" * 30_000)


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert conversations.report_repairs(none).count() == conversations.repair_conversations(none).count() == 0
