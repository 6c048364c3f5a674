"""Repairs the turn structure of conversations with the cheapest edits.

A repaired conversation is an optional system turn followed by pairs of user
and assistant turns, or nothing. Turns may be kept, given another role,
deleted, or inserted. Every way through the edits is a path through a
lattice: its layers are the turns, the nodes of a layer say which role came
last, and the arcs are edits with whole costs.

An auction finds the cheapest paths. Each node has a price, and a path grows
from its first node: if the best arc onwards costs more than the price of
the path's end, that price rises and the path shrinks by a node; if not, the
path is extended along the arc. When it arrives, the prices on it are exact
costs to the end. Layers are priced from the last turn to the first, so a
path arrives as soon as it reaches the layer behind. An arc is tight when it
costs just the difference of the prices at its ends; of all tight paths the
one with the alphabetically first edits is taken.

Turns pass twice as a sorted stream, last to first and first to last, so a
conversation of any length needs no more memory than one batch of its turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Costs of edits. A truncated turn that stays costs TRUNCATED more.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

#: Which role came last: none yet, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NODES = (START, SYSTEM, USER, ASSISTANT)
#: Cost of ending there: user and assistant turns are inserted until a pair is complete.
END_PRICES = (0, 2 * INSERT, INSERT, 0)
ROLES = {USER: "user", ASSISTANT: "assistant"}

_BLANKS = r"\x20\x09-\x0D"
PLANNED = "conv_id bigint, turn bigint, role string, text string, fault string, place bigint, edits string, cost bigint"
TURNS = "conv_id bigint, place bigint, role string, text string, edit string"
REPORTS = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
           "audit string, repaired_sha256 string")


def spoken_next(last: int) -> int:
    """The node of the turn that an inserted or relabelled turn becomes after ``last``."""
    return ASSISTANT if last == USER else USER


def kept_next(last: int, initial: str) -> int | None:
    """The node after keeping a turn whose role starts with ``initial``; None where it may not follow."""
    if initial == "s" and last == START:
        return SYSTEM
    return spoken_next(last) if initial == ("a" if last == USER else "u") else None


class Arc(NamedTuple):
    edit: str
    cost: int
    layer: int  # 0: stays before the turn, 1: goes past it
    node: int


def arcs(last: int, initial: str, fault: str | None) -> list[Arc]:
    """All edits at a turn, in alphabetical order."""
    found = [Arc("D", DELETE, 1, last), Arc("I", INSERT, 0, spoken_next(last))]
    if fault in (None, "truncated"):
        extra = TRUNCATED if fault else 0
        kept = kept_next(last, initial)
        if kept is not None:
            found.append(Arc("K", KEEP + extra, 1, kept))
        found.append(Arc("R", REROLE + extra, 1, spoken_next(last)))
    return found


@lru_cache(maxsize=100_000)
def price_layer(initial: str, fault: str | None, behind: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """Prices of the nodes before a turn, and from each the tight edits up to and including that turn.

    ``behind`` has the prices of the nodes after the turn. Conversations
    have few kinds of turns and differences of prices, so most layers are
    remembered.
    """
    choices = [arcs(node, initial, fault) for node in NODES]
    prices, exact = [0] * len(NODES), set()

    def through(arc: Arc) -> int:
        return arc.cost + (behind if arc.layer else prices)[arc.node]

    for origin in NODES:
        path, arrived = [origin], False
        while not arrived and path[-1] not in exact:
            best = min(choices[path[-1]], key=through)
            if prices[path[-1]] < through(best):
                prices[path[-1]] = through(best)
                if len(path) > 1:
                    path.pop()
            elif best.layer:
                arrived = True
            else:
                path.append(best.node)
        exact.update(path)
    edits = []
    for node in NODES:
        found = ""
        while not found or found[-1] == "I":
            arc = next(a for a in choices[node] if through(a) == prices[node])
            found, node = found + arc.edit, arc.node
        edits.append(found)
    return tuple(prices), tuple(edits)


def find_faults(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with ``fault`` and ``place``, each conversation in one task.

    Turns stand by number (NULL first), role and text. The fault is the first
    that holds: 'blank' without any visible character, 'duplicate' when role
    and text occurred earlier, 'truncated' when the last visible character
    ends no sentence. NULL in role or text counts as one space.
    """
    spaced = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    rows = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), spaced("role"), spaced("text"))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    placed = rows.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)).cast("bigint"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    visible: Column = F.col("text").rlike(rf"[^{_BLANKS}]")
    fault = F.when(~visible, "blank").when(F.col("again"), "duplicate").when(
        ~F.col("text").rlike(rf"[.!?][{_BLANKS}]*\z"), "truncated")
    return placed.withColumn("again", again).select("conv_id", "turn", "role", "text", fault.alias("fault"), "place")


def _plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds to turns, last to first, the edits from each node and the cost from here to the end."""
    current, prices, total = None, END_PRICES, 0
    for batch in batches:
        edits, costs = [], []
        for conv_id, role, fault in zip(batch["conv_id"], batch["role"], batch["fault"]):
            if conv_id != current:
                current, prices, total = conv_id, END_PRICES, 0
            found, moves = price_layer(role[:1], fault, prices)
            least = min(found)
            prices, total = tuple(p - least for p in found), total + least
            edits.append(" ".join(moves))
            costs.append(total + prices[START])
        yield batch.assign(edits=edits, cost=costs)


def plan_edits(turns: DataFrame) -> DataFrame:
    """PLANNED: the turns of every conversation, first to last, with the tight edits from each node."""
    backwards = find_faults(turns).sortWithinPartitions("conv_id", F.desc("place"))
    return backwards.mapInPandas(_plan, PLANNED).sortWithinPartitions("conv_id", "place")


class _Trace:
    """Follows the edits of one conversation and collects its report."""

    def __init__(self, conv_id: int, cost: int):
        self.conv_id, self.cost = conv_id, cost
        self.node, self.initial = START, None
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.numbered = self.place = 0
        self.first = self.last = None
        self.audit: list[str] = []
        self.digest = sha256()

    def _turn(self, edit: str, role: str, text: str) -> tuple:
        self.digest.update(f"{chr(10) if self.place else ''}{role}:{text}".encode())
        self.place += 1
        return self.conv_id, self.place, role, text, edit

    def _insert(self) -> tuple:
        self.node = spoken_next(self.node)
        return self._turn("I", ROLES[self.node], "")

    def add(self, turn, role: str, text: str, fault: str | None, edits: str) -> Iterator[tuple]:
        """The repaired turns that this turn leads to."""
        if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = role[:1]
        if fault:
            self.faults[fault] += 1
        if turn is not None and turn != self.last:
            self.first, self.last, self.numbered = turn if self.first is None else self.first, turn, self.numbered + 1
        chosen = edits.split(" ")[self.node]
        self.audit.append(chosen)
        for edit in chosen:
            if edit == "I":
                yield self._insert()
            elif edit == "K":
                self.node = kept_next(self.node, role[:1])
                yield self._turn(edit, role, text)
            elif edit == "R":
                self.node = spoken_next(self.node)
                yield self._turn(edit, ROLES[self.node], text)

    def end(self) -> Iterator[tuple]:
        while self.node in (SYSTEM, USER):
            self.audit.append("I")
            yield self._insert()

    def report(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbered if self.numbered else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _traces(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[tuple], list[tuple]]]:
    """For every batch of PLANNED turns, the repaired turns and the reports of conversations that ended."""
    trace = None
    for batch in batches:
        turns, reports = [], []
        numbers = (None if pd.isna(t) else int(t) for t in batch["turn"])
        columns = (batch[c] for c in ("conv_id", "cost", "role", "text", "fault", "edits"))
        for number, (conv_id, cost, role, text, fault, edits) in zip(numbers, zip(*columns)):
            if trace is None or conv_id != trace.conv_id:
                if trace is not None:
                    turns.extend(trace.end())
                    reports.append(trace.report())
                trace = _Trace(conv_id, cost)
            turns.extend(trace.add(number, role, text, fault, edits))
        yield turns, reports
    if trace is not None:
        yield list(trace.end()), [trace.report()]


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """TURNS: the repaired turns of every conversation, numbered from 1, and the edit that made each.

    Deleted turns are left out, and so are conversations of which no turn
    stays. Extra columns of ``turns`` are ignored.
    """
    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found, _ in _traces(batches):
            yield pd.DataFrame(found, columns=_names(TURNS))

    return plan_edits(turns).mapInPandas(repair, TURNS)


def report_repairs(turns: DataFrame) -> DataFrame:
    """REPORTS: per conversation its faults, the cost and letters of its edits, and a digest of the repaired turns.

    ``gaps`` are numbers missing between the first and the last turn,
    ``illegal`` neighbours whose roles may not follow each other. The digest
    and the edits of a conversation are single values, so its turns stream
    through one task.
    """
    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, found in _traces(batches):
            yield pd.DataFrame(found, columns=_names(REPORTS))

    return plan_edits(turns).mapInPandas(report, REPORTS)
