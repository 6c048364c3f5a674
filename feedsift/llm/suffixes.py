"""Suffix arrays by grouping suffixes with equal Lyndon prefixes.

The linear construction of Baier, "Linear-time Suffix Sorting" (CPM 2016).
It never sorts or renames a reduced text. First, groups of suffixes are
processed in descending order. Every suffix points to the last earlier
suffix in a smaller group; suffixes that are pointed to equally often and
share a group move to a new group right behind it, as their common prefix
has grown by that of the group processed. At the end each group has one
Lyndon prefix. Then one pass in ascending order takes every suffix found
and puts the ones before it at the front of their groups.
"""

from __future__ import annotations


def suffix_array(text: bytes) -> list[int]:
    """Starts of all suffixes of ``text`` in ascending order."""
    size = len(text)
    order = sorted(range(size), key=text.__getitem__)
    # A group is known by the rank of its first suffix; its suffixes stand together in ``order``.
    place, group, length = [0] * size, [0] * size, [0] * size
    start = 0
    for rank, at in enumerate(order):
        if rank and text[at] != text[order[rank - 1]]:
            start = rank
        place[at], group[at] = rank, start
        length[start] += 1

    smaller = [-1] * size
    end = size
    while end:
        start = group[order[end - 1]]
        pointed: dict[int, int] = {}
        for at in sorted(order[start:end]):
            before = at - 1
            while before >= 0 and group[before] >= start:
                before = smaller[before]
            smaller[at] = before
            if before >= 0:
                pointed[before] = pointed.get(before, 0) + 1
        levels: dict[int, list[int]] = {}
        for at, times in pointed.items():
            levels.setdefault(times, []).append(at)
        for times in sorted(levels, reverse=True):
            grown: dict[int, int] = {}
            for at in levels[times]:  # to the end of its group
                old = group[at]
                length[old] -= 1
                target = old + length[old]
                other, here = order[target], place[at]
                order[here], order[target] = other, at
                place[other], place[at] = here, target
                grown[old] = target
            for at in levels[times]:
                group[at] = grown[group[at]]
                length[group[at]] += 1
        end = start

    ranks, free, done = [-1] * size, list(range(size)), [False] * size
    for step in range(-1, size):
        at = size - 1 if step < 0 else ranks[step] - 1  # the empty suffix comes first
        while at >= 0 and not done[at]:
            ranks[free[group[at]]] = at
            free[group[at]] += 1
            done[at] = True
            at = smaller[at]
    return ranks
