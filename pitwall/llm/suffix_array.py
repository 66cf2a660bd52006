"""Suffix arrays by linear grouping.

Suffixes with the same Lyndon prefix form a group.  Groups are processed from the
largest down: each member points to the nearest position on its left in a smaller
group, and positions pointed to equally often move to a new, larger group.  When all
groups are final, one pass from the smallest suffix up follows the same pointers and
emits every group's order, so no text is ever renamed and sorted again.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The start positions of all suffixes in lexicographic order (a shorter prefix comes first)."""
    n = len(symbols) + 1
    if n == 1:
        return np.zeros(0, np.int64)
    text = np.concatenate((np.unique(symbols, return_inverse=True)[1].reshape(-1) + 1, [0]))
    by_symbol = np.argsort(text, kind="stable")
    starts = np.flatnonzero(np.concatenate(([True], np.diff(text[by_symbol]) != 0)))
    sizes = np.diff(np.concatenate((starts, [n])))
    group = np.zeros(n, np.int64)              # a position's group, named by the group's first rank
    group[by_symbol] = np.repeat(starts, sizes)
    group = group.tolist()
    size = [0] * (n + 1)
    begin = [0] * (n + 1)                      # a group's first rank by the rank after its last
    members = {}
    for start, count, rows in zip(starts.tolist(), sizes.tolist(), np.split(by_symbol, starts[1:])):
        size[start], begin[start + count], members[start] = count, start, rows.tolist()

    previous = [-1] * n
    end = n
    while end > 0:
        current = begin[end]
        pointed: dict[int, int] = {}
        for i in members.pop(current):
            if group[i] != current:
                continue                       # moved to a larger group since
            j = i - 1
            while j >= 0 and group[j] >= current:
                j = previous[j]
            previous[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in pointed.items():
            moves.setdefault((-times, group[j]), []).append(j)
        for (_, old), rows in sorted(moves.items()) if len(moves) > 1 else moves.items():
            count = len(rows)
            if count == size[old]:
                continue
            last = old + size[old]
            new = last - count
            size[old] -= count
            size[new] = count
            begin[last], begin[new] = new, old
            if count > 1:
                rows.sort()
            members[new] = rows
            for j in rows:
                group[j] = new
        end = current

    order = [-1] * n
    order[0] = n - 1
    placed = bytearray(n)
    free = list(range(n))                      # a group's next free rank
    placed[n - 1] = 1
    for rank in range(n):
        j = order[rank] - 1
        while j >= 0 and not placed[j]:
            order[free[group[j]]] = j
            free[group[j]] += 1
            placed[j] = 1
            j = previous[j]
    return np.array(order[1:], np.int64)
