"""Linear-time suffix sorting by grouping, without recursion.

The first phase groups suffixes by the longest Lyndon word that begins them.  Groups
are taken in descending order.  For every suffix of a group, look at the nearest
suffix before it that is in a lower group, its previous smaller one: the word of that
suffix goes on with the group's word.  Such suffixes leave their group for a new one
just above it, by how many times their word gained the group's.  The second phase
walks the suffixes in ascending order, and each one puts those it is reached from
next in line within their groups.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def suffix_array(symbols: Sequence[int]) -> np.ndarray:
    """Start positions of all suffixes of a sequence of integers, in order; a
    suffix that begins another one comes first."""
    n = len(symbols)
    if not n:
        return np.empty(0, np.int64)
    by_symbol: dict[int, set[int]] = {}
    for i, s in enumerate(symbols):
        by_symbol.setdefault(s, set()).add(i)
    # Groups are sets of suffixes in a linked list; group 0 ends it on both sides.
    members: list[set[int]] = [set(), *(by_symbol[s] for s in sorted(by_symbol))]
    group = [0] * n
    for g, own in enumerate(members):
        for i in own:
            group[i] = g
    last = len(members) - 1
    below, above = [last, *range(last)], [*range(1, last + 1), 0]

    smaller = [-1] * n  # previous smaller suffix
    seen = bytearray(n)  # suffixes of this and all higher groups
    free, place = n, [0] * n  # place of each suffix's group in the order
    current = last
    while current:
        own = members[current]
        free -= len(own)
        if len(own) == 1:  # by far the most common case, in short
            i, = own
            seen[i] = 1
            place[i] = free
            i -= 1
            while i >= 0 and seen[i]:
                i = smaller[i]
            smaller[own.pop()] = i
            if i >= 0:
                old = group[i]
                left = members[old]
                if len(left) > 1:
                    left.remove(i)
                    group[i] = new = len(members)
                    up = above[old]
                    members.append({i})
                    below.append(old)
                    above.append(up)
                    above[old] = below[up] = new
            current = below[current]
            continue
        for i in own:
            seen[i] = 1
            place[i] = free
        gained: dict[int, int] = {}
        for i in sorted(own):
            p = i - 1
            while p >= 0 and seen[p]:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                gained[p] = gained.get(p, 0) + 1
        parts: dict[tuple[int, int], list[int]] = {}
        for p, times in gained.items():
            parts.setdefault((times, group[p]), []).append(p)
        for times, old in sorted(parts, reverse=True) if len(parts) > 1 else parts:
            moved, left = parts[times, old], members[old]
            if len(moved) < len(left):  # else the group stays as it is
                new, up = len(members), above[old]
                left.difference_update(moved)
                members.append(set(moved))
                below.append(old)
                above.append(up)
                above[old] = below[up] = new
                for p in moved:
                    group[p] = new
        current = below[current]

    order = [0] * n
    line = list(range(n))  # by place of a group: where its next suffix goes
    put = bytearray(n)
    k, i = -1, n - 1
    while True:
        while i >= 0 and not put[i]:
            put[i] = 1
            at = place[i]
            order[line[at]] = i
            line[at] += 1
            i = smaller[i]
        k += 1
        if k == n:
            return np.array(order, np.int64)
        i = order[k] - 1
