"""Suffix array construction by grouping suffixes on their Lyndon prefixes.

The longest Lyndon word that starts a suffix ends right before the next smaller
suffix.  Groups of suffixes are taken in descending order; each member's prefix is
appended to the prefix of the nearest smaller suffix before it, which moves that one to a
higher group.  When a group's turn comes its prefix is complete, so the order of
processing is the order of the groups.  A second pass places the members of each group:
suffixes are emitted in ascending order, and each one puts those whose Lyndon prefix
ends where it starts next in line.  Every position is handled a constant number of
times, and no names are ever recomputed.
"""

from __future__ import annotations

import numpy as np


def lyndon_groups(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix the ascending number of its group, and the length of its Lyndon prefix."""
    count = len(codes)
    order = np.argsort(codes, kind="stable")
    bounds = np.flatnonzero(np.diff(codes[order], prepend=codes[order[:1]] - 1))
    members = [part.tolist() for part in np.split(order, bounds[1:])]
    group = np.empty(count, np.int64)
    group[order] = np.repeat(np.arange(len(members)), np.diff(np.append(bounds, count)))
    group = group.tolist()
    size = [len(m) for m in members]
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    above.append(0)  # of the place above the highest group
    left, right = list(range(-1, count)), list(range(1, count + 2))
    length = [1] * count
    turn, taken = [0] * count, 0
    now = len(members) - 1
    while now >= 0:
        own = members[now]
        if len(own) != size[now]:
            own = [i for i in own if group[i] == now]
        members[now] = None
        before: dict[int, int] = {}
        for i in own:  # ascending, so neighbours inside the group are gone already
            p, r = left[i], right[i]
            right[p] = r
            left[r] = p
            turn[i] = taken
            if p >= 0:
                before[p] = before.get(p, 0) + 1
        taken += 1
        if len(own) > 1 and len(before) > 1:
            step = length[own[0]]
            moves: dict[tuple[int, int], list[int]] = {}
            for p, times in before.items():
                moves.setdefault((times, group[p]), []).append(p)
                length[p] += times * step
            for times, home in sorted(moves, reverse=True) if len(moves) > 1 else moves:
                moved = moves[times, home]
                if len(moved) == size[home]:
                    continue  # the whole group grows alike and stays where it is
                size[home] -= len(moved)
                new, over = len(members), above[home]
                members.append(moved)
                size.append(len(moved))
                below.append(home)
                above[new:] = [over, 0]
                above[home] = below[over] = new
                for p in moved:
                    group[p] = new
        else:
            step = length[own[0]]
            for p, times in before.items():
                length[p] += times * step
                home = group[p]
                if size[home] > 1:
                    size[home] -= 1
                    new, over = len(members), above[home]
                    members.append([p])
                    size.append(1)
                    below.append(home)
                    above[new:] = [over, 0]
                    above[home] = below[over] = new
                    group[p] = new
        now = below[now]
    return taken - 1 - np.array(turn), np.array(length)


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``codes`` in ascending order; a suffix that ends first is smaller."""
    count = len(codes)
    if not count:
        return np.empty(0, np.int64)
    group, length = lyndon_groups(codes)
    fronts = np.concatenate([[0], np.cumsum(np.bincount(group))]).tolist()
    smaller = np.arange(count) + length  # where the next smaller suffix starts
    waiting = np.argsort(smaller, kind="stable")
    first = np.searchsorted(smaller[waiting], np.arange(count + 2)).tolist()
    waiting, group = waiting.tolist(), group.tolist()
    ordered = [0] * count
    at, end = -1, count
    while True:
        for j in waiting[first[end]:first[end + 1]]:
            g = group[j]
            ordered[fronts[g]] = j
            fronts[g] += 1
        at += 1
        if at == count:
            return np.array(ordered)
        end = ordered[at]
