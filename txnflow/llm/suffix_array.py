"""Suffix arrays in linear time by grouping suffixes, without recursion or renaming.

Every suffix begins with a longest Lyndon word. The first phase collects suffixes with the
same such word into groups and sorts the groups. It starts from single characters and takes
the groups in descending order: a group's word follows the words of the nearest suffixes to
the left that lie in smaller groups, so those grow by it and move up within their own group.
The second phase fills each group in order: a suffix that is placed decides which of the
suffixes whose Lyndon word ends just before it come next in their groups.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of `text`, an array of small numbers over 0, in order."""
    text = np.append(text, 0)
    n = len(text)
    order = np.argsort(text, kind="stable")
    counts = np.cumsum(np.bincount(text)) - np.bincount(text)
    group = counts[text].tolist()
    size = np.zeros(n, int)
    size[counts[counts < n]] = np.bincount(text)[counts < n]
    sorted_, size, place = order.tolist(), size.tolist(), np.argsort(order, kind="stable").tolist()
    smaller = _group(sorted_, place, group, size)
    return np.array(_place(group, smaller)[1:])


def _group(sorted_: list[int], place: list[int], group: list[int], size: list[int]) -> list[int]:
    """Refine `group` (of each suffix, the first place of its group); returns the previous smaller pointers."""
    smaller = [-1] * len(group)
    end = len(group)
    while end:
        this = group[sorted_[end - 1]]
        members = sorted_[this:end]
        if len(members) > 1:
            members.sort()
        left = []
        for i in members:
            j = i - 1
            while j >= 0 and group[j] >= this:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                left.append(j)
        end = this
        if not left:
            continue
        repeats: dict[int, list[int]] = {}
        if len(left) == 1:
            repeats[1] = left
        else:
            for j, same in groupby(left):
                repeats.setdefault(sum(1 for _ in same), []).append(j)
        # The more often the word follows, the further up in its group a suffix belongs.
        for count in sorted(repeats, reverse=True):
            heads: dict[int, int] = {}
            for j in repeats[count]:
                old = group[j]
                size[old] -= 1
                to, at = old + size[old], place[j]
                other = sorted_[to]
                sorted_[to], sorted_[at] = j, other
                place[j], place[other] = to, at
                heads[old] = to
            for new in heads.values():
                size[new] = 0
            for j in repeats[count]:
                group[j] = new = heads[group[j]]
                size[new] += 1
    return smaller


def _place(group: list[int], smaller: list[int]) -> list[int]:
    """The suffixes in order, from the sorted groups."""
    n = len(group)
    out, free, open_ = [0] * n, list(range(n)), [True] * n
    out[0], open_[n - 1] = n - 1, False
    for rank in range(n):
        j = out[rank] - 1
        while j >= 0 and open_[j]:
            to = group[j]
            out[free[to]] = j
            free[to] += 1
            open_[j] = False
            j = smaller[j]
    return out
