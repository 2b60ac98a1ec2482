"""Suffix arrays of number sequences in numpy, sorted to a given depth.

Larsson-Sadakane refinement: suffixes are sorted by their first symbols, and
each pass doubles the sorted length by reusing the ranks of the pass before.
Only groups that are not yet told apart are sorted again.
"""

from __future__ import annotations

import numpy as np


def suffix_array(rank: np.ndarray, at: np.ndarray, known: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``at`` in the order of their first ``depth`` symbols, and each one's group.

    ``rank`` orders every position by its first ``known`` symbols; suffixes at
    ``at`` must have ``depth`` symbols.  Groups are numbered in order; two
    positions share one if all ``depth`` symbols are equal, and stand in it by
    position.
    """
    rank = np.unique(rank, return_inverse=True)[1].astype("i8")
    # Ranks at later offsets are needed as far as any suffix reaches.
    while known < depth:
        step = min(known, depth - known)
        ends = np.minimum(at + (depth - known - step) + 1, len(rank))
        reach = np.bincount(at, minlength=len(rank) + 1) - np.bincount(ends, minlength=len(rank) + 1)
        need = np.flatnonzero(np.cumsum(reach[:-1]) > 0)
        need = need[need + step < len(rank)]
        size = np.bincount(rank[need], minlength=len(rank) + 1)
        open_ = need[size[rank[need]] > 1]
        start = np.cumsum(size) - size
        fresh = rank.copy()
        fresh[need] = start[rank[need]]
        if len(open_):
            key = rank[open_] * (len(rank) + 1) + rank[open_ + step]
            order = np.argsort(key, kind="stable")
            key, where = key[order], open_[order]
            group = rank[where]
            first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            inside = np.arange(len(key)) - np.repeat(first, np.diff(np.r_[first, len(key)]))
            new = np.r_[True, key[1:] != key[:-1]]
            head = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
            fresh[where] = start[group] + inside[head]
        rank, known = fresh, known + step
    order = at[np.lexsort((at, rank[at]))]
    return order, np.cumsum(np.r_[False, rank[order][1:] != rank[order][:-1]]) if len(order) else order
