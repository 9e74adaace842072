"""Suffix order of many texts at once, by prefix doubling."""

from __future__ import annotations

import numpy as np


def suffix_levels(symbols: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... symbols; the last ranks are distinct.

    ``ends[i]`` is where the text of position i ends.  Suffixes that agree so far share
    the place of their group in the order, so equal ranks at level k mean 2^k equal
    symbols.  Each round sorts only suffixes that are still tied.
    """
    n = len(symbols)
    _, group, sizes = np.unique(symbols, return_inverse=True, return_counts=True)
    rank = (np.cumsum(sizes) - sizes)[group]
    active = np.flatnonzero(sizes[group] > 1)
    levels, step = [rank], 1
    while len(active):
        after = active + step
        following = np.where(after < ends[active], rank[np.minimum(after, n - 1)], -1)
        key = rank[active] * (n + 1) + following + 1
        order = np.argsort(key)
        active, key = active[order], key[order]
        old, place = rank[active], np.arange(len(active))
        opens_old = np.append(True, old[1:] != old[:-1])
        opens = np.append(True, key[1:] != key[:-1])
        shift = place[opens] - place[opens_old][np.cumsum(opens_old)[opens] - 1]
        rank = rank.copy()
        rank[active] = old + shift[np.cumsum(opens) - 1]
        levels.append(rank)
        active = active[~(opens & np.append(opens[1:], True))]
        step *= 2
    return levels
