"""Deep-shallow sorting of suffixes, by their first ``DEPTH`` bytes.

A multikey sort, eight bytes to a key, orders suffixes to a shallow depth and
leaves groups that are still equal.  Those mostly share a long prefix, which a
sort by keys would read again and again.  A blind trie reads it once: it finds
where a group's members first part, and branches on that byte alone.  All
tries grow at the same time, one level a pass."""

from __future__ import annotations

import numpy as np

DEPTH = 100
SHALLOW = 24


def _regrouped(group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by group and key, and the new groups' numbers in it."""
    order = np.lexsort((key, group))
    group, key = group[order], key[order]
    new = np.ones(len(order), bool)
    new[1:] = (group[1:] != group[:-1]) | (key[1:] != key[:-1])
    return order, np.cumsum(new)


def _shared(words: np.ndarray, a: np.ndarray, b: np.ndarray, known: int) -> np.ndarray:
    """Bytes that suffixes ``a`` and ``b`` share at their start, up to
    ``DEPTH``; ``known`` of them (a multiple of 8) are sure."""
    shared = np.full(len(a), DEPTH)
    todo = np.arange(len(a))
    for depth in range(known, DEPTH, 8):
        differ = words[a[todo] + depth].astype(np.uint64) ^ words[b[todo] + depth].astype(np.uint64)
        parted = differ > 0
        x, at = differ[parted], todo[parted]
        same = sum((x < np.uint64(1 << bits)).astype(np.int64) for bits in range(8, 64, 8))
        shared[at] = np.minimum(depth + same, DEPTH)
        todo = todo[~parted]
        if not len(todo):
            break
    return shared


def equal_suffixes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes, as positions in ``starts``, that share their first
    ``DEPTH`` bytes with another one, and a group number for each.

    At least ``DEPTH`` bytes must follow every start in ``data``."""
    data = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray((len(data) - 7,), ">u8", data, strides=(1,))
    which, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)

    def keep_tied() -> None:
        nonlocal which, group
        tied = np.zeros(len(group), bool)
        tied[1:] = group[1:] == group[:-1]
        tied[:-1] |= tied[1:].copy()
        which, group = which[tied], group[tied]

    for depth in range(0, SHALLOW, 8):
        order, group = _regrouped(group, words[starts[which] + depth].astype(np.uint64))
        which = which[order]
        keep_tied()

    done: list[tuple[np.ndarray, np.ndarray]] = []
    numbered = 0
    while len(which):
        first = np.ones(len(group), bool)
        first[1:] = group[1:] != group[:-1]
        heads, group = np.flatnonzero(first), np.cumsum(first) - 1
        at = starts[which]
        parting = np.minimum.reduceat(_shared(words, at, at[heads][group], SHALLOW), heads)
        whole = (parting == DEPTH)[group]
        done.append((which[whole], group[whole] + numbered))
        numbered += len(heads)
        which, group, at = which[~whole], group[~whole], at[~whole] + parting[group[~whole]]
        order, group = _regrouped(group, data[at])
        which = which[order]
        keep_tied()
    if not done:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([x for x, _ in done]), np.concatenate([x for _, x in done])
