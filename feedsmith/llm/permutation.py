"""Pseudorandom permutations of index ranges, computed without any table.

A keyed Feistel network permutes the smallest power of four that holds the
range; results outside the range are fed back in until they fall inside,
which keeps the map one-to-one on the range itself."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

ROUNDS = 6


def _mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of ``x`` (64 bits)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(index, size, key) -> np.ndarray:
    """Where each ``index`` of ``range(size)`` goes in the permutation that
    ``key`` names.  The arguments broadcast; sizes stay below 2**52."""
    index, size, key = (np.array(x, np.int64).astype(np.uint64) for x in np.broadcast_arrays(index, size, key))
    half = (np.maximum(np.frexp((size - np.uint64(1)).astype(np.float64))[1], 1).astype(np.uint64) + np.uint64(1)) // np.uint64(2)
    mask = (np.uint64(1) << half) - np.uint64(1)
    key = _mixed(key + np.uint64(0x9E3779B97F4A7C15))
    todo = np.arange(len(index))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo]
        left, right = index[todo] >> h, index[todo] & m
        for step in range(ROUNDS):
            left, right = right, left ^ (_mixed(right + k * np.uint64(2 * step + 3)) & m)
        index[todo] = (left << h) | right
        todo = todo[index[todo] >= size[todo]]
    return index.astype(np.int64)


@F.pandas_udf(LongType())
def permuted(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
    """:func:`permute` as a column expression."""
    return pd.Series(permute(index.to_numpy(), size.to_numpy(), key.to_numpy()))
