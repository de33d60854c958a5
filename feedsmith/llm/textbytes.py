"""Words of Arrow text columns, hashed for a whole batch at a time.

The UTF-8 bytes of a column lie one after another in one buffer, so words can
be found and hashed with a few array operations instead of one string object
per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
#: Bytes of text handled at a time (one text at least).
SLICE = 1 << 18

_values = np.random.default_rng(20).integers(1, 2**64 - 1, 256, np.uint64)
_lower = _values.copy()
_lower[65:91] = _lower[97:123]
_blank = np.zeros(256, bool)
_blank[[9, 10, 11, 12, 13, 32]] = True
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of ``x`` (64 bits)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25)
    return x ^ (x >> np.uint64(32))


def powers(n: int, sign: int = 1) -> np.ndarray:
    """The first ``n`` powers of the odd base, or of its inverse, modulo
    2**64."""
    if len(_powers[sign]) < n:
        base = np.uint64(BASE if sign > 0 else pow(BASE, -1, 1 << 64))
        _powers[sign] = np.concatenate([np.ones(1, np.uint64), np.full(n + (n >> 2), base)]).cumprod(dtype=np.uint64)
    return _powers[sign][:n]


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums of which any two give the hash of the bytes between them."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_values[data] * powers(len(data)), dtype=np.uint64)])


def hashed_ranges(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes in each range; ``sums``: see :func:`running_sums`."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums), -1)[starts])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (none for NULL) and where each text ends, with a
    leading 0."""
    column = column.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def slices(batch: pa.RecordBatch, column: int, size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """``batch`` cut so that each part has about ``size`` bytes in
    ``column``."""
    _, ends = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + size, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def _begins(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes are blank and which begin a word."""
    blank = _blank[data]
    begins = ~blank
    begins[1:] &= blank[:-1]
    inner = ends[1:-1]
    inner = inner[inner < len(data)]
    begins[inner] = ~blank[inner]
    return blank, begins


def word_ranges(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word, and the one after its last; ``ends``: where
    each text ends, as :func:`text_bytes` gives it."""
    blank, begins = _begins(data, ends)
    starts = np.flatnonzero(begins)
    breaks = np.flatnonzero(np.append(blank | begins, True))
    return starts, breaks[np.searchsorted(breaks, starts, "right")]


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, A-Z read as a-z, and the number of words of each
    text."""
    data, ends = text_bytes(column)
    blank, begins = _begins(data, ends)
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(column), np.int64)
    # Blanks add nothing, so a word's sum may run on to the next word.
    terms = _lower[data] * powers(len(data))
    terms[blank] = 0
    sums = np.add.reduceat(terms, starts)
    counts = np.diff(np.searchsorted(starts, ends))
    return mixed(sums * powers(len(data), -1)[starts]), counts
