"""Compression of token ids by an adaptive range coder.

Every id is predicted three ways: as the one that lately followed the two ids
before it (order 2), as the one that lately followed the id before it (order 1),
and by how often ids of its kind have occurred (order 0).  How much each
prediction counts is learned as well, from how often it was right when it had
been right as often as now.  The mixed prediction drives an asymmetric numeral
system, a range coder that decodes without divisions.

Blocks start from nothing and are coded independently of each other, so each
can be read alone.  That also allows to code many blocks side by side, one id
of each at a time, with array operations.  What is likely is worked out anew
after some of the ids only, most often at the start of a block."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np

#: Ids of a block.
BLOCK = 2048
#: Places of each table that tells which id followed.
SLOTS = 512
#: Ids are below this.
ID_LIMIT = 1 << 22
#: Ids after which the likelihoods are worked out anew.
RENEWED = (16, 48, 112, 240, 400, 640, 1024)
#: Likelihoods are shares of two to this power.
SCALE = 11
#: Combinations of how sure order 2 and order 1 are.
CASES = 4
#: Steps whose array operations are done at once, few enough for the processor's cache.
STEPS = 16

# A symbol says that order 2 was right (0), order 1 was (1), or the id's kind (from 2).
_KIND = np.arange(-2, 81)
_WIDTH = np.maximum(_KIND, 0) >> 2
_FIRST = np.where(_KIND < 0, 0, (4 + _KIND % 4 << _WIDTH) - 4)
_WIDTH = _WIDTH.astype(np.uint64)
_INNER = (np.uint64(1) << _WIDTH) - np.uint64(1)
_SCALE, _WORD, _LEAST = np.uint64(SCALE), np.uint64(32), np.uint64(1 << 31)


def kinds(ids: np.ndarray) -> np.ndarray:
    """The kind of each id, which is its size: four kinds between a power of
    two and the next, as in the upper bits of a floating-point number."""
    return ((ids + 4).astype(np.float32).view(np.int32) >> 21) - 516


def _stages(length: int) -> list[tuple[int, int]]:
    """Spans of a block within which the likelihoods stay the same."""
    ends = [x for x in RENEWED if x < length] + [length]
    return list(zip([0, *ends], ends))


class Followers:
    """Which ids followed which in each of ``n`` blocks.

    An entry is four times the id, plus how sure it is: 0 for none yet, 1 for
    one seen, up to 3 for one that was right time and again."""

    _SURER = np.array([1, 2, 3, 3, 1], np.int32)

    def __init__(self, n: int):
        # Blocks lie side by side, as the same few ids are frequent in most.
        self.n, self.table = n, np.zeros(2 * SLOTS * n, np.int32)
        self.base = np.concatenate([np.arange(n), np.arange(n) + SLOTS * n])
        self.at, self.slot, self.last = self.base.copy(), np.zeros((2, n), np.int32), np.zeros(n, np.int32)

    def expected(self) -> np.ndarray:
        """The entries of order 2 and order 1 for the next id."""
        return self.table.take(self.at, mode="clip").reshape(2, -1)

    def learn(self, expected: np.ndarray, ids: np.ndarray) -> None:
        """Take note of the ids that came."""
        new = ids << 2
        change = expected ^ new  # below 4 where the entry was right
        entry = self._SURER.take(np.minimum(change, 4), mode="clip") | new
        np.copyto(entry, expected - 1, where=(change > 3) & (expected & 3 > 1))
        self.table[self.at] = entry.reshape(-1)
        np.multiply(ids, 37, out=self.slot[0])
        self.slot[0] += self.last
        self.slot[1] = ids
        self.slot &= SLOTS - 1
        np.multiply(self.slot.reshape(-1), self.n, out=self.at)
        self.at += self.base
        self.last = ids


class Likelihoods:
    """How likely each symbol is in each of ``n`` blocks and each case."""

    def __init__(self, n: int, n_kinds: int):
        self.seen = np.zeros((n, CASES, n_kinds + 2), np.int64)
        self.symbols = np.tile(np.arange(n_kinds + 2, dtype=np.uint8), n * CASES)
        self.rows = np.arange(n) * CASES

    def row(self, expected: np.ndarray) -> np.ndarray:
        """Block and case, for entries of order 2 and order 1."""
        return self.rows + ((expected[..., 0, :] & 2) + (expected[..., 1, :] >> 1 & 1))

    def learn(self, places: np.ndarray) -> None:
        """Take note of symbols, given as places in the flat table."""
        self.seen += np.bincount(places.ravel(), minlength=self.seen.size).reshape(self.seen.shape)

    def shares(self) -> tuple[np.ndarray, np.ndarray]:
        """The size of each symbol's share, at least 1, and where it begins."""
        kind = 4 * self.seen[:, :, 2:].sum(axis=1) + 1
        total = kind.sum(axis=1)[:, None]
        right, wrong = 2 * self.seen[:, :, :2] + 1, 2 * self.seen[:, :, 2:].sum(axis=2) + 2
        whole, room = (right.sum(axis=2) + wrong) * total, (1 << SCALE) - self.seen.shape[2]
        size = np.empty(self.seen.shape, np.int64)
        size[:, :, :2] = right * (total * room)[:, :, None] // whole[:, :, None]
        np.multiply(kind[:, None], ((wrong * room << 20) // whole)[:, :, None], out=size[:, :, 2:])
        size[:, :, 2:] >>= 20
        size += 1
        size = size.reshape(-1, size.shape[2])
        size[np.arange(len(size)), size.argmax(axis=1)] += (1 << SCALE) - size.sum(axis=1)
        return size.reshape(-1), (size.cumsum(axis=1) - size).reshape(-1)


def encode_blocks(ids: np.ndarray, block: int = BLOCK) -> list[tuple[int, int, int, bytes]]:
    """``ids`` cut into blocks: of each its length, its number of kinds, its
    checksum and its code."""
    if not len(ids):
        return []
    if ids.max() >= ID_LIMIT:
        raise ValueError(f"token ids must be below {ID_LIMIT}")
    n, length = -(-len(ids) // block), min(len(ids), block)
    padded = np.zeros((n, length), np.int32)
    padded.reshape(-1)[: len(ids)] = ids
    lengths = np.full(n, length)
    lengths[-1] = len(ids) - (n - 1) * length
    n_kinds = int(kinds(padded.max()[None])[0]) + 1
    followers, likely = Followers(n), Likelihoods(n, n_kinds)
    x, places, shares = np.ascontiguousarray(padded.T), np.empty((length, n), np.int32), []
    for start, end in _stages(length):
        shares.append(likely.shares())
        for part in _parts(start, end):
            expected = np.empty((part.stop - part.start, 2, n), np.int32)
            for entries, came in zip(expected, x[part]):
                entries[:] = followers.expected()
                followers.learn(entries, came)
            symbol = kinds(x[part]) + 2
            symbol[expected[:, 1] >> 2 == x[part]] = 1
            symbol[expected[:, 0] >> 2 == x[part]] = 0
            places[part] = likely.row(expected) * (n_kinds + 2) + symbol
        likely.learn(places[start:end])

    # What is coded last is decoded first.
    state, words, full = np.full(n, _LEAST), np.zeros((length, n), "<u4"), np.zeros((length, n), bool)
    for (start, end), (size, first) in zip(reversed(_stages(length)), reversed(shares)):
        for part in reversed(list(_parts(start, end))):
            place = places[part].astype(np.int64)
            symbol, share = likely.symbols.take(place, mode="clip").astype(np.int64), size.take(place, mode="clip").view(np.uint64)
            width = _WIDTH.take(symbol, mode="clip")
            limit, grown = share << np.uint64(63 - SCALE) - width, (np.uint64(1) << width + _SCALE) - share
            inner = (x[part] - _FIRST.take(symbol, mode="clip")).view(np.uint64) & _INNER.take(symbol, mode="clip")
            rest = (inner << _SCALE) + first.take(place, mode="clip").view(np.uint64)
            for t in range(part.stop - part.start - 1, -1, -1):
                m = n if part.start + t < lengths[-1] else n - 1
                now = state[:m]
                words[part.start + t, :m] = now
                over = np.greater_equal(now, limit[t, :m], out=full[part.start + t, :m])
                now >>= over * _WORD
                times = now // share[t, :m]
                now += rest[t, :m]
                now += times * grown[t, :m]
    codes = np.split(words.T[full.T], full.sum(axis=0).cumsum()[:-1])
    return [
        (int(c), n_kinds, crc32(i[:c].astype("<u4").tobytes()), s.tobytes() + w.tobytes())
        for c, i, s, w in zip(lengths, padded, state.astype("<u8"), codes)
    ]


def _parts(start: int, end: int) -> Iterator[slice]:
    return (slice(i, min(i + STEPS, end)) for i in range(start, end, STEPS))


def decode_blocks(blocks: list[tuple[int, int, int, bytes]]) -> np.ndarray:
    """The ids of blocks as :func:`encode_blocks` gives them, one after
    another.  Raises ValueError where a checksum doesn't fit."""
    if not blocks:
        return np.zeros(0, "<u4")
    n, n_kinds = len(blocks), blocks[0][1]
    if any(b[1] != n_kinds for b in blocks):
        return np.concatenate([decode_blocks([b]) for b in blocks])
    length = max(b[0] for b in blocks)
    words = np.frombuffer(b"".join(b[3] for b in blocks), "<u4")
    read = np.cumsum([0] + [len(b[3]) // 4 for b in blocks[:-1]])
    state = words.take(read, mode="clip") | words.take(read + 1, mode="clip").astype(np.uint64) << _WORD
    read += 2
    followers, likely = Followers(n), Likelihoods(n, n_kinds)
    out, places = np.empty((length, n), np.int32), np.empty((length, n), np.int64)
    # Shorter blocks go on past their end; what they give there is cut off.
    for start, end in _stages(length):
        size, first = likely.shares()
        symbols, shares = np.repeat(likely.symbols, size), (size << 16 | first).view(np.uint64)
        for x, place in zip(out[start:end], places[start:end]):
            expected = followers.expected()
            row, part = likely.row(expected), state & np.uint64((1 << SCALE) - 1)
            symbol = symbols.take((row << SCALE) + part.view(np.int64), mode="clip").astype(np.int64)
            np.add(row * (n_kinds + 2), symbol, out=place)
            share = shares.take(place, mode="clip")
            state >>= _SCALE
            inner = state & _INNER.take(symbol, mode="clip")
            state >>= _WIDTH.take(symbol, mode="clip")
            state *= share >> np.uint64(16)
            state += part
            state -= share & np.uint64(0xFFFF)
            short = state < _LEAST
            np.copyto(state, state << _WORD | words.take(read, mode="clip"), where=short)
            read += short
            np.add(_FIRST.take(symbol, mode="clip"), inner.view(np.int64), out=x, casting="unsafe")
            for order in (0, 1):
                np.copyto(x, expected[order] >> 2, where=symbol == order)
            followers.learn(expected, x)
        likely.learn(places[start:end])
    ids = [x[: b[0]].astype("<u4") for x, b in zip(np.ascontiguousarray(out.T), blocks)]
    if any(crc32(x.tobytes()) != b[2] for x, b in zip(ids, blocks)):
        raise ValueError("a block of token ids is damaged")
    return np.concatenate(ids)
