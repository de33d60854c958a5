"""Stretches of a text in which the same few words come again and again.

A dictionary of basic factors names every stretch of 1, 2, 4, 8, ... words, so
that equal stretches have equal names; a name is made from those of its two
halves.  Where a stretch comes again after at most twice its own length, and
once more after the same distance, that distance may be a period.  It is
extended word by word to the whole run and kept if the run is long enough.

A run of period ``q`` and at least ``4 q`` words holds three such occurrences
of each stretch of ``q`` to ``2 q`` words, one period apart, so none is missed."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.common import releasing_memory
from feedsmith.llm.textbytes import hashed_ranges, running_sums, slices, text_bytes, word_ranges

#: Fewest words of a run, and how often its period must fit in.
LEAST_WORDS, LEAST_PERIODS = 6, 4
FOUND = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_RUN = pa.struct([(x, pa.int64()) for x in ("start", "length", "period")])


def _named(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each value, the same for equal ones, and which values
    occur three times at least."""
    _, name, count = np.unique(values, return_inverse=True, return_counts=True)
    return name, count[name] > 2


def proposed_periods(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods that the factors of each length propose."""
    n, length = len(words), 1
    name, often = _named(words)
    at, name = np.flatnonzero(often), name[often]
    while len(at):
        order = np.argsort(name, kind="stable")
        same = name[order[1:]] == name[order[:-1]]
        ahead = np.zeros(n, np.int64)  # words to the next occurrence
        ahead[at[order[:-1][same]]] = np.diff(at[order])[same]
        gap = ahead[at]
        even = (gap > 0) & (gap <= 2 * length)
        even[even] = ahead[at[even] + gap[even]] == gap[even]
        place, period = at[even], gap[even]
        # Neighbours with the same period belong to one run.
        first = np.ones(len(place), bool)
        first[1:] = (np.diff(place) > 1) | (np.diff(period) != 0)
        yield place[first], period[first]

        # Only what occurs often can be half of a longer factor that does.
        whole = np.full(n + length, -1, np.int64)
        whole[at] = name
        right = whole[at + length]
        at, name, right = at[right >= 0], name[right >= 0], right[right >= 0]
        name, often = _named(name * (n + 1) + right)
        at, name, length = at[often], name[often], 2 * length


def _equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many first elements of ``a`` and ``b`` (as long) are equal."""
    done, step = 0, 16
    while done < len(a):
        differ = np.flatnonzero(a[done : done + step] != b[done : done + step])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, 2 * step
    return len(a)


def find_runs(words: np.ndarray) -> np.ndarray:
    """Start, length and period of every run of ``words``, in that order."""
    runs, reached = [], {}  # by period, the stretches already seen, in order
    for places, periods in proposed_periods(words):
        for place, period in zip(places.tolist(), periods.tolist()):
            seen = reached.setdefault(period, [])
            before = bisect_right(seen, (place, len(words)))
            if before and place < seen[before - 1][1]:
                continue
            end = place + period + _equal_ahead(words[place:-period], words[place + period :])
            start = place - _equal_ahead(words[:place][::-1], words[period : place + period][::-1])
            seen.insert(before, (start, end - period))
            if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
                runs.append((start, end - start, period))
    found = np.array(runs, np.int64).reshape(-1, 3)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapsed(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, ends = text_bytes(batch.column(1))
    starts, stops = word_ranges(data, ends)
    first = np.searchsorted(starts, ends)  # of each text, and the number of all
    counts = np.diff(first)
    # Texts lie one after another, parted by words that occur nowhere else.
    text = np.repeat(np.arange(len(counts)), counts)
    joined = np.arange(len(starts)) + text
    words = np.zeros(len(starts) + len(counts), np.int64)
    words[joined] = np.unique(hashed_ranges(running_sums(data), starts, stops), return_inverse=True)[1]
    parting = first[1:] + np.arange(len(counts))
    words[parting] = -1 - np.arange(len(counts))
    runs = find_runs(words)
    of = np.searchsorted(parting, runs[:, 0])
    start = runs[:, 0] - of  # without the parting words

    # Words that repeat the first period of a run go.
    gone = np.zeros(len(starts) + 1, np.int64)
    np.add.at(gone, start + runs[:, 2], 1)
    np.add.at(gone, start + runs[:, 1], -1)
    kept = np.flatnonzero(gone.cumsum()[:-1] == 0)
    follows = np.zeros(len(kept), np.int64)  # a space, unless the text ends
    follows[:-1] = text[kept[1:]] == text[kept[:-1]]
    size = stops[kept] - starts[kept] + follows
    place = size.cumsum() - size
    out = np.full(int(size.sum()), 32, np.uint8)
    taken = np.repeat(starts[kept] - place, size) + np.arange(len(out))
    letters = np.ones(len(out), bool)
    letters[(place + size - 1)[follows > 0]] = False
    out[letters] = data[taken[letters]]
    offsets = np.append(place, len(out))[np.searchsorted(kept, first)]
    texts = pa.Array.from_buffers(pa.large_string(), len(counts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)])
    fields = [pa.array(x) for x in (start - first[of], runs[:, 1], runs[:, 2])]
    listed = pa.ListArray.from_arrays(
        np.searchsorted(of, np.arange(len(counts) + 1)).astype(np.int32), pa.StructArray.from_arrays(fields, fields=list(_RUN))
    )
    return pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts), listed, texts.cast(pa.string())], names=["doc_id", "n_words", "runs", "collapsed"])


@releasing_memory
def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, 1):
            yield _collapsed(part)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, runs and collapsed.

    A run is a stretch of at least six consecutive words in which words
    ``period`` apart are identical, four periods long or more, that no word
    beside it continues.  ``runs`` holds start (words before it), length and
    smallest period of each, by start and period.  ``collapsed`` is the text
    with each run cut to its first period, and one space between words.

    Words are what white space (ASCII) parts.  A NULL or empty text has no words, no
    runs and an empty ``collapsed``; repeated rows get equal results; an empty
    table gives an empty one.  Other columns are ignored."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(_search, FOUND)
