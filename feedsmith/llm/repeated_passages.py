"""Removes passages that occur earlier in the corpus, exact to the byte.

Sorting every suffix of a large corpus would move each byte a hundred times,
and almost all suffixes are alone.  So the suffixes are divided first.  Each
stretch of ``DEPTH`` bytes is known by the short string in it that has the
smallest hash, which is the same wherever the stretch occurs; neighbouring
stretches mostly share it and form a run.

1. Runs whose hash occurs once hold nothing repeated.
2. A run that equals an earlier one as a whole is repeated as a whole.
3. The bytes of the runs that remain are gathered by hash, and all suffixes in
   them sorted (:mod:`feedsmith.llm.suffix_order`).  Of suffixes that share
   their first ``DEPTH`` bytes, the earliest in the corpus stays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.common import releasing_memory, stored
from feedsmith.llm.suffix_order import DEPTH, equal_suffixes
from feedsmith.llm.textbytes import hashed_ranges, running_sums, slices, text_bytes

#: Length of the hashed strings.
SEED = 32
#: Runs that one task sorts together, and runs with one hash from which on
#: their stretches are dealt out one by one.
RUNS_PER_TASK = 20_000
COMMON = 20_000


def runs_of(texts: pa.Array) -> dict[str, np.ndarray]:
    """Runs of stretches with the same string of smallest hash: text number, hash,
    content (a hash of all its bytes), start and number of stretches."""
    data, ends = text_bytes(texts)
    last = len(data) - DEPTH
    if last < 0:
        return {k: np.zeros(0, np.int64) for k in ("text", "hash", "content", "start", "n")}
    sums, every = running_sums(data), np.arange(len(data) - SEED + 1)
    seeds = hashed_ranges(sums, every, every + SEED)
    # Ordered by half of the hash, then by position: the leftmost one counts.
    low = (seeds & np.uint64(0xFFFFFFFF00000000)) | every.astype(np.uint64)
    window, span = DEPTH - SEED + 1, 1
    while 2 * span <= window:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[: last + 1], low[window - span : window - span + last + 1])
    low = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(ends))[: last + 1]
    inside = np.arange(last + 1) + DEPTH <= ends[text + 1]
    new = np.ones(last + 1, bool)
    new[1:] = (low[1:] != low[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(new & inside)
    # A run ends where the next one or the room in its text does.
    following = np.append(np.flatnonzero(new), last + 1)
    stop = np.minimum(following[np.searchsorted(following, start, "right")], ends[text[start] + 1] - DEPTH + 1)
    return {
        "text": text[start], "hash": seeds[low[start]].view(np.int64), "n": stop - start, "start": start - ends[text[start]],
        "content": hashed_ranges(sums, start, stop - 1 + DEPTH).view(np.int64),
    }


@releasing_memory
def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of all texts (columns doc, tie, text).  Of equal runs in a batch
    only the earliest can be the first of all; the others are ``sure``, unless
    they are that same run in a repeated row."""
    for batch in batches:
        parts, seen = [], 0
        for part in slices(batch, 2):
            runs = runs_of(part.column(2))
            parts.append(runs | {"text": runs["text"] + seen})
            seen += part.num_rows
        runs = {k: np.concatenate([p[k] for p in parts]) for k in parts[0]} if parts else {}
        if not runs or not len(runs["text"]):
            continue
        doc, tie = (batch.column(i).to_numpy()[runs["text"]] for i in (0, 1))
        order = np.lexsort((runs["start"], tie, doc, runs["content"], runs["hash"]))
        found = {k: v[order] for k, v in (runs | {"doc": doc, "tie": tie}).items()}
        equal = np.zeros(len(order), bool)
        equal[1:] = (found["hash"][1:] == found["hash"][:-1]) & (found["content"][1:] == found["content"][:-1])
        first = np.maximum.accumulate(np.where(equal, 0, np.arange(len(order))))
        sure = np.any([found[k] != found[k][first] for k in ("doc", "tie", "start")], axis=0)
        found = {k: v[sure | ~equal] for k, v in found.items()}
        sure = sure[sure | ~equal]
        found["key"] = np.where(sure, found["doc"] ^ found["start"], found["hash"])
        columns = [pa.array(found[k]) for k in ("key", "hash", "content", "doc", "tie")]
        columns += [pa.array(found[k].astype(np.int32)) for k in ("start", "n")] + [pa.array(sure)]
        yield pa.RecordBatch.from_arrays(columns, names=["key", "hash", "content", "doc", "tie", "start", "n", "sure"])


def _sort_runs(runs: pd.DataFrame) -> pd.DataFrame:
    """Stretches in ``runs`` (with their ``bytes``) that another one there
    precedes, as ranges of starts."""
    n = runs["n"].to_numpy().astype(np.int64)
    lengths = n + DEPTH - 1
    run = np.repeat(np.arange(len(runs)), n)
    within = np.arange(len(run)) - np.repeat(n.cumsum() - n, n)
    data = np.frombuffer(b"".join(runs["bytes"]), np.uint8)
    which, group = equal_suffixes(data, np.repeat(lengths.cumsum() - lengths, n) + within)
    run, at = run[which], runs["start"].to_numpy()[run[which]] + within[which]
    doc, tie = runs["doc"].to_numpy()[run], runs["tie"].to_numpy()[run]
    order = np.lexsort((at, tie, doc, group))
    later = np.zeros(len(order), bool)
    later[1:] = group[order][1:] == group[order][:-1]
    rows = order[later]
    found = pd.DataFrame({"doc": doc[rows], "tie": tie[rows], "start": at[rows]}).drop_duplicates().sort_values(["doc", "tie", "start"])
    gap = (found.diff() != [0, 0, 1]).any(axis=1).cumsum()
    return found.groupby(gap).agg(doc=("doc", "first"), tie=("tie", "first"), start=("start", "first"), n=("start", "size"))


@releasing_memory
def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns doc_id, text, starts, lengths of the repeated ranges."""
    for batch in batches:
        out = []
        for doc, text, ranges in zip(*(batch.column(i) for i in range(3))):
            data = (text.as_py() or "").encode()
            kept, at, spans = [], 0, 0
            for r in sorted((r["start"], r["start"] + r["n"] - 1 + DEPTH) for r in ranges.as_py() or []):
                if r[0] > at or not spans:
                    kept.append(data[at : r[0]])
                    spans += 1
                at = max(at, r[1])
            kept = b"".join(kept) + data[at:]
            out.append((doc.as_py(), kept, len(data), len(data) - len(kept), spans))
        columns = zip(*out) if out else [[]] * 5
        types = [pa.int64(), pa.binary(), *[pa.int64()] * 3]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"]
        )


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, kept (the bytes that remain, joined),
    n_bytes, n_removed and n_spans (removed runs).

    A byte goes when some 100-byte string that covers it also starts earlier:
    in a document with a smaller id, or before in the same one.  All strings
    are judged on the input.  A NULL text is empty; documents without an id
    come last.  Rows that repeat an id with another text are ordered by a hash
    of the text, rows that repeat both count as one document.  Other columns
    are ignored."""
    spark = docs.sparkSession
    order = F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("doc")
    rows = docs.select(order, F.xxhash64(text_col).alias("tie"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = rows.select("doc", "tie", "text").mapInArrow(
        _find_runs, "key long, hash long, content long, doc long, tie long, start int, n int, sure boolean"
    ).repartition("key")
    several = found.where("NOT sure").groupBy("key").agg(F.count("*").alias("runs")).where("runs > 1").withColumnRenamed("key", "shared")
    repeated = stored(
        found.join(several, F.col("key") == F.col("shared"), "left").where("sure OR runs > 1").drop("key", "shared"), "repeated-runs"
    )

    place = F.struct("doc", "tie", "start")
    open_runs = repeated.where("NOT sure")
    first = open_runs.groupBy("hash", "content").agg(F.min(F.struct("doc", "tie", "start", "n")).alias("first"))
    later = open_runs.join(first, ["hash", "content"]).where(place != F.struct("first.doc", "first.tie", "first.start"))
    marks = repeated.where("sure").select("doc", "tie", "start", "n").unionByName(later.select("doc", "tie", "start", "n"))
    contents = first.groupBy("hash").agg(F.count("*").alias("contents")).where("contents > 1")
    unlike = stored(first.join(contents, "hash").select("hash", "contents", "first.*"), "unlike-runs")

    # The texts are dealt out once, for the sorting and for the cutting.
    texts = rows.repartition("doc", "tie")
    stretches = unlike.where(F.col("contents") > COMMON).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    wanted = unlike.where(F.col("contents") <= COMMON).select("hash", "doc", "tie", "start", "n").unionByName(
        stretches.select(F.lit(None).cast("long").alias("hash"), "doc", "tie", (F.col("start") + F.col("i")).alias("start"), F.lit(1).alias("n"))
    )
    tasks = max(1, -(-unlike.count() // RUNS_PER_TASK))
    piece = F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("n") + DEPTH - 1)
    sorted_runs = (
        wanted.join(texts.select("doc", "tie", "text"), ["doc", "tie"])
        .select("hash", "doc", "tie", "start", "n", piece.alias("bytes")).distinct()
        .withColumn("task", F.pmod(F.coalesce("hash", F.xxhash64("bytes")), F.lit(tasks)))
        .groupBy("task").applyInPandas(_sort_runs, "doc long, tie long, start int, n int")
    )
    ranges = marks.unionByName(sorted_runs).groupBy("doc", "tie").agg(F.collect_list(F.struct("start", "n")).alias("ranges"))
    return texts.join(ranges, ["doc", "tie"], "left").select("doc_id", "text", "ranges").mapInArrow(
        _cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )
