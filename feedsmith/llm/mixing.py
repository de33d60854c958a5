"""Mixing sources to target weights, block by block.

The words of a source, document after document, are cut into blocks of a
fixed length.  The mix is a list of slots per output shard.  How many slots
of a shard go to each source is a multinomial draw; the slots of a source
then run through its blocks in pseudorandom order, once through all of them
before any comes a second time.  Slots and blocks meet in a join by block
number, so a large source is spread like any other."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedsmith.llm.common import WORD, count_words, releasing_memory, stored
from feedsmith.llm.permutation import permuted

#: Documents whose running word count one task computes.
DOCS_PER_BUCKET = 50_000
#: Slots that one generated row expands to at most.
SLOTS_PER_ROW = 65_536


def water_fill(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """Targets by weight that sum to ``total`` where possible and stay within
    ``most`` times each size; what a full source can't take is shared among
    the others by weight."""
    limit = most * sizes.astype(float)
    targets, open_ = np.zeros(len(sizes)), limit > 0
    while open_.any():
        share = (total - targets[~open_].sum()) * np.where(open_, weights, 0) / weights[open_].sum()
        full = open_ & (share > limit)
        if not full.any():
            targets[open_] = share[open_]
            break
        targets[full] = limit[full]
        open_ &= ~full
    return targets


def slot_counts(quotas: np.ndarray, n_shards: int, seed: int) -> np.ndarray:
    """Slots of each shard (first axis) by source.

    Each shard is a multinomial draw over what is left of the quotas; a source
    drawn more often than it has slots left gives the surplus back for another
    draw.  Column sums equal ``quotas``."""
    rng, left = np.random.default_rng(seed), quotas.astype(np.int64).copy()
    total, counts = int(left.sum()), np.zeros((n_shards, len(quotas)), np.int64)
    for shard in range(n_shards):
        need = total * (shard + 1) // n_shards - total * shard // n_shards
        while need > 0:
            if need == left.sum():
                drawn = left.copy()
            else:
                drawn = np.minimum(rng.multinomial(need, left / left.sum()), left)
            counts[shard] += drawn
            left -= drawn
            need -= int(drawn.sum())
    return counts


def _expanded(df: DataFrame, count: Column, name: str) -> DataFrame:
    """``count`` copies of each row, numbered from 0 in column ``name``."""
    return df.where(count > 0).withColumn(name, F.explode(F.sequence(F.lit(0).cast("long"), count - 1)))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    share: float | None = 1.5,
    most: float = 2.0,
    block_words: int = 128,
    n_shards: int = 64,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    row: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and the pieces of them that make up the mix.

    Sources in code point order, NULL last, take ``weights`` in turn.  The mix
    has ``share`` times the words of all documents, divided by weight; without
    a ``share``, as many as it takes for every source to be taken whole.  No
    source gets more than ``most`` times its own words.

    Returns two tables.  Documents: ``doc_row`` (``row``, or a number), doc_id,
    size (words), source_size, target (words wanted of the source).  Pieces:
    shard, slot, round (0 on the first pass through the source), doc_row,
    start (words of the document before the piece) and length in words.

    A document without words has no piece, and an empty table gives two empty
    ones.  The mix depends on ids, texts and sources alone, not on how the
    rows are stored.  Repeated rows are separate documents.  The driver holds one row per source."""
    spark = docs.sparkSession
    sizes = stored(
        docs.select(
            (F.monotonically_increasing_id() if row is None else row).alias("doc_row"), F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"),
            F.xxhash64(text_col).alias("text_key"),
        ),
        "mix-sizes",
    )
    sources = sizes.groupBy("source").agg(F.sum("size"), F.count("*")).collect()
    sources.sort(key=lambda r: (r[0] is None, str(r[0] or "")))
    words = np.array([r[1] for r in sources], np.int64)
    wanted = np.array([weights[i % len(weights)] for i in range(len(sources))], float)
    if share is None:
        targets = np.minimum(wanted * (words / wanted).max(initial=0), most * words)
    else:
        targets = water_fill(words, wanted, share * float(words.sum()), most)
    blocks = -(-words // block_words)
    quotas = np.where(words > 0, np.rint(targets * blocks / np.maximum(words, 1)), 0).astype(np.int64)
    about = spark.createDataFrame(
        [
            (r[0], i, int(words[i]), float(targets[i]), -(-r[2] // DOCS_PER_BUCKET))
            for i, r in enumerate(sources)
        ],
        "of_source string, source_no int, source_size long, target double, buckets long",
    )
    known = sizes.join(about, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")

    # Words of the source before each document: a running sum within buckets
    # of documents, plus the sum of the buckets before.
    bucketed = known.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_key"), F.col("buckets"))).where("size > 0")
    ahead = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("source_no", "bucket").orderBy("doc_id", "text_key", "doc_row").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        bucketed.groupBy("source_no", "bucket").agg(F.sum("size").alias("bucket_size"))
        .select("source_no", "bucket", F.coalesce(F.sum("bucket_size").over(ahead), F.lit(0)).alias("bucket_start"))
    )
    placed = (
        bucketed.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(offsets, ["source_no", "bucket"])
        .withColumn("first", F.col("bucket_start") + F.col("within"))
    )
    first_block, last_block = (F.floor(x / block_words) for x in (F.col("first"), F.col("first") + F.col("size") - 1))
    start = F.greatest(F.lit(0), F.col("block") * block_words - F.col("first"))
    end = F.least(F.col("size"), (F.col("block") + 1) * block_words - F.col("first"))
    cut = placed.withColumn("block", F.explode(F.sequence(first_block, last_block))).select(
        "source_no", "block", "doc_row", start.alias("start"), (end - start).alias("length")
    )

    counts = slot_counts(quotas, n_shards, seed)
    before = counts.cumsum(axis=0) - counts
    inner = counts.cumsum(axis=1) - counts
    runs = spark.createDataFrame(
        [
            (shard, i, int(before[shard, i]), int(inner[shard, i]), int(counts[shard, i]), int(blocks[i]))
            for shard in range(n_shards) for i in range(len(sources)) if counts[shard, i]
        ],
        "shard int, source_no int, drawn_before long, slot_before long, run long, blocks long",
    )
    chunks = _expanded(runs, F.ceil(F.col("run") / SLOTS_PER_ROW), "chunk").repartition("shard", "source_no", "chunk")
    slots = (
        _expanded(chunks, F.least(F.lit(SLOTS_PER_ROW), F.col("run") - F.col("chunk") * SLOTS_PER_ROW), "k")
        .withColumn("k", F.col("chunk") * SLOTS_PER_ROW + F.col("k"))
        .withColumn("draw", F.col("drawn_before") + F.col("k"))
        .withColumn("round", F.floor(F.col("draw") / F.col("blocks")))
        # Never NULL, or Spark permutes a second time to filter NULLs before the join.
        .withColumn("block", F.coalesce(permuted(F.col("draw") % F.col("blocks"), "blocks", F.xxhash64(F.lit(seed), "source_no", "round")), F.lit(0)))
        .select("source_no", "block", "shard", (F.col("slot_before") + F.col("k")).alias("slot"), "round")
    )
    # Spark takes the slots for as small as the few rows that they come from, and
    # would broadcast them all.
    pieces = slots.hint("merge").join(cut, ["source_no", "block"]).select("shard", "slot", "round", "doc_row", "start", "length")
    return known.select("doc_row", "doc_id", "size", "source_size", "target"), pieces


def words_taken(documents: DataFrame, pieces: DataFrame) -> DataFrame:
    """``documents`` with ``taken``: the words that the mix takes of each,
    repeats counted."""
    taken = pieces.groupBy("doc_row").agg(F.sum("length").alias("taken"))
    return documents.join(taken, "doc_row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))


def excerpt(text: str, first: int, words: int) -> str:
    """``words`` words of ``text`` after the ``first`` ones, with the white
    space between them."""
    found = [m.span() for m in re.finditer(WORD, text)][first : first + words]
    return text[found[0][0] : found[-1][1]] if found else ""


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix as rows of ``docs``, whose text is what the mix takes of the
    document in one pass through its source: all of it, or one row per
    stretch of blocks.  ``options``: see :func:`mix_sources`.

    Documents without words have nothing to take and are left out."""
    numbered = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("doc_row")), "mix-rows")
    used = numbered.select(*[F.col("row")[c].alias(c) for c in (id_col, text_col, source_col)], F.col("doc_row").alias("numbered row"))
    documents, pieces = mix_sources(used, id_col=id_col, text_col=text_col, source_col=source_col, row=F.col("numbered row"), **options)
    order = Window.partitionBy("doc_row", "round").orderBy("start")
    follows = F.col("start") == F.lag(F.col("start") + F.col("length")).over(order)
    stretches = (
        pieces.withColumn("new", F.coalesce((~follows).cast("int"), F.lit(1)))
        .withColumn("stretch", F.sum("new").over(order))
        .groupBy("doc_row", "round", "stretch").agg(F.min("start").alias("start"), F.sum("length").alias("length"))
        .join(documents.select("doc_row", "size"), "doc_row")
    )

    @F.pandas_udf("string")
    @releasing_memory
    def taken(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, starts, lengths, sizes in batches:
            yield pd.Series([t if n == size else excerpt(t, start, n) for t, start, n, size in zip(texts, starts, lengths, sizes)])

    columns = [taken("row." + text_col, "start", "length", "size").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]
    return numbered.join(stretches, "doc_row").select(*columns)
