"""A uniform shuffle of a table into shards of exactly equal size.

How many rows every input partition sends to every shard is drawn first, as
one matrix with the right row and column sums: the counts that a uniform
shuffle of all rows would give.  After that each partition deals out its own
rows by a pseudorandom permutation, and each shard orders what it receives by
another one.  No row needs to know of any other, so nothing is sorted and no
shard passes through one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.common import other_columns, stored
from feedsmith.llm.permutation import permuted

#: Rows of a shard that one output task handles.
ROWS_PER_TASK = 1_000_000
#: The largest population that numpy's own sampler takes.
SAMPLER_LIMIT = 10**9


def draw_counts(rng: np.random.Generator, colours: np.ndarray, n: int) -> np.ndarray:
    """How many of each colour are among ``n`` items drawn without
    replacement.

    Large populations are drawn by independent coin flips first; what the
    flips took too many or too few is drawn back or in addition, which leaves
    the distribution exact."""
    if n == 0:
        return np.zeros_like(colours)
    total = int(colours.sum())
    if total < SAMPLER_LIMIT:
        return rng.multivariate_hypergeometric(colours, n, method="marginals")
    taken = rng.binomial(colours, n / total)
    missing = n - int(taken.sum())
    if missing >= 0:
        return taken + draw_counts(rng, colours - taken, missing)
    return taken - draw_counts(rng, taken, -missing)


def communication_matrix(rows: list[int], n_shards: int, seed: int) -> np.ndarray:
    """Rows that each partition (first axis) sends to each shard."""
    rng, total = np.random.default_rng(seed), sum(rows)
    room = np.array([total // n_shards + (i < total % n_shards) for i in range(n_shards)], np.int64)
    counts = np.zeros((len(rows), n_shards), np.int64)
    for i, n in enumerate(rows):
        counts[i] = draw_counts(rng, room, n)
        room = room - counts[i]
    return counts


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (position in
    the shard, gapless from 0); shard sizes differ by one row at most.

    The driver holds ``n_shards`` counts per input partition.  Repeated rows
    are dealt out one by one, NULLs in any column do not matter, and input
    columns named ``shard`` or ``slot`` are replaced.  An empty table gives an
    empty result."""
    spark = df.sparkSession
    rows = stored(
        df.select(
            F.struct("*").alias("row"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("position"),
        ),
        "shard-rows",
    )
    parts = sorted(rows.groupBy("part").count().collect())
    counts = communication_matrix([n for _, n in parts], n_shards, seed)
    sizes = counts.sum(axis=0)
    before = counts.cumsum(axis=0) - counts
    plan = spark.createDataFrame(
        [
            (int(part), int(n), np.cumsum(counts[i]).tolist(), (before[i] - np.cumsum(counts[i]) + counts[i]).tolist())
            for i, (part, n) in enumerate(parts)
        ],
        "to_part int, part_rows long, upto array<long>, shift array<long>",
    )
    dealt = (
        rows.join(plan, F.col("part") == F.col("to_part"))
        .withColumn("rank", permuted("position", "part_rows", F.xxhash64(F.lit(seed), "part")))
        .withColumn("shard", F.size(F.filter("upto", lambda end: end <= F.col("rank"))))
        .withColumn("arrival", F.col("rank") + F.get("shift", "shard"))
        .withColumn("shard_rows", F.get(F.array(*[F.lit(int(n)) for n in sizes]).cast("array<long>"), "shard"))
        .withColumn("slot", permuted("arrival", "shard_rows", F.xxhash64(F.lit(seed), F.lit("shard"), "shard")))
    )
    return (
        dealt.select(*[F.col("row")[c].alias(c) for c in other_columns(df, ["shard", "slot"])], "shard", "slot")
        .repartition("shard", F.floor(F.col("slot") / ROWS_PER_TASK))
        .sortWithinPartitions("shard", "slot")
    )
