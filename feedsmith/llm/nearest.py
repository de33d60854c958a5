"""Approximate nearest neighbours over balanced posting lists.

Centroids are fitted to a bounded sample, by halving it again and again, so
that lists come out about equally long.  Every vector goes to its nearest
centroid's list, and also to those of others that are almost as near, since
neighbours of a vector at a boundary lie on both sides.  Centroids are found
by a walk over a graph of their neighbours that every task holds in memory.  A
query reads the lists whose centroids are near in relation to the nearest one.
Long lists are searched in parts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedsmith.llm.common import stored

#: Vectors that one task compares with the queries of a list.
PART_ROWS = 4000


class CentroidGraph:
    """Centroids on the unit sphere, each linked with its nearest ones."""

    def __init__(self, centroids: np.ndarray, links: int = 16, seed: int = 0):
        self.centroids = centroids
        n, rng = len(centroids), np.random.default_rng(seed)
        near = np.empty((n, min(links, n)), np.int64)
        for i in range(0, n, 1024):
            near[i : i + 1024] = np.argsort(-(centroids[i : i + 1024] @ centroids.T), axis=1)[:, : near.shape[1]]
        # A few random links join far regions.
        self.links = np.concatenate([near, rng.integers(0, n, (n, min(4, n)))], axis=1)
        self.entries = rng.permutation(n)[: min(n, 32)]

    def search(self, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """For each vector the ``k`` nearest centroids that the walk finds and
        their squared distances, nearest first (fewer: repeated)."""
        k, rows = min(k, len(self.centroids)), np.arange(len(vectors))[:, None]
        width = min(max(2 * k, 24), len(self.centroids))
        seen = np.zeros((len(vectors), len(self.centroids)), bool)
        scores = vectors @ self.centroids[self.entries].T
        order = np.argsort(-scores, axis=1)[:, :width]
        beam, scores = self.entries[order], np.take_along_axis(scores, order, 1)
        seen[:, self.entries] = True
        fresh = np.ones(beam.shape, bool)
        while fresh.any():
            # The best node that has not been left yet leads on.
            at = np.where(fresh, scores, -np.inf).argmax(axis=1)[:, None]
            live = np.take_along_axis(fresh, at, 1)
            np.put_along_axis(fresh, at, False, 1)
            nodes = self.links[np.take_along_axis(beam, at, 1)[:, 0]]
            found = np.einsum("id,ijd->ij", vectors, self.centroids[nodes])
            found[seen[rows, nodes] | ~live] = -np.inf
            seen[rows, nodes] = True
            ranked = np.sort(nodes, axis=1)
            if (ranked[:, 1:] == ranked[:, :-1]).any():
                twice = np.triu(nodes[:, None, :] == nodes[:, :, None], 1).any(axis=1)
                found[twice] = -np.inf
            beam, scores = np.concatenate([beam, nodes], 1), np.concatenate([scores, found], 1)
            fresh = np.concatenate([fresh, found > -np.inf], 1)
            order = np.argsort(-scores, axis=1, kind="stable")[:, :width]
            beam, scores, fresh = (np.take_along_axis(x, order, 1) for x in (beam, scores, fresh))
        beam, scores = beam[:, :k], scores[:, :k]
        beam = np.where(np.isfinite(scores), beam, beam[:, :1])
        return beam, 2 - 2 * np.where(np.isfinite(scores), scores, scores[:, :1])


def balanced_centroids(sample: np.ndarray, list_rows: int, seed: int = 0) -> np.ndarray:
    """Means of equal parts of ``sample`` with at most ``list_rows`` rows,
    each halved across its longest direction."""
    rng, open_, done = np.random.default_rng(seed), [sample], []
    while open_:
        rows = open_.pop()
        if len(rows) <= list_rows:
            done.append(rows.mean(axis=0))
            continue
        away = rows - rows.mean(axis=0)
        axis = rng.standard_normal(rows.shape[1])
        for _ in range(8):
            axis = away.T @ (away @ axis)
            axis /= max(np.linalg.norm(axis), 1e-300)
        order = np.argsort(away @ axis, kind="stable")
        open_ += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    out = np.array(done)
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return np.unique(out / np.where(length > 0, length, 1), axis=0).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows at length 1; scaled first, so that no square over- or underflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    sample_rows: int = 20_000,
    list_rows: int = 64,
    replicas: int = 2,
    replica_ratio: float = 1.05,
    probes: int = 160,
    probe_ratio: float = 4.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest other vectors found for each query: query_id, rank
    (from 1), vec_id, score (cosine, double precision); ties go to the smaller
    id.

    ``sample_rows`` vectors are used to fit centroids, one per ``list_rows`` of
    them; all vectors are indexed.  A vector is listed under up to
    ``replicas`` centroids within ``replica_ratio`` of its smallest squared
    distance; a query reads up to ``probes`` lists within ``probe_ratio``.
    Queries that find fewer than ``k`` that way are compared with all lists.

    Vectors that are NULL or zero, or hold NULLs or non-finite numbers, take
    no part, nor do those of another length than most, nor rows without an id.
    Rows that repeat an id and its vector count once."""
    numbers = F.col(vector_col).cast("array<double>")
    usable = (
        vectors.select(F.col(id_col).cast("long").alias("vec_id"), numbers.alias("v"), is_query.alias("is_query"))
        .where(F.col("v").isNotNull() & F.col("vec_id").isNotNull())
        .where(F.forall("v", lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False))) & F.exists("v", lambda x: x != 0))
    )
    sizes = usable.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    spark = vectors.sparkSession
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("v") == sizes["size"])
    sample = usable.select("v").where(F.rand(7) < min(1.0, 1.2 * sample_rows / sizes["count"])).limit(sample_rows)
    rows = np.array([r[0] for r in sample.collect()], np.float64).reshape(-1, sizes["size"])
    graph = CentroidGraph(balanced_centroids(_unit(rows) if len(rows) else np.ones((1, sizes["size"])), list_rows))

    def lists(most: int, ratio: float):
        @F.pandas_udf("array<int>")
        def near(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                out = []
                for i in range(0, len(batch), 1000):
                    found, far = graph.search(_unit(np.stack(batch.iloc[i : i + 1000].to_numpy())).astype(np.float32), most)
                    use = far <= ratio * np.maximum(far[:, :1], 1e-6)
                    out += [np.unique(f[u]) for f, u in zip(found, use)]
                yield pd.Series(out)

        return near

    listed = stored(usable.select("vec_id", "v", F.explode(lists(replicas, replica_ratio)("v")).alias("list")), "posting-lists")
    parts = listed.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"))
    postings = listed.join(parts, "list").select("list", F.pmod(F.xxhash64("vec_id"), "parts").alias("part"), "vec_id", "v")
    each_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    queries = usable.where("is_query").select("vec_id", "v")

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if asked.empty or held.empty:
            return pd.DataFrame(columns=columns).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})
        held = held.sort_values("vec_id")
        (ids, first), rows, out = np.unique(held["vec_id"].to_numpy(), return_index=True), _unit(np.stack(held["v"].to_numpy())), []
        for i in range(0, len(asked), 256):
            some = asked.iloc[i : i + 256]
            # Summed row by row, so that equal vectors get equal scores anywhere.
            scores = np.einsum("qd,nd->qn", _unit(np.stack(some["v"].to_numpy())), rows)
            if len(ids) < len(rows):
                # Repeated rows take one place together.
                scores = np.maximum.reduceat(scores, first, axis=1)
            scores[some["vec_id"].to_numpy()[:, None] == ids] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
            for q, row, b in zip(some["vec_id"], scores, best):
                out += [(q, ids[j], row[j]) for j in b if np.isfinite(row[j])]
        return pd.DataFrame(out, columns=columns)

    def search(asked: DataFrame) -> DataFrame:
        """``asked``: queries with the list and part they read."""
        found = asked.groupBy("list", "part").cogroup(postings.groupBy("list", "part")).applyInPandas(
            compare, "query_id long, vec_id long, score double"
        )
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    probed = queries.select("vec_id", "v", F.explode(lists(probes, probe_ratio)("v")).alias("list"))
    found = stored(search(probed.join(parts, "list").select("vec_id", "v", "list", each_part)), "neighbours")
    enough = found.groupBy("query_id").count().where(F.col("count") >= k)
    short = queries.join(enough, F.col("vec_id") == F.col("query_id"), "left_anti")
    if short.isEmpty():
        return found
    everywhere = parts.select("list", each_part).agg(F.collect_list(F.struct("list", "part")).alias("all"))
    asked = short.withColumn("one", F.lit(1)).join(everywhere.withColumn("one", F.lit(1)), "one").select("vec_id", "v", F.inline("all"))
    return found.join(enough, "query_id", "left_semi").unionByName(search(asked))
