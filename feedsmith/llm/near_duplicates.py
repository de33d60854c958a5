"""Documents that share most of their word n-grams, grouped by links.

The corpus is a sparse matrix with a row per text and a column per n-gram; the
product of the matrix with itself counts the n-grams that two texts share.
Only few of its cells can reach the wanted similarity, so:

1. Texts with equal n-gram sets become one row.
2. The columns are cut into so many blocks that two similar texts must agree
   on a whole block (they differ in fewer n-grams than there are blocks).
   Texts that agree on a block are candidates.  Unrelated texts often agree on
   one, and more so the more there are; most are told apart by outlines, which
   say how many n-grams lie in each part of the columns.  Only the others are
   multiplied, so that few n-gram sets are moved.
3. Each candidate row is multiplied with the first text of its block.  The
   counts add up over stretches of columns, and a pair is dropped once the
   sizes show that it can no longer reach the bound.  Rows that end up linked
   need no further comparison with each other.
4. Where the other texts of a block still belong to several groups, all rows
   outside the largest group are multiplied with all others, in tiles of
   bounded size.  The first text has met them all and takes no more part, so
   blocks of two texts are done and tie no others together.

Links become groups by connected components.  No pairs within a group of
copies are listed anywhere."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.common import discard, releasing_memory, stored, stored_bytes
from feedsmith.llm.components import connected_components
from feedsmith.llm.textbytes import hashed_words, mixed, slices

#: Ratio between the largest and smallest size in one size class.
CLASS_RATIO = 1.4
#: Up to this many blocks, texts must agree on two of them.
PAIRED_BLOCKS = 12
#: N-grams in a part of an outline, on average and at most.  One byte counts them.
PART = 8
#: Rows on either side of one product.
TILE = 2048
#: Low bits of a key that tell its size class, and all bits of one: keys are most
#: of what is shuffled, and a chance match only costs a comparison.
CLASSES, KEY_BITS = 32, 48
#: Columns are a 64-bit hash; the product runs over this many stretches of them.
STRETCHES = 4
#: Steps that shuffle several times what they read go over larger tables in so
#: many passes, one after another, so that only one pass is on disk at a time.
PASSES = 2
#: Bytes of a table that one pass takes at once.
ONE_PASS = 64 << 20


def ngram_sets(words: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's ``n``-grams, text after text, and
    their numbers.  ``words``: hashed words of all texts, ``counts`` by text.
    Fewer than ``n`` words count as one n-gram."""
    if not len(words):
        return words, counts
    ends = counts.cumsum()
    left = np.repeat(ends, counts) - np.arange(len(words))  # words from here to the end of the text
    whole = np.repeat(np.minimum(counts, n), counts)
    h = mixed(whole.astype(np.uint64))
    for k in range(n):
        h[: len(h) - k] = np.where(whole[: len(h) - k] > k, mixed(h[: len(h) - k] + words[k:]), h[: len(h) - k])
    h = h[left >= whole]
    sizes = np.where(counts > 0, np.maximum(counts - n, 0) + 1, 0)
    stops = sizes.cumsum()
    for start, stop in zip(stops - sizes, stops):
        h[start:stop].sort()
    text = np.repeat(np.arange(len(sizes)), sizes)
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
    return h[new], np.bincount(text[new], minlength=len(sizes))


def _of_class(size_class, keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - KEY_BITS)) // np.uint64(CLASSES) * np.uint64(CLASSES) + np.asarray(size_class % CLASSES, np.uint64)


class Blocks:
    """Blocks of columns on which texts of similar size are compared.

    Sizes are split into classes; a text takes part in its own class and, if
    it can be similar to a text of the next one, there too.  There are more
    blocks than n-grams in which two similar texts of a class can differ, so
    that they agree on one block at least, or on two where blocks are few.  An
    empty block alone says nothing and gives no key.  With more than
    ``PAIRED_BLOCKS`` blocks, texts that agree on nothing else would have to
    differ by all that the similarity allows, with one difference in every
    other block: less than one in 10,000 pairs so close to the limit."""

    def __init__(self, similarity: float):
        self.similarity = similarity

    def count(self, size_class: np.ndarray) -> np.ndarray:
        top = np.floor(CLASS_RATIO ** (size_class + 1.0)) + 1
        differ = (2 * top * (1 - self.similarity) / (1 + self.similarity) + 1e-9).astype(np.int64)
        return np.where(differ + 2 <= PAIRED_BLOCKS, differ + 2, np.maximum(differ, PAIRED_BLOCKS) + 1)

    def keys(self, ngrams: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text numbers and keys.  ``ngrams``: sets of all texts, ``sizes`` by
        text."""
        texts, keys = [], []
        own = np.floor(np.log(np.maximum(sizes, 1)) / np.log(CLASS_RATIO) + 1e-9).astype(np.int64)
        text = np.repeat(np.arange(len(sizes)), sizes)
        value = mixed(ngrams + np.uint64(7))
        for step in (0, 1):
            k = own + step
            part = (sizes > 0) & ((step == 0) | (sizes >= self.similarity * CLASS_RATIO ** k.astype(float) - 1))
            use, n = part[text], self.count(k)
            if not use.any():
                continue
            t, h = text[use], ngrams[use]
            block = ((h >> np.uint64(32)) * n[t].astype(np.uint64)) >> np.uint64(32)
            first = np.ones(len(t), bool)
            first[1:] = (t[1:] != t[:-1]) | (block[1:] != block[:-1])
            at = np.flatnonzero(first)
            sums, t, block = np.add.reduceat(value[use], at), t[at], block[at]
            few = n[t] <= PAIRED_BLOCKS
            texts.append(t[~few])
            keys.append(_of_class(k[t[~few]], mixed(sums[~few] + mixed(block[~few] * np.uint64(1 << 20) + k[t[~few]].astype(np.uint64)))))
            for i in np.flatnonzero(part & (n <= PAIRED_BLOCKS)):
                low, high = np.searchsorted(t, [i, i + 1])
                whole = np.zeros(n[i], np.uint64)
                whole[block[low:high].astype(np.int64)] = sums[low:high]
                whole = mixed(whole + mixed(np.arange(n[i], dtype=np.uint64) * np.uint64(1 << 20) + np.uint64(k[i])))
                a, b = np.triu_indices(n[i], 1)
                texts.append(np.full(len(a), i))
                keys.append(_of_class(k[i], mixed(whole[a] + mixed(whole[b]))))
        if not texts:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        return np.concatenate(texts), np.concatenate(keys)


def packed(ngrams: np.ndarray) -> np.ndarray:
    """The upper 48 bits of each hash, as six bytes: enough to tell the n-grams
    of two texts apart, and a quarter less to shuffle."""
    return np.ascontiguousarray((ngrams >> np.uint64(16)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6])


def unpacked(data: bytes) -> np.ndarray:
    rows = np.zeros((len(data) // 6, 8), np.uint8)
    rows[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return rows.view("<u8").ravel()


def outlines(ngrams: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """How many n-grams of each text lie in each of so many equal parts of the
    columns that there are few in any; the number of parts is a power of two.
    ``ngrams``: sets of all texts, ``sizes`` by text."""
    parts = 1 << np.ceil(np.log2(np.maximum(sizes, PART) / PART)).astype(np.int64)
    ends = parts.cumsum()
    part = ((ngrams >> np.uint64(32)) * np.repeat(parts, sizes).astype(np.uint64)) >> np.uint64(32)
    counts = np.bincount(np.repeat(ends - parts, sizes) + part.astype(np.int64), minlength=parts.sum())
    return [x.tobytes() for x in np.split(counts.astype(np.uint8), ends[:-1])]


def aligned(found: list[bytes]) -> np.ndarray:
    """Outlines as rows of a matrix, with as many parts as the shortest has."""
    n = min(map(len, found))
    return np.stack([np.frombuffer(x, np.uint8).reshape(n, -1).sum(axis=1, dtype=np.int32) for x in found])


def may_link(row: np.ndarray, columns: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the text with outline ``row`` can reach ``similarity`` with each
    of those in ``columns``: they share no more than the smaller count of each part."""
    return np.minimum(row, columns).sum(axis=1) >= (row.sum() + columns.sum(axis=1)) * similarity / (1 + similarity) - 1e-6


def linked_cells(rows: list[np.ndarray], columns: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Cells of the product ``rows`` x ``columns`` (lists of n-gram sets) that
    reach ``similarity``."""
    order = np.argsort([len(x) for x in columns], kind="stable")
    sizes = np.array([len(columns[i]) for i in order])
    ngrams = np.concatenate([columns[i] for i in order])
    by_ngram = np.argsort(ngrams, kind="stable")
    owner, ngrams = np.repeat(np.arange(len(order)), sizes)[by_ngram], ngrams[by_ngram]
    out = []
    for r, row in enumerate(rows):
        low, high = np.searchsorted(sizes, [similarity * len(row) - 1e-6, len(row) / similarity + 1e-6], "left")
        # Shared n-grams that a pair of these sizes needs.
        needed = np.ceil((len(row) + sizes) * similarity / (1 + similarity) - 1e-6).astype(np.int64)
        alive, counts = np.zeros(len(order), bool), np.zeros(len(order), np.int64)
        alive[low:high] = True
        cuts = np.linspace(0, len(row), STRETCHES + 1).astype(int)
        for start, end in zip(cuts, cuts[1:]):
            if not alive.any():
                break
            part = row[start:end]
            first, last = np.searchsorted(ngrams, part, "left"), np.searchsorted(ngrams, part, "right")
            n = last - first
            hits = np.repeat(first - (n.cumsum() - n), n) + np.arange(n.sum())
            counts += np.bincount(owner[hits], minlength=len(order))
            alive &= counts + (len(row) - end) >= needed
        out += [(r, int(order[c])) for c in np.flatnonzero(alive & (counts >= needed))]
    return out


def in_passes(source: DataFrame, by: Column, step: Callable[[Column], DataFrame], name: str) -> DataFrame:
    """The stored results of ``step`` for each part of the work.  ``step`` takes
    the condition that picks a part by the hash ``by``; the size of the stored
    table ``source`` decides whether there are several."""
    passes = PASSES if stored_bytes(source) > ONE_PASS else 1
    return reduce(DataFrame.union, [stored(step(F.pmod(by, F.lit(passes)) == i), name) for i in range(passes)])


def _links(tasks: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links found by the products in ``tasks`` (task, is_row, is_column, node)."""
    def product(group: pd.DataFrame) -> pd.DataFrame:
        arrays = [unpacked(x) for x in group["ngrams"]]
        node = group["node"].to_numpy()
        rows, columns = (np.flatnonzero(group[side].to_numpy(bool)) for side in ("is_row", "is_column"))
        if not len(rows) or not len(columns):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        found = linked_cells([arrays[i] for i in rows], [arrays[i] for i in columns], similarity)
        return pd.DataFrame([(node[rows[r]], node[columns[c]]) for r, c in found], columns=["a", "b"], dtype="int64")

    def found(part: Column) -> DataFrame:
        dealt = tasks.where(part).join(sets, "node")
        return dealt.groupBy("task").applyInPandas(product, "a long, b long").where("a <> b").distinct()

    return in_passes(sets, F.xxhash64("task"), found, "product-links")


def _promising_pairs(pairs: DataFrame, outlined: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (node, lead) that can link by their outlines."""
    @F.pandas_udf("boolean")
    def possible(a: pd.Series, b: pd.Series) -> pd.Series:
        both = (aligned([x, y]) for x, y in zip(a, b))
        return pd.Series([bool(may_link(x[0], x[1:], similarity)[0]) for x in both], dtype=bool)

    leads = outlined.select(F.col("node").alias("lead"), F.col("outline").alias("lead_outline"))
    return pairs.join(outlined, "node").join(leads, "lead").where(possible("outline", "lead_outline")).select("node", "lead")


def _promising_tiles(tasks: DataFrame, outlined: DataFrame, similarity: float) -> DataFrame:
    """``tasks`` (with each node's component) without nodes that can't link, by
    their outlines, to any of another component in the same product."""
    names = [c for c in tasks.columns if c != "component"]

    def promising(group: pa.Table) -> pa.Table:
        component, is_row, is_column = (group[x].to_numpy() for x in ("component", "is_row", "is_column"))
        counts, keep = aligned(group["outline"].to_pylist()), np.zeros(len(group), bool)
        columns = np.flatnonzero(is_column)
        others = counts[columns]
        for row in np.flatnonzero(is_row):
            met = columns[may_link(counts[row], others, similarity) & (component[columns] != component[row])]
            keep[met] = True
            keep[row] |= len(met) > 0
        return group.select(names).filter(pa.array(keep))

    return tasks.join(outlined, "node").groupBy("task").applyInArrow(promising, tasks.select(names).schema)


def _star_tasks(pairs: DataFrame) -> DataFrame:
    """One product per first text and ``TILE`` of its candidates."""
    tiles = pairs.groupBy("lead").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    dealt = pairs.join(tiles, "lead").withColumn("tile", F.pmod(F.xxhash64("node"), "tiles"))
    task, yes, no = F.struct("lead", "tile").alias("task"), F.lit(True), F.lit(False)
    return dealt.select(task, yes.alias("is_row"), no.alias("is_column"), "node").union(dealt.select(task, no, yes, "lead").distinct())


def _tile_tasks(members: DataFrame) -> DataFrame:
    """Products of all nodes outside a cluster's largest group with all its
    nodes.  ``members``: cluster, node, component.  A node that is both a row
    and a column of a product is sent to it once."""
    sizes = members.groupBy("cluster", "component").count()
    largest = sizes.groupBy("cluster").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"), F.sum("count").alias("all"), F.max("count").alias("most")
    )
    known = (
        members.join(largest, "cluster")
        .withColumn("row_tiles", F.ceil((F.col("all") - F.col("most")) / TILE))
        .withColumn("column_tiles", F.ceil(F.col("all") / TILE))
    )
    task = F.struct("cluster", "r", "c").alias("task")
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    rows = (
        known.where("component <> largest").withColumn("r", F.pmod(F.xxhash64("node"), "row_tiles")).withColumn("c", spread("column_tiles"))
    )
    columns = known.withColumn("c", F.pmod(F.xxhash64("node", F.lit(1)), "column_tiles")).withColumn("r", spread("row_tiles"))
    yes, no = F.lit(True), F.lit(False)
    sides = rows.select(task, yes.alias("is_row"), no.alias("is_column"), "node", "component").union(columns.select(task, no, yes, "node", "component"))
    return sides.groupBy("task", "node", "component").agg(F.bool_or("is_row").alias("is_row"), F.bool_or("is_column").alias("is_column"))


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, n_shingles (size of its set of
    ``words``-grams) and component_id, the smallest doc_id that links reach.

    Two documents link when their sets' intersection is at least
    ``similarity`` of the union.  Words are split at white space and compared
    without the case of A-Z; a text of fewer words is one n-gram.  Documents
    without words link with nothing.  A NULL id takes part, but never names a
    group that has another id.  Repeated rows keep their number; other columns
    are ignored."""
    blocks = Blocks(similarity)
    marked = "doc_id long, n_shingles long, node long, text_key string, keys array<long>, outline binary"

    @releasing_memory
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 2)):
            ngrams, sizes = ngram_sets(*hashed_words(batch.column(2)), words)
            text, keys = blocks.keys(ngrams, sizes)
            keys = keys[np.argsort(text, kind="stable")].view(np.int64)
            ends = np.concatenate([[0], np.bincount(text, minlength=len(sizes)).cumsum()]).astype(np.int32)
            total = np.bincount(np.repeat(np.arange(len(sizes)), sizes), minlength=len(sizes)).astype(np.uint64)
            if len(ngrams):
                full = np.flatnonzero(sizes)
                total[full] += np.add.reduceat(mixed(ngrams), (sizes.cumsum() - sizes)[full])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(sizes.astype(np.int64)),
                    pa.array(mixed(total).view(np.int64), mask=sizes == 0), batch.column(1), pa.ListArray.from_arrays(ends, keys),
                    pa.array(outlines(ngrams, sizes), pa.binary()),
                ],
                names=["doc_id", "n_shingles", "node", "text_key", "keys", "outline"],
            )

    @releasing_memory
    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1)):
            ngrams, sizes = ngram_sets(*hashed_words(batch.column(1)), words)
            found = [x.tobytes() for x in np.split(packed(ngrams), sizes.cumsum()[:-1])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["node", "ngrams"])

    keyed = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.md5(F.coalesce(text_col, F.lit("")).cast("binary")).alias("text_key"),
        F.col(text_col).alias("text"),
    )
    marks = stored(keyed.select("doc_id", "text_key", "text").mapInArrow(mark, marked), "ngram-marks")
    known = marks.where("node IS NOT NULL").groupBy("node").agg(F.first("keys").alias("keys"), F.first("outline").alias("outline"))
    blocks_of = stored(known, "text-blocks")
    # The keys were most of the table.
    keys, marks = marks, stored(marks.drop("keys", "outline"), "ngram-marks")
    discard(keys)
    outlined = stored(blocks_of.select("node", "outline"), "text-outlines")

    def shared_blocks(part: Column) -> DataFrame:
        cells = blocks_of.select("node", F.explode("keys").alias("key")).where(part)
        # Most keys belong to one text; only the others meet their texts again.
        several = cells.groupBy("key").count().where("count > 1").select("key")
        return cells.join(several, "key", "left_semi").select("key", "node")

    shared = in_passes(blocks_of, F.xxhash64("key"), shared_blocks, "shared-blocks")
    discard(blocks_of)
    leads = shared.groupBy("key").agg(F.min("node").alias("lead"), F.count("*").alias("texts"))
    pairs = shared.join(leads, "key").where("node <> lead").select("node", "lead").distinct()

    def compared(tasks: DataFrame) -> DataFrame:
        """Links between the texts that meet in ``tasks``, whose n-gram sets are
        collected for it."""
        tasks = stored(tasks, "promising-tasks")
        wanted = (
            marks.where("node IS NOT NULL").groupBy("node").agg(F.min(F.struct("text_key", "doc_id")).alias("first"))
            .join(tasks.select("node").distinct(), "node", "left_semi")
            .select("node", F.col("first.text_key").alias("wanted_key"), F.col("first.doc_id").alias("wanted_id"))
        )
        picked = keyed.join(
            wanted, (F.col("text_key") == F.col("wanted_key")) & F.col("doc_id").eqNullSafe(F.col("wanted_id"))
        ).dropDuplicates(["node"])
        sets = stored(picked.select("node", "text").mapInArrow(collect_sets, "node long, ngrams binary"), "ngram-sets")
        links = _links(tasks, sets, similarity)
        discard(sets)
        return links

    # Stored, as their number by first text is needed too.
    promising = stored(_promising_pairs(pairs, outlined, similarity), "promising-pairs")
    links = compared(_star_tasks(promising))

    # Blocks that still hold several groups, without the first texts.
    groups = connected_components(links)
    unmet = stored(shared.join(leads.where("texts > 2"), "key").where("node <> lead").select("key", "node"), "unmet")
    grouped = unmet.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_keys = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    # Clusters of blocks that share groups; texts meet within a size class only.
    size_class = F.pmod("key", F.lit(CLASSES))
    undecided = stored(
        grouped.join(open_keys.select("key", "low"), "key").select(
            "node", "component", F.xxhash64("component", size_class).alias("a"), F.xxhash64("low", size_class).alias("b")
        ).distinct(),
        "undecided",
    )
    clusters = connected_components(undecided.select("a", "b"))
    members = (
        undecided.select("node", "component", "a").distinct()
        .join(clusters.select(F.col("node").alias("a"), F.col("component").alias("cluster")), "a").drop("a")
    )
    tiles = stored(_tile_tasks(stored(members, "clusters")), "product-tasks")
    more = compared(_promising_tiles(tiles, outlined, similarity))

    groups = connected_components(links.union(more))
    named = marks.select("doc_id", "n_shingles", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = stored(named, "near-groups")
    smallest = named.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )
