"""Token ids of documents in compressed files, in order of the documents.

A file is a Parquet table of frames, so that it can be written to and read
from any storage that Spark knows.  A frame holds whole documents: their ids
and numbers of tokens, and the tokens in blocks that are compressed and
checked one by one (:mod:`feedsmith.llm.token_coding`)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedsmith.llm.common import releasing_memory
from feedsmith.llm.packing import word_tokens
from feedsmith.llm.textbytes import slices
from feedsmith.llm.token_coding import BLOCK, decode_blocks, encode_blocks

#: Tokens of a frame (one document at least), and about those that are coded side by
#: side.  Many, since each step then does more; no power of two, which caches take badly.
FRAME = 2000 * BLOCK
FRAMES = (
    "part int, first long, n_tokens long, docs array<long>, lengths array<long>, "
    "blocks array<struct<length: int, kinds: int, checksum: long, code: binary>>"
)
_BLOCK_TYPE = pa.struct([("length", pa.int32()), ("kinds", pa.int32()), ("checksum", pa.int64()), ("code", pa.binary())])
_SCHEMA = pa.schema([
    ("part", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()), ("docs", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("blocks", pa.list_(_BLOCK_TYPE)),
])


def _spans(n_blocks: int) -> list[tuple[int, int]]:
    """Equal parts of a frame's blocks, each of about as many as are coded side by side."""
    n = max(round(n_blocks * BLOCK / FRAME), 1)
    return [(n_blocks * i // n, n_blocks * (i + 1) // n) for i in range(n)]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end: int = 2, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of ``docs``, each document followed by the id
    ``end``, to ``path`` in ascending order of ``id_col``.

    ``tokenizer_file`` is a file of the tokenizers library that every executor
    can read, for a tokenizer that drops white space.  A NULL or empty text is
    the end id alone; documents without an id come first; repeated rows are
    written each.  An empty table gives files without frames."""
    @releasing_memory
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, first = word_tokens(tokenizer_file), TaskContext.get().partitionId(), 0
        tokens.keep()
        ids, docs, held = [], [], 0

        def frame() -> pa.RecordBatch:
            joined = np.concatenate(ids)
            blocks = [b for i, j in _spans(-(-held // BLOCK)) for b in encode_blocks(joined[i * BLOCK : j * BLOCK])]
            values = (part, first, held, docs, [len(x) for x in ids], [dict(zip(("length", "kinds", "checksum", "code"), b)) for b in blocks])
            return pa.RecordBatch.from_pydict({f.name: [v] for f, v in zip(_SCHEMA, values)}, schema=_SCHEMA)

        for batch in (x for whole in batches for x in slices(whole, 1)):
            for doc, found in zip(batch.column(0).to_pylist(), tokens.encode([x or "" for x in batch.column(1).to_pylist()])):
                ids.append(np.append(found, np.uint32(end)))
                docs.append(doc)
                held += len(ids[-1])
                if held >= FRAME:
                    yield frame()
                    first, ids, docs, held = first + held, [], [], 0
        if docs:
            yield frame()
        tokens.leave()

    # A hash parts documents that share an id.
    order = ["doc_id", F.xxhash64("text")]
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, FRAMES).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files at ``path``: doc_id, start (tokens of
    all documents before it), n_tokens and ids (little-endian unsigned 32-bit
    integers).  A damaged block fails the read."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, docs, lengths, blocks = (batch.column(i)[row].as_py() for i in range(4))
                coded = [tuple(b.values()) for b in blocks]
                ids = np.concatenate([decode_blocks(coded[i:j]) for i, j in _spans(len(coded))])
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(docs, pa.int64()), pa.array(first + ends - lengths), pa.array(lengths, pa.int64()),
                        pa.array([x.tobytes() for x in np.split(ids, ends[:-1])], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    frames = spark.read.schema(FRAMES).parquet(path)
    # One row per task that wrote.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = frames.groupBy("part").agg(F.sum("n_tokens").alias("tokens")).select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    placed = frames.join(parts, "part").select((F.col("first") + F.col("before")).alias("first"), "docs", "lengths", "blocks")
    return placed.mapInArrow(releasing_memory(decode), "doc_id long, start long, n_tokens long, ids binary")
