"""Stream tables whose small files are packed while they are in use.

A stream that runs for months leaves a few small files per micro-batch.  The
tables here store each micro-batch in a folder of its own, named for the
batches that it holds::

    <table>/batches-<first>-<last>-<id>

:meth:`StreamTable.compact` writes neighbouring small folders again as one
folder that holds all their batches.  A folder counts once Spark has marked it
as complete, and of folders that hold the same batch the one with most batches
is read.  So readers always get every stored row exactly once: those that
started before go on with the old folders, and a compaction or micro-batch that
breaks off leaves nothing that counts.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedsmith.session import delete_folder, found_files
from feedsmith.sources.snapshot import COMPLETE
from feedsmith.streaming.sinks import state_partitions

FILE_BYTES = 256 << 20


class Part(NamedTuple):
    """A complete folder and the micro-batches that it holds."""

    first: int
    last: int
    folder: str


class StreamTable:
    """A table at ``path``, filled by one streaming query, compacted by one
    job at a time, and read by any number."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._made: set[str] = set()

    def _complete(self) -> list[Part]:
        found = found_files(self.spark, f"{self.path}/batches-*/{COMPLETE}")
        named = [re.search(r"^(.*/batches-(\d+)-(\d+)-\w+)/", p) for p in found]
        return sorted((Part(int(m[2]), int(m[3]), m[1]) for m in named), key=lambda p: (p.first, -p.last, p.folder))

    def parts(self) -> list[Part]:
        """The folders that make up the table now, in order of their batches."""
        chosen: list[Part] = []
        for part in self._complete():
            if not chosen or part.first > chosen[-1].last:
                chosen.append(part)
        return chosen

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        name = f"batches-{first}-{last}-{uuid.uuid4().hex[:12]}"
        rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(f"{self.path}/{name}")
        self._made.add(name)

    def _rows(self, parts: list[Part]) -> DataFrame:
        return self.spark.read.option("mergeSchema", "true").parquet(*[p.folder for p in parts])

    def append(self, rows: DataFrame, checkpoint: str, available_now: bool = True, partitions: int | None = None) -> StreamingQuery:
        """Append the streaming ``rows``; restarts with the same ``checkpoint``
        neither lose nor double any.  A new checkpoint needs a new table, since
        it counts its batches from 0 again.  ``partitions``: see
        :func:`feedsmith.streaming.sinks.state_partitions`."""

        def store(batch: DataFrame, number: int) -> None:
            if any(p.first <= number <= p.last for p in self._complete()):
                # Stored just before a restart.  The batch still has to run, for the state it leaves behind.
                batch.write.format("noop").mode("overwrite").save()
            else:
                self._write(batch, number, number)

        writer = rows.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
        with state_partitions(self.spark, partitions):
            return (writer.trigger(availableNow=True) if available_now else writer).start()

    def read(self) -> DataFrame:
        """All rows stored so far; columns added later are NULL in older rows."""
        parts = self.parts()
        if not parts:
            raise FileNotFoundError(f"no micro-batch is stored at {self.path} yet")
        return self._rows(parts)

    def compact(self, file_bytes: int = FILE_BYTES) -> int:
        """Pack small files into files of about ``file_bytes`` and return the
        number of folders that were packed.

        Folders that already hold full files stay as they are, so what a
        compaction reads depends on what is new, not on the size of the table."""
        packed = 0
        for parts, size in self._loose(file_bytes):
            rows = self._rows(parts).coalesce(max(1, math.ceil(size / file_bytes)))
            self._write(rows, parts[0].first, parts[-1].last)
            packed += len(parts)
        return packed

    def _loose(self, file_bytes: int) -> Iterator[tuple[list[Part], int]]:
        """Runs of neighbouring folders that packing leaves with fewer files,
        each with its size in bytes."""
        files: dict[str, list[int]] = {}
        for path, size in found_files(self.spark, f"{self.path}/batches-*/part-*").items():
            files.setdefault(path.rsplit("/", 1)[0], []).append(size)

        def small(part: Part) -> bool:
            sizes = files.get(part.folder, [])
            return sum(sizes) < file_bytes or len(sizes) * file_bytes > 2 * sum(sizes)

        for loose, run in groupby(self.parts(), small):
            parts = list(run)
            sizes = [size for p in parts for size in files.get(p.folder, [])]
            if loose and (len(parts) > 1 or len(sizes) > max(1, math.ceil(sum(sizes) / file_bytes))):
                yield parts, sum(sizes)

    def delete_replaced(self) -> list[str]:
        """Delete the folders that compactions have replaced, once no reader
        from before them is left.  Only those that this object has written go;
        the others are returned, for whoever looks after the storage."""
        in_use = {p.folder for p in self.parts()}
        left = []
        for folder in (p.folder for p in self._complete() if p.folder not in in_use):
            if folder.rsplit("/", 1)[1] in self._made:
                delete_folder(self.spark, folder)
            else:
                left.append(folder)
        return left
