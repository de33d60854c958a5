"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.session import delete_folder, found_files, work_dir

#: White space that separates words: space and the control characters 9 to 13.
BLANKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back, so that
    later steps neither repeat its work nor depend on the executors that did
    it.  The shuffle files of that work go at once instead of some time later."""
    spark, path = df.sparkSession, work_dir(df.sparkSession, name)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def discard(table: DataFrame) -> None:
    """Delete the files of a table that :func:`stored` has made, once nothing
    reads it any more."""
    for folder in {os.path.dirname(f) for f in table.inputFiles()}:
        delete_folder(table.sparkSession, folder)


def stored_bytes(table: DataFrame) -> int:
    """Size of the files of a table that :func:`stored` has made."""
    folders = {os.path.dirname(f) for f in table.inputFiles()}
    return sum(sum(found_files(table.sparkSession, f"{folder}/*").values()) for folder in folders)


def release_memory() -> None:
    """Return freed memory to the system.  Python workers outlive their tasks,
    and what each stage leaves unused in them would add up."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # GNU C library only
    if trim:
        trim(0)


def releasing_memory(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``task``, a function over a task's batches, with :func:`release_memory`
    at its end."""
    @wraps(task)
    def run(batches):
        yield from task(batches)
        release_memory()

    return run


def word_array(text: Column) -> Column:
    """The words of ``text`` in order; an empty array without any."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def count_words(text: Column) -> Column:
    """Number of words in ``text`` as a long; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def other_columns(df: DataFrame, taken: list[str]) -> list[str]:
    """Columns of ``df`` whose names differ, in any case, from ``taken``."""
    names = {x.lower() for x in taken}
    return [c for c in df.columns if c.lower() not in names]
