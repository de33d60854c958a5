"""The joined snapshot, brought up to date from newly landed files only.

A streaming query over the landed folder remembers in its checkpoint which
files earlier runs have read.  Each run stores the records that are new to it
and every joined row that they make possible::

    <store>/pin|geo|user/run=<n>   cleaned records that no earlier run had
    <store>/joined/run=<n>         joined rows that the run has added

A row of the join is new if one of its three records is.  So each run joins
its new records of one topic with all records of the others, three times; old
records are never joined with each other again.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from feedsmith.operators.cleaning import clean_geo_rows, clean_pin_rows, clean_user_rows, dedup_rows
from feedsmith.operators.joins import join_posts
from feedsmith.schemas import BATCH_SCHEMAS, TOPICS
from feedsmith.session import found_paths
from feedsmith.sources.snapshot import COMPLETE, read_snapshot, snapshot_versions, write_snapshot
from feedsmith.sources.topics import rows_of_lines
from feedsmith.streaming.dedup import record_fingerprint

_FILE = "path string, modificationTime timestamp, length long, content binary"
_CLEANED = {"pin": clean_pin_rows, "geo": clean_geo_rows, "user": clean_user_rows}


def _runs(spark: SparkSession, table: str) -> list[int]:
    """Runs that have stored their part of ``table`` completely."""
    found = found_paths(spark, f"{table}/run=*/version=*/{COMPLETE}")
    return sorted({int(re.search(r"/run=(\d+)/", p)[1]) for p in found})


def _parts(spark: SparkSession, table: str, runs: list[int], like: DataFrame | None = None) -> DataFrame:
    """What ``runs`` have stored of ``table``, with the number of the run."""
    parts = [read_snapshot(spark, f"{table}/run={n}").withColumn("run", F.lit(n)) for n in runs]
    if not parts:
        return like.limit(0).withColumn("run", F.lit(0))
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def _new_records(spark: SparkSession, topic: str, files: list[str]) -> DataFrame:
    """Cleaned distinct records of landed ``files`` that have a post key, each
    with a fingerprint of all its raw fields."""
    lines = spark.read.text(files) if files else spark.createDataFrame([], "value string")
    raw = dedup_rows(rows_of_lines(lines, BATCH_SCHEMAS[topic]))
    fields = [F.col(f.name) + 0.0 if isinstance(f.dataType, DoubleType) else F.col(f.name) for f in raw.schema.fields]  # 0.0 for -0.0
    marked = raw.select(*[c.alias(n) for c, n in zip(fields, raw.columns)]).withColumn("fingerprint", record_fingerprint(raw.columns))
    return _CLEANED[topic](marked, carry=("fingerprint",)).where("ind IS NOT NULL")


def _add_run(spark: SparkSession, store: str, run: int, files: list[str]) -> None:
    if snapshot_versions(spark, f"{store}/joined/run={run}"):
        return  # stored, but stopped before the checkpoint said so
    new, old = {}, {}
    for topic in TOPICS:
        table = f"{store}/{topic}"
        records = _new_records(spark, topic, [f for f in files if re.search(rf"\.{topic}/partition=", f)])
        old[topic] = _parts(spark, table, [n for n in _runs(spark, table) if n < run], records).drop("run")
        write_snapshot(records.join(old[topic], "fingerprint", "left_anti"), f"{table}/run={run}")
        new[topic] = read_snapshot(spark, f"{table}/run={run}")
    (pin, geo, user), (old_pin, old_geo, old_user) = ([x[t].drop("fingerprint") for t in TOPICS] for x in (new, old))

    def at_keys_of(records: DataFrame, others: DataFrame) -> DataFrame:
        return records.join(others.select("ind").distinct(), "ind", "left_semi").select(records.columns)

    added = (
        join_posts(pin, old_geo.unionByName(geo), old_user.unionByName(user))
        .unionByName(join_posts(at_keys_of(old_pin, geo), geo, old_user.unionByName(user)))
        .unionByName(join_posts(at_keys_of(old_pin, user), at_keys_of(old_geo, user), user))
    )
    write_snapshot(added, f"{store}/joined/run={run}")


def update_snapshot(spark: SparkSession, landed_root: str, store: str) -> None:
    """Read the files that have landed since the last run and add what they
    contribute to ``store``.  Without new files nothing changes.

    A record that equals one of an earlier run in all raw fields is a
    duplicate.  Files count as new by their path, whatever their age; the
    driver holds the paths, as for any scan.  A run that fails is repeated by
    the next one with the same files."""
    store = store.rstrip("/")
    files = (
        spark.readStream.format("binaryFile").schema(_FILE).option("maxFileAge", "36500d")
        .load(f"{landed_root.rstrip('/')}/topics/*/partition=*").select("path")  # names only: contents aren't read here
    )

    def add(batch: DataFrame, number: int) -> None:
        _add_run(batch.sparkSession, store, number + 1, [r["path"] for r in batch.collect()])

    query = files.writeStream.foreachBatch(add).option("checkpointLocation", f"{store}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()


def read_updated_snapshot(spark: SparkSession, store: str) -> DataFrame:
    """The joined table of all runs, with ``added_in_run``."""
    table = f"{store.rstrip('/')}/joined"
    runs = _runs(spark, table)
    if not runs:
        raise FileNotFoundError(f"no run has been stored at {store}")
    return _parts(spark, table, runs).withColumnRenamed("run", "added_in_run")
