"""A live table with one current row per post.

The streams only append: a post, its place or its author arrive again when they
were edited.  Here the latest record of each replaces the one before it.

The table lies in buckets of post keys.  A micro-batch rewrites only the buckets
that its records belong to, into a new version; readers take each bucket from
the newest complete version that holds it.  What is latest is decided by the
records' own arrival, so neither the order of reading nor a repeated
micro-batch changes the result.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedsmith.operators.cleaning import clean_geo_rows, clean_pin_rows, clean_user_rows
from feedsmith.schemas import STREAM_SCHEMAS, TOPICS
from feedsmith.session import found_paths
from feedsmith.sources.snapshot import delete_version, snapshot_versions, write_snapshot
from feedsmith.streaming.decode import RECORD_COLUMNS, STREAM_RECORD_SCHEMA, decode_records

_KEYS = {"pin": "index", "geo": "ind", "user": "ind"}


def latest_records(records: DataFrame) -> DataFrame:
    """One row per post key in stream ``records``: ``ind`` and, for each topic,
    its latest record with the place in the stream that makes it so.

    Latest is the greatest arrival time, then sequence number, shard and
    place in the payload.  Records without a key are left out."""
    parts = []
    for topic in TOPICS:
        fields = [f.name for f in STREAM_SCHEMAS[topic].fields]
        # Numbers as text: the longer one is greater.
        place = F.struct("approximate_arrival_timestamp", F.length("sequence_number").alias("digits"), "sequence_number", "shard_id", "element_no")
        rows = decode_records(records, topic, keep=RECORD_COLUMNS).select(
            F.col(_KEYS[topic]).try_cast("int").alias("ind"), F.struct(place.alias("place"), F.struct(*fields).alias("record")).alias(topic)
        )
        parts.append(rows.where("ind IS NOT NULL"))
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part, allowMissingColumns=True)
    return _latest(whole)


def _latest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("ind").agg(*[F.max(t).alias(t) for t in TOPICS])


def _bucket(buckets: int) -> Column:
    return F.concat(F.pmod(F.xxhash64("ind"), F.lit(buckets)).cast("string"), F.lit(f"-of-{buckets}"))


def _bucket_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """For each bucket of the table, the folder that holds it now."""
    complete, newest = set(snapshot_versions(spark, path)), {}
    for folder in found_paths(spark, f"{path}/version=*/bucket=*"):
        version, bucket = re.search(r"/version=(\d+)/bucket=([^/]+)$", folder).groups()
        if int(version) in complete:
            newest[bucket] = max(newest.get(bucket, (0, "")), (int(version), folder))
    return {bucket: folder for bucket, (_, folder) in newest.items()}


def _stored(spark: SparkSession, folders: list[str], schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def keep_current_posts(records: DataFrame, path: str, checkpoint: str, buckets: int = 64, available_now: bool = True) -> StreamingQuery:
    """Keep the table at ``path`` up to date with the streaming ``records``
    of all topics; read it with :func:`read_current_posts`.

    ``buckets`` is fixed by the first run; choose it so that one bucket is a
    good size for a file.  Versions that a run has made are deleted once a
    later one replaces them and readers have had a micro-batch's time to finish."""
    path, made = path.rstrip("/"), []

    def merge(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        new = latest_records(batch).withColumn("bucket", _bucket(buckets)).persist()
        folders = _bucket_folders(spark, path)
        if any(not b.endswith(f"-of-{buckets}") for b in folders):
            raise ValueError(f"the table at {path} has another number of buckets than {buckets}")
        touched = {r["bucket"] for r in new.select("bucket").distinct().collect()}
        if touched:
            before = _stored(spark, [folders[b] for b in touched if b in folders], new.drop("bucket").schema)
            merged = _latest(before.unionByName(new.drop("bucket"))).withColumn("bucket", _bucket(buckets))
            made.append(write_snapshot(merged.hint("rebalance", "bucket"), path, partition_by=("bucket",)))
        new.unpersist()
        in_use = {int(re.search(r"/version=(\d+)/", f)[1]) for f in folders.values()}
        for version in [v for v in made[:-1] if v not in in_use]:
            delete_version(spark, path, version)
            made.remove(version)

    writer = records.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_current_posts(spark: SparkSession, path: str) -> DataFrame:
    """The current joined table: one row per post whose post, place and author
    records have all arrived, cleaned, with the columns of
    :func:`feedsmith.operators.joins.join_posts`."""
    schema = latest_records(spark.createDataFrame([], STREAM_RECORD_SCHEMA)).schema
    rows = _stored(spark, list(_bucket_folders(spark, path.rstrip("/")).values()), schema)
    rows = rows.where(" AND ".join(f"{t} IS NOT NULL" for t in TOPICS)).select(*[F.col(f"{t}.record").alias(t) for t in TOPICS])
    for topic, clean in (("pin", clean_pin_rows), ("geo", clean_geo_rows), ("user", clean_user_rows)):
        others = tuple(t for t in TOPICS if t != topic)
        cleaned = clean(rows.select(*others, f"{topic}.*"), carry=others)
        rows = cleaned.select(*others, F.struct(*[c for c in cleaned.columns if c not in others]).alias(topic))
    return rows.select("pin.*", "geo.country", "geo.coordinates", "geo.timestamp", "user.user_name", "user.age", "user.date_joined")
