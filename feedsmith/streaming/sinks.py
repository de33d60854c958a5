"""The streaming job: topic streams to cleaned tables.

One streaming query per topic, each with its own checkpoint folder and its
own table ``<namespace>_<topic>_table``, so no feed can reach another
feed's table.  Each query decodes its topic, drops records equal to one
seen earlier in the whole stream (state in the checkpoint), applies the
topic's cleaning projection and appends.  Restarting with the same
checkpoints resumes where the previous run stopped: committed rows are not
written again and the dedup state carries over.

Tables are file tables (Parquet by default) at ``<table_root>/<topic>``.
Their files can gain columns between runs; read them with
:func:`read_sink`, which merges the schemas of all files.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedsmith.functions.payloads import declared_since
from feedsmith.operators.cleaning import clean_geo_rows, clean_pin_rows, clean_user_rows
from feedsmith.schemas import STREAM_SCHEMAS, TOPICS
from feedsmith.session import path_exists
from feedsmith.sources.snapshot import delete_version, write_snapshot
from feedsmith.streaming.decode import decode_records
from feedsmith.streaming.dedup import exact_dedup
from feedsmith.streaming.source import topic_records

CLEANING = {"pin": clean_pin_rows, "geo": clean_geo_rows, "user": clean_user_rows}


def table_name(namespace: str, topic: str) -> str:
    return f"{namespace}_{topic}_table"


def clean_topic_stream(records: DataFrame, topic: str, schema: StructType | None = None,
                       fingerprint: bool = False) -> DataFrame:
    """Decoded, deduplicated and cleaned rows of one topic; see
    :func:`feedsmith.streaming.dedup.exact_dedup` for ``fingerprint``."""
    schema = schema or STREAM_SCHEMAS[topic]
    fields = [f.name for f in schema.fields]
    decoded = decode_records(records, topic, schema, keep=()).select(*fields)
    return CLEANING[topic](exact_dedup(decoded, fields, fingerprint))


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Start streaming queries with ``partitions`` state partitions.

    A stateful query fixes its number of state partitions from
    ``spark.sql.shuffle.partitions`` when its checkpoint is first created and
    keeps it on every restart.  Size it for the stream's state, not for the
    session's batch jobs: the setting is changed only while queries start
    (each query copies the session settings at start) and restored after."""
    if partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def _start(df: DataFrame, name: str, path: str, checkpoint: str, fmt: str, available_now: bool,
           processing_time: str | None, partitions: int | None = None) -> StreamingQuery:
    with state_partitions(df.sparkSession, partitions):
        return _start_now(df, name, path, checkpoint, fmt, available_now, processing_time)


def _add_columns(df: DataFrame, name: str) -> None:
    """Give the named table, if there is one, the columns that ``df`` adds."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        return
    known = {c.lower() for c in spark.table(name).columns}
    added = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name.lower() not in known]
    if added:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(added)})")


def _start_now(df: DataFrame, name: str, path: str, checkpoint: str, fmt: str, available_now: bool,
               processing_time: str | None) -> StreamingQuery:
    _add_columns(df, name)
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
        .queryName(name)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.toTable(name)


def start_topic_tables(records: DataFrame | dict[str, DataFrame], namespace: str, table_root: str, checkpoint_root: str,
                       fmt: str = "parquet", available_now: bool = False, processing_time: str | None = None,
                       topics=TOPICS, fingerprint: bool = False,
                       partitions: int | None = None) -> dict[str, StreamingQuery]:
    """Start one append query per topic over the streaming ``records`` and
    return ``{topic: handle}``.  ``records`` is one stream carrying every
    topic, or ``{topic: stream}`` when each topic has its own stream (then
    each query reads only its own).  ``available_now`` processes what is there in
    one or more micro-batches and stops (a scheduled catch-up run);
    ``partitions`` sets the dedup state partitions (see
    :func:`state_partitions`)."""
    handles = {}
    for topic in topics:
        source = records[topic] if isinstance(records, dict) else records
        handles[topic] = _start(
            clean_topic_stream(source, topic, fingerprint=fingerprint),
            table_name(namespace, topic),
            f"{table_root.rstrip('/')}/{topic}",
            f"{checkpoint_root.rstrip('/')}/{topic}",
            fmt,
            available_now,
            processing_time,
            partitions,
        )
    return handles


def start_namespace_tables(records: DataFrame, namespaces: Iterable[str], table_root: str, checkpoint_root: str,
                           **options) -> dict[str, dict[str, StreamingQuery]]:
    """Start the topic queries of several namespaces over one stream that
    carries them all; ``options`` as for :func:`start_topic_tables`.  Each
    namespace has its own queries, tables (``<table_root>/<namespace>/<topic>``)
    and checkpoints, so it can be stopped and restarted alone.  Records of other
    namespaces are ignored."""
    return {
        n: start_topic_tables({t: topic_records(records, n, t) for t in TOPICS}, n, f"{table_root.rstrip('/')}/{n}",
                              f"{checkpoint_root.rstrip('/')}/{n}", **options)
        for n in namespaces
    }


def replay_topic(records: DataFrame, topic: str, table_path: str, checkpoint: str, name: str,
                 fmt: str = "parquet", available_now: bool = True, partitions: int | None = None) -> StreamingQuery:
    """Rebuild one topic's table from the start of its stream into a fresh
    table.  Both the checkpoint and the table location must be new: a new
    checkpoint over an old file table would skip batch numbers the old
    table has already committed and silently lose rows."""
    for path in (table_path, checkpoint):
        if path_exists(records.sparkSession, path):
            raise ValueError(f"replay needs a new location, but {path} exists")
    return _start(clean_topic_stream(records, topic), name, table_path, checkpoint, fmt, available_now, None, partitions)


def append_decoded(records: DataFrame, topic: str, schema: StructType, table_path: str, checkpoint: str,
                   name: str, fmt: str = "parquet", available_now: bool = True, undeclared: str | None = None) -> StreamingQuery:
    """Append a topic's decoded records (no dedup, no cleaning) to a table.
    Runs may use a schema with added fields; old rows read them as NULL.

    With ``undeclared``, a column of that name keeps the fields that the
    schema doesn't declare yet, and :func:`read_declared` fills them in for old
    rows once it does."""
    decoded = decode_records(records, topic, schema, keep=(), undeclared=undeclared).drop("element_no")
    return _start(decoded, name, table_path, checkpoint, fmt, available_now, None)


def read_sink(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A stream table's rows, with the schemas of all its files merged."""
    return spark.read.format(fmt).option("mergeSchema", "true").load(path)


def read_declared(spark: SparkSession, path: str, schema: StructType, undeclared: str, fmt: str = "parquet") -> DataFrame:
    """The columns of ``schema`` from a table that :func:`append_decoded` has
    written with ``undeclared``.  A field declared after a row was written
    comes from what was kept with the row."""
    stored = read_sink(spark, path, fmt).withColumn("_since", declared_since(undeclared, schema))
    known = set(stored.columns)
    return stored.select(*[
        (F.coalesce(F.col(n), F.col("_since")[n]) if n in known else F.col("_since")[n]).alias(n) for n in schema.names
    ])


def rows_per_key(spark: SparkSession, table_root: str, topics=TOPICS, fmt: str = "parquet") -> DataFrame:
    """Rows per topic and post key over the topic tables."""
    parts = [
        read_sink(spark, f"{table_root.rstrip('/')}/{t}", fmt).select(F.lit(t).alias("topic"), F.col("ind").cast("bigint").alias("ind"))
        for t in topics
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("topic", "ind").agg(F.count(F.lit(1)).alias("sink_rows"))


def keep_result(query: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", available_now: bool = True) -> StreamingQuery:
    """Keep the whole result of a streaming aggregate up to date at ``path``:
    every micro-batch replaces it.  Read it with
    :func:`feedsmith.sources.snapshot.read_snapshot`; of the versions that a run
    makes, the last two stay."""
    made: list[int | None] = []

    def replace(batch: DataFrame, _: int) -> None:
        made.append(write_snapshot(batch, path, fmt))
        if len(made) > 2 and made[0] is not None:
            delete_version(batch.sparkSession, path, made.pop(0))

    writer = query.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(replace)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
