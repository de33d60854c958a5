"""Opening record streams and exposing them to SQL.

Any installed streaming source works (Kinesis, Kafka, files): the format
and its options are arguments.  Streams are read from their earliest
record; the result must carry the record columns (``stream_name``,
``shard_id``, ``sequence_number``, ``partition_key``,
``approximate_arrival_timestamp``, ``data``) - see :func:`as_records` for
sources that name them differently.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.streaming.decode import STREAM_RECORD_SCHEMA


def open_stream(spark: SparkSession, fmt: str, path: str | None = None,
                options: Mapping[str, str] | None = None, schema=STREAM_RECORD_SCHEMA) -> DataFrame:
    """A streaming DataFrame of ``fmt``.  File formats need ``schema``;
    ``maxFilesPerTrigger`` and similar limits go in ``options``."""
    reader = spark.readStream.format(fmt).options(**dict(options or {}))
    if schema is not None and fmt in ("parquet", "json", "csv", "orc", "text"):
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def as_records(df: DataFrame, stream_name: str | None = None, payload: str = "value",
               arrival: str = "timestamp") -> DataFrame:
    """Map a source that names its columns differently (a Kafka topic:
    ``topic``, ``partition``, ``offset``, ``key``, ``timestamp``, ``value``)
    onto the record columns."""
    name = F.lit(stream_name) if stream_name is not None else F.col("topic")
    return df.select(
        name.cast("string").alias("stream_name"),
        F.col("partition").cast("string").alias("shard_id"),
        F.col("offset").cast("string").alias("sequence_number"),
        F.col("key").cast("string").alias("partition_key"),
        F.col(arrival).try_cast("timestamp").alias("approximate_arrival_timestamp"),
        F.col(payload).cast("binary").alias("data"),
    )


def topic_records(records: DataFrame, namespace: str, topic: str) -> DataFrame:
    """The records of one topic's stream, named by namespace and topic."""
    return records.where(F.col("stream_name") == f"streaming-{namespace}-{topic}")


def publish_view(df: DataFrame, name: str, global_view: bool = True) -> str:
    """Expose a (streaming or batch) DataFrame to SQL by name; SQL over a
    streaming view stays streaming.  Returns the qualified name."""
    if global_view:
        df.createOrReplaceGlobalTempView(name)
        return f"global_temp.{name}"
    df.createOrReplaceTempView(name)
    return name
