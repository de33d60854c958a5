"""Stream records to typed rows.

A stream record carries one payload in its binary ``data`` column.  Decoding
is: bytes to UTF-8 text (invalid bytes become U+FFFD), the JSON array to its
elements, each element to the topic's declared stream schema.  NULL data,
invalid JSON, bare objects and empty arrays give no rows; ``[{}]`` gives one
all-NULL row.  Nothing is deduplicated here.  The same functions work on
batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from feedsmith.functions.payloads import json_array_elements, parse_record, payload_text, topic_name, undeclared_fields
from feedsmith.schemas import STREAM_SCHEMAS

# Columns of a record read from a stream.
STREAM_RECORD_SCHEMA = StructType([
    StructField("stream_name", StringType(), True),
    StructField("shard_id", StringType(), True),
    StructField("sequence_number", StringType(), True),
    StructField("partition_key", StringType(), True),
    StructField("approximate_arrival_timestamp", TimestampType(), True),
    StructField("data", BinaryType(), True),
])

RECORD_COLUMNS = ("shard_id", "sequence_number", "approximate_arrival_timestamp")


def stream_topic(stream_name: str = "stream_name"):
    """The topic of a stream: the text after the last ``-`` of its name
    (``streaming-<namespace>-geo`` gives ``geo``)."""
    return topic_name(stream_name, "-")


def decode_records(records: DataFrame, topic: str, schema: StructType | None = None,
                   keep: tuple[str, ...] = RECORD_COLUMNS, undeclared: str | None = None) -> DataFrame:
    """Rows of one topic: the records whose stream name ends in
    ``-<topic>``, one row per payload element with ``element_no`` (from 1)
    and the fields of ``schema`` (the topic's declared stream schema by
    default); the record columns in ``keep`` are carried along.  With
    ``undeclared``, a column of that name holds the fields that ``schema``
    doesn't declare."""
    schema = schema or STREAM_SCHEMAS[topic]
    mine = records.where(stream_topic("stream_name") == topic)
    exploded = mine.select(
        *keep, F.posexplode(json_array_elements(payload_text("data"))).alias("_pos", "_element")
    )
    parsed = exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("element_no"),
        parse_record("_element", schema).alias("_r"),
        *([undeclared_fields("_element", schema).alias(undeclared)] if undeclared else []),
    )
    fields = [F.col("_r").getField(f.name).alias(f.name) for f in schema.fields]
    return parsed.select(*keep, "element_no", *fields, *([undeclared] if undeclared else []))
