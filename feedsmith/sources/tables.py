"""The three source tables of the feeds, stored as Parquet in one folder.

``pin_post`` (posts), ``geo_point`` (place and time of a post) and
``user_profile`` (the author of a post) share the post key (``index`` in
``pin_post``, ``ind`` in the others).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PIN_TABLE = "pin_post"
GEO_TABLE = "geo_point"
USER_TABLE = "user_profile"
SOURCE_TABLES = {"pin": PIN_TABLE, "geo": GEO_TABLE, "user": USER_TABLE}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` as a DataFrame.  Parquet scans are split by
    ``spark.sql.files.maxPartitionBytes`` and prune columns and row groups."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_pin(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PIN_TABLE)


def read_geo(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, GEO_TABLE)


def read_user(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, USER_TABLE)


def read_sources(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The raw post, place and author tables of ``root``."""
    return read_pin(spark, root), read_geo(spark, root), read_user(spark, root)


LANDED_LINE_TABLE = "landed_line"
STREAM_RECORD_TABLE = "stream_record"
TENANT_RECORD_TABLE = "tenant_record"


def read_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the landed topic files: file_path, line_no, topic,
    partition_id, line."""
    return read_table(spark, root, LANDED_LINE_TABLE)


def read_stream_records(spark: SparkSession, root: str) -> DataFrame:
    """Records read from the three streams: stream_name, shard_id,
    sequence_number, partition_key, approximate_arrival_timestamp, data."""
    return read_table(spark, root, STREAM_RECORD_TABLE)


def read_tenant_records(spark: SparkSession, root: str) -> DataFrame:
    """Records read from the streams of the second namespace, with the same
    columns."""
    return read_table(spark, root, TENANT_RECORD_TABLE)
