"""Delivery quality of the record streams.

Streams deliver some records twice (same shard and sequence number) and
senders resend some payloads under a new key and sequence number.  This
report counts both per stream, with payloads that are NULL or not valid
UTF-8, so an ingestion run can be checked before its tables are trusted.

Records are first collapsed per stream position and payload (a partial
aggregate: a payload repeated across a third of the stream costs one row
per task), and everything else is derived from those counts.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stream_delivery_quality(records: DataFrame) -> DataFrame:
    """Per stream: records, redelivered (records beyond the first at a
    stream position), resent (positions beyond the first carrying the same
    non-NULL payload), null_payloads and invalid_utf8 (non-NULL payloads
    that are not valid UTF-8)."""
    positions = records.groupBy("stream_name", "shard_id", "sequence_number", "data").agg(
        F.count(F.lit(1)).alias("_n")
    )
    data = F.col("data")
    per_stream = positions.groupBy("stream_name").agg(
        F.sum("_n").cast("bigint").alias("records"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("redelivered"),
        F.coalesce(F.sum(F.when(data.isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_payloads"),
        F.coalesce(
            F.sum(F.when(data.isNotNull() & ~F.is_valid_utf8(data.cast("string")), F.col("_n"))), F.lit(0)
        ).cast("bigint").alias("invalid_utf8"),
    )
    resent = (
        positions.where(data.isNotNull())
        .groupBy("stream_name", "data")
        .agg(F.count(F.lit(1)).alias("_k"))
        .groupBy("stream_name")
        .agg(F.sum(F.col("_k") - 1).cast("bigint").alias("resent"))
    )
    joined = per_stream.join(resent, "stream_name", "left")
    return joined.select(
        "stream_name", "records", "redelivered",
        F.coalesce(F.col("resent"), F.lit(0)).cast("bigint").alias("resent"),
        "null_payloads", "invalid_utf8",
    )


def late_arrivals(records: DataFrame, min_gap: timedelta = timedelta(hours=1)) -> DataFrame:
    """Records that arrived ``min_gap`` (above zero) or more after the one
    before them in their stream and shard: their position, previous_arrival
    and gap_seconds.  A shard's first record isn't listed.

    Time is cut into spans of ``min_gap``.  A gap that long ends at the first
    record of a span and starts at the last one of the span before, so only
    these are compared, however many records a shard has."""
    arrival = "approximate_arrival_timestamp"
    length = F.lit(min_gap // timedelta(microseconds=1))
    micros = F.unix_micros(arrival)
    spans = records.where(F.col(arrival).isNotNull()).groupBy("stream_name", "shard_id", (micros - F.pmod(micros, length)).alias("span")).agg(
        F.min(F.struct(arrival, "sequence_number")).alias("first"), F.max(arrival).alias("last")
    )
    before = F.lag("last").over(Window.partitionBy("stream_name", "shard_id").orderBy("span"))
    gaps = spans.select("stream_name", "shard_id", "first.sequence_number", f"first.{arrival}", before.alias("previous_arrival"))
    gap = F.unix_micros(arrival) - F.unix_micros("previous_arrival")
    return gaps.where(gap >= length).withColumn("gap_seconds", gap / 1_000_000)


LATE_ARRIVALS_SQL = """
SELECT stream_name, shard_id, sequence_number, approximate_arrival_timestamp, previous_arrival,
  (epoch_us(approximate_arrival_timestamp) - epoch_us(previous_arrival)) / 1e6 AS gap_seconds
FROM (
  SELECT *, LAG(approximate_arrival_timestamp) OVER (
    PARTITION BY stream_name, shard_id ORDER BY approximate_arrival_timestamp, sequence_number
  ) AS previous_arrival
  FROM (
    SELECT stream_name, shard_id, sequence_number, approximate_arrival_timestamp FROM stream_record
    UNION SELECT stream_name, shard_id, sequence_number, approximate_arrival_timestamp FROM tenant_record
  ) AS records
) AS ordered
WHERE approximate_arrival_timestamp >= previous_arrival + INTERVAL 1 HOUR"""

STREAM_DELIVERY_QUALITY_SQL = """
WITH positions AS (
  SELECT stream_name, shard_id, sequence_number, data, COUNT(*) AS n
  FROM stream_record GROUP BY stream_name, shard_id, sequence_number, data
),
per_stream AS (
  SELECT stream_name, CAST(SUM(n) AS BIGINT) AS records, CAST(SUM(n - 1) AS BIGINT) AS redelivered,
    CAST(COALESCE(SUM(CASE WHEN data IS NULL THEN n END), 0) AS BIGINT) AS null_payloads,
    CAST(COALESCE(SUM(CASE WHEN data IS NOT NULL AND try(decode(data)) IS NULL THEN n END), 0) AS BIGINT) AS invalid_utf8
  FROM positions GROUP BY stream_name
),
resent AS (
  SELECT stream_name, CAST(SUM(k - 1) AS BIGINT) AS resent FROM (
    SELECT stream_name, data, COUNT(*) AS k FROM positions WHERE data IS NOT NULL GROUP BY stream_name, data
  ) AS t GROUP BY stream_name
)
SELECT p.stream_name, p.records, p.redelivered, CAST(COALESCE(r.resent, 0) AS BIGINT) AS resent,
  p.null_payloads, p.invalid_utf8
FROM per_stream AS p LEFT JOIN resent AS r ON p.stream_name = r.stream_name"""
