"""Duplicate removal on streams.

* :func:`exact_dedup` keeps one row per distinct record over the whole
  stream, across micro-batches and restarts, with the seen records in the
  checkpointed state store.  The state grows with the number of distinct
  records; the RocksDB state store keeps it on local disk and in the
  checkpoint rather than in executor memory.
* :func:`start_bounded_dedup` judges duplicates only within a delay on arrival
  time.  What it has to remember are the rows that it wrote for the arrival
  days of the current batch, however long the stream runs; copies that arrive
  further apart both pass, and no record is lost for being late.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedsmith.session import path_exists


def record_fingerprint(fields: Sequence[str]) -> Column:
    """SHA-256 of a record's fields, NULLs and field boundaries included, as
    32 bytes: a compact state key for very wide records.  Times count to the
    microsecond."""
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timeZone": "UTC"}
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(f) for f in fields]), options), 256))


def exact_dedup(rows: DataFrame, fields: Sequence[str], fingerprint: bool = False) -> DataFrame:
    """One row per distinct combination of ``fields`` (NULLs equal) over the
    whole stream; the first arrival is kept.

    With ``fingerprint=True`` the state holds a 32-byte SHA-256 of each
    record instead of the record itself; for posts with long descriptions
    that cuts the state by orders of magnitude, at the price of treating
    two records with the same SHA-256 as equal."""
    if not fingerprint:
        return rows.dropDuplicates(list(fields))
    return rows.withColumn("_fingerprint", record_fingerprint(fields)).dropDuplicates(["_fingerprint"]).drop(
        "_fingerprint"
    )


def start_bounded_dedup(rows: DataFrame, fields: Sequence[str], table_path: str, checkpoint: str,
                        arrival: str = "approximate_arrival_timestamp", delay: str = "10 minutes") -> StreamingQuery:
    """Append the streaming ``rows`` to a Parquet table at ``table_path``
    without any that equals, in ``fields``, one that arrived at most ``delay``
    before or after it.  Works off what is there, then stops.

    Copies meet within a micro-batch, or as a row of the batch and one written
    before; the table is partitioned by day of arrival (``arrival_day``), and
    only the days around the batch's rows are read.  A batch that is repeated
    after a failure finds its own rows and adds nothing."""
    span = F.expr(f"INTERVAL {delay}")
    key = F.struct(*fields)

    def append(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        order = Window.partitionBy(*fields).orderBy(arrival)
        before = F.lag(arrival).over(order)
        fresh = batch.withColumn("_again", F.coalesce(F.col(arrival) <= before + span, before.isNotNull())).where("NOT _again")
        fresh = fresh.drop("_again").withColumn("arrival_day", F.to_date(arrival)).persist()
        days = {d for r in fresh.select(F.to_date(F.col(arrival) - span), F.to_date(F.col(arrival) + span)).distinct().collect() for d in r}
        if path_exists(spark, table_path) and days:
            written = spark.read.schema(fresh.schema).parquet(table_path).where(F.col("arrival_day").isin(list(days)))
            seen = written.select(key.alias("_seen"), F.col(arrival).alias("_at"))
            near = (F.col("_at") >= F.col(arrival) - span) & (F.col("_at") <= F.col(arrival) + span)
            new = fresh.join(seen, key.eqNullSafe(F.col("_seen")) & near, "left_anti")
        else:
            new = fresh
        new.write.mode("append").partitionBy("arrival_day").parquet(table_path)
        fresh.unpersist()

    return rows.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
