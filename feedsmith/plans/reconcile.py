"""Checks the batch path against the streaming path, post by post."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.functions.times import utc_date
from feedsmith.schemas import CLEAN_GEO_COLUMNS, CLEAN_PIN_COLUMNS, CLEAN_USER_COLUMNS

CLEAN_COLUMNS = {"pin": CLEAN_PIN_COLUMNS, "geo": CLEAN_GEO_COLUMNS, "user": CLEAN_USER_COLUMNS}


def reconcile_topics(batch: dict[str, DataFrame], stream: dict[str, DataFrame]) -> DataFrame:
    """Per topic and post key, how the cleaned rows of two paths compare.

    ``batch`` and ``stream`` map each topic to its cleaned table.  batch_rows
    and stream_rows count the distinct rows of either side, common_rows those
    found on both; status is ``batch_only``, ``stream_only``, ``same`` or
    ``different``.  Streams keep the day an author joined without its time, so
    only the day is compared.  Rows without a key are left out."""

    def side(topic: str, df: DataFrame, in_batch: bool) -> DataFrame:
        if topic == "user":
            df = df.withColumn("date_joined", utc_date("date_joined"))
        return df.where(F.col("ind").isNotNull()).select(
            *CLEAN_COLUMNS[topic], F.lit(in_batch).alias("_batch"), F.lit(not in_batch).alias("_stream")
        )

    def compared(topic: str) -> DataFrame:
        both = side(topic, batch[topic], True).unionByName(side(topic, stream[topic], False))
        # Whole rows are grouped first, so copies of one post's row cost little.
        rows = both.groupBy(*CLEAN_COLUMNS[topic]).agg(F.max("_batch").alias("b"), F.max("_stream").alias("s"))
        return rows.groupBy(F.lit(topic).alias("topic"), F.col("ind").cast("bigint").alias("ind")).agg(
            F.count_if("b").alias("batch_rows"), F.count_if("s").alias("stream_rows"),
            F.count_if(F.col("b") & F.col("s")).alias("common_rows"),
        )

    counts = reduce(DataFrame.unionByName, [compared(t) for t in CLEAN_COLUMNS])
    same = (F.col("common_rows") == F.col("batch_rows")) & (F.col("common_rows") == F.col("stream_rows"))
    return counts.withColumn(
        "status",
        F.when(F.col("stream_rows") == 0, "batch_only").when(F.col("batch_rows") == 0, "stream_only")
        .when(same, "same").otherwise("different"),
    )
