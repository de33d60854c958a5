"""Grouped aggregates of the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_non_null(df: DataFrame, keys: Sequence[str | Column], column: str, alias: str) -> DataFrame:
    """Per group of ``keys`` (NULL is a group value), the number of rows whose
    ``column`` is not NULL.  Partial counts are taken on the map side, so a
    hot key costs one row per task in the shuffle."""
    return df.groupBy(*keys).agg(F.count(column).alias(alias))


def per_user_max(df: DataFrame, user_columns: Sequence[str], value: str) -> DataFrame:
    """One row per user (the combination of ``user_columns``, NULLs being
    values) with the largest ``value`` among its rows."""
    return df.groupBy(*user_columns).agg(F.max(value).alias(value))


def exact_median(df: DataFrame, keys: Sequence[str], value: str, alias: str, bucket_bits: int = 16) -> DataFrame:
    """Exact median of ``value`` per group of ``keys``, interpolated halfway
    between the two middle values for an even count, as a double; NULLs are
    ignored and a group without values gets NULL.

    No group's values are ever held together in one task:

    1. count rows per (group, value) - a partial aggregate, so a group with
       a third of all rows costs one row per distinct value per task;
    2. bucket the values by their high bits (``value >> bucket_bits``) and
       total each (group, bucket) - at most one row per bucket;
    3. turn the bucket totals into per-bucket starting ranks with a window
       over each group's buckets, and rank values within their own bucket
       with a window over (group, bucket) - for integer values that window
       never sees more than ``2 ** bucket_bits`` rows;
    4. pick the value(s) holding the middle rank(s).

    Window sorts spill to disk; nothing is collected to the driver.
    """
    v = F.col(value)
    bucket_of = F.shiftright(F.floor(v).cast("bigint"), bucket_bits)
    hist = (
        df.groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_counted", F.when(v.isNotNull(), F.col("_rows")).otherwise(F.lit(0)))
        .withColumn("_bucket", bucket_of)
    )
    # Within each (group, bucket): running count by value and the bucket total.
    bucket = Window.partitionBy(*keys, "_bucket")
    running = bucket.orderBy(v.asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.withColumn("_upto_in_bucket", F.sum("_counted").over(running)).withColumn(
        "_in_bucket", F.sum("_counted").over(bucket)
    )
    # Per group: where each bucket starts, and the group's total.
    in_group = Window.partitionBy(*keys)
    earlier = in_group.orderBy(F.asc_nulls_first("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = ranked.groupBy(*keys, "_bucket").agg(F.max("_in_bucket").alias("_in_bucket")).select(
        *[F.col(k).alias(f"_g_{k}") for k in keys],
        F.col("_bucket").alias("_g_bucket"),
        F.coalesce(F.sum("_in_bucket").over(earlier), F.lit(0)).alias("_base"),
        F.sum("_in_bucket").over(in_group).alias("_total"),
    )
    same_group = [F.col(k).eqNullSafe(F.col(f"_g_{k}")) for k in keys] + [F.col("_bucket").eqNullSafe(F.col("_g_bucket"))]
    cond = same_group[0]
    for c in same_group[1:]:
        cond = cond & c
    placed = ranked.join(buckets, cond).withColumn("_upto", F.col("_base") + F.col("_upto_in_bucket"))
    lower_rank = F.floor((F.col("_total") + 1) / 2)
    upper_rank = F.floor(F.col("_total") / 2) + 1

    def holds(rank: Column) -> Column:
        return v.isNotNull() & (F.col("_upto") - F.col("_counted") < rank) & (rank <= F.col("_upto"))

    picked = placed.groupBy(*keys).agg(
        F.max(F.when(holds(lower_rank), v)).cast("double").alias("_lo"),
        F.max(F.when(holds(upper_rank), v)).cast("double").alias("_hi"),
    )
    return picked.select(*keys, ((F.col("_lo") + F.col("_hi")) / 2).alias(alias))


def approx_median(df: DataFrame, keys: Sequence[str], value: str, alias: str, rank_error: float = 0.001) -> DataFrame:
    """Median per group from a mergeable quantile sketch: one of the group's
    non-NULL values whose rank is within ``rank_error`` times the count of the
    middle.  Memory per group is bounded by the sketch, not by the data."""
    accuracy = max(1, int(round(1.0 / rank_error)))
    return df.groupBy(*keys).agg(
        F.percentile_approx(value, 0.5, accuracy).cast("double").alias(alias)
    )
