"""Active posters and median followers for any range of dates, from stored
summaries of single days.

A day's summary has a fixed largest size, however many posts the day has, and
summaries merge without adding error.  So a range of years costs a few hundred
small rows instead of a scan of the posts.  Posts that arrive late need no
rewrite: store their own summary beside the day's first one.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.functions.times import utc_date

#: 2 ** 14 registers: the number of posters has a standard error of 0.8 %.
POSTER_SKETCH = 14
#: The median's rank is within 0.3 % of the middle in 99 of 100 cases.
FOLLOWER_SKETCH = 1000


def summarise_days(posts: DataFrame) -> DataFrame:
    """One row per UTC date of ``posts`` (the joined table): post_date, posts,
    and sketches of the different posters and of the follower counts.  Posts
    without a time are left out."""
    return posts.where("timestamp IS NOT NULL").groupBy(utc_date("timestamp").alias("post_date")).agg(
        F.count("*").alias("posts"),
        F.hll_sketch_agg("poster_name", POSTER_SKETCH).alias("posters"),
        F.kll_sketch_agg_bigint(F.col("follower_count").cast("bigint"), FOLLOWER_SKETCH).alias("followers"),
    )


def year_ranges(first: int, last: int) -> list[tuple[date, date]]:
    """Every run of whole calendar years from ``first`` to ``last``."""
    return [(date(a, 1, 1), date(b, 12, 31)) for a in range(first, last + 1) for b in range(a, last + 1)]


def audience_in_ranges(spark: SparkSession, days: DataFrame, ranges: Iterable[tuple[date, date]]) -> DataFrame:
    """One row per inclusive range of dates, answered from the summaries in
    ``days``: from_date, to_date, posts (exact), posters and
    median_follower_count (estimates).  A range without posts, or whose end lies
    before its start, has 0 posts, 0 posters and no median."""
    wanted = spark.createDataFrame(sorted(set(ranges)), "from_date date, to_date date")
    dates = F.when(F.col("from_date") <= F.col("to_date"), F.sequence("from_date", "to_date"))
    merged = (
        wanted.withColumn("post_date", F.explode_outer(dates))
        .join(days, "post_date", "left")
        .groupBy("from_date", "to_date")
        .agg(
            F.coalesce(F.sum("posts"), F.lit(0)).alias("posts"),
            F.hll_union_agg("posters").alias("posters"),
            F.kll_merge_agg_bigint("followers").alias("followers"),
        )
    )
    median = F.when(F.kll_sketch_get_n_bigint("followers") > 0, F.kll_sketch_get_quantile_bigint("followers", F.lit(0.5)))
    return merged.select(
        "from_date", "to_date", "posts",
        F.coalesce(F.hll_sketch_estimate("posters"), F.lit(0)).alias("posters"),
        median.cast("double").alias("median_follower_count"),
    )
