"""The most used tags of each day, kept live in memory of fixed size.

A day's state is a summary of its frequent tags, which merges across tasks and
micro-batches.  It stays the same size however many different tags there are,
and a tag that everyone uses costs one summary per task in the shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.functions.sentinels import null_sentinel
from feedsmith.functions.times import utc_date
from feedsmith.schemas import PIN_SENTINELS

#: Tags that a day's summary follows.  Its counts are off by at most 0.03 % of
#: the day's uses of all tags.
TRACKED = 10_000
MAX_ERROR = 0.001


def top_tags_by_day(pins: DataFrame, share: float = 0.01, arrival: str = "approximate_arrival_timestamp") -> DataFrame:
    """Per UTC date of ``arrival``, the tags that make up at least ``share`` of
    the day's uses of tags: arrival_date, tag and uses, the estimated number of
    records that have the tag.

    ``pins``: decoded post records, streaming or not.  A tag counts once per
    record, and repeated records count again.  Keep a stream's result up to date
    with :func:`feedsmith.streaming.sinks.keep_result`."""
    if not MAX_ERROR < share <= 1:
        raise ValueError(f"share must be above {MAX_ERROR} and at most 1, not {share}")
    names = F.transform(F.split(null_sentinel("tag_list", PIN_SENTINELS["tag_list"]), ","), lambda t: F.trim(t))
    tags = pins.select(utc_date(arrival).alias("arrival_date"), F.explode(F.array_distinct(names)).alias("tag")).where("tag <> ''")
    most = math.ceil(1 / (share - MAX_ERROR))
    days = tags.groupBy("arrival_date").agg(
        F.count("*").alias("all_uses"), F.expr(f"approx_top_k_accumulate(tag, {TRACKED})").alias("summary")
    )
    return (
        days.select("arrival_date", "all_uses", F.explode(F.expr(f"approx_top_k_estimate(summary, {most})")).alias("top"))
        .where(F.col("top.count") >= share * F.col("all_uses"))
        .select("arrival_date", F.col("top.item").alias("tag"), F.col("top.count").alias("uses"))
    )
