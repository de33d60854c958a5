"""Posts over time: every version that a post's record went through."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.functions.counts import follower_count_scaled
from feedsmith.operators.cleaning import clean_pin_rows
from feedsmith.schemas import CLEAN_PIN_COLUMNS
from feedsmith.streaming.decode import decode_records

ARRIVAL = "approximate_arrival_timestamp"


def arrival_order() -> Column:
    """Sorts decoded records by arrival; those of one instant by sequence
    number (a number in text form), shard and place in the payload."""
    number = F.ltrim(F.col("sequence_number"), F.lit("0"))
    return F.struct(ARRIVAL, F.length(number).alias("digits"), number.alias("number"), "shard_id", "element_no")


def post_version_history(records: DataFrame) -> DataFrame:
    """The versions of each post in stream ``records``: the cleaned post with
    follower counts in full (``1.5k`` is 1500), version (from 1), valid_from
    and valid_to (NULL for the current one).

    A version begins when any column changes, also back to an older value.  Of
    records that arrive at one instant the last counts.

    A post's records are compared day by day, and its days with each other, so
    that a post with very many records is spread over several tasks."""
    decoded = decode_records(records, "pin").where(F.col("index").isNotNull())
    counted = decoded.withColumns({"_order": arrival_order(), "_followers": follower_count_scaled("follower_count")})
    cleaned = clean_pin_rows(counted, carry=(ARRIVAL, "_order", "_followers")).withColumn("follower_count", F.col("_followers"))
    states = (
        cleaned.groupBy("ind", F.col(ARRIVAL).alias("valid_from"))
        .agg(F.max_by(F.struct(*CLEAN_PIN_COLUMNS), "_order").alias("state"))
        .withColumn("day", F.date_trunc("day", "valid_from"))
    )
    in_day = Window.partitionBy("ind", "day").orderBy("valid_from")
    over_days = Window.partitionBy("ind").orderBy("day")

    last = states.groupBy("ind", "day").agg(F.max_by("state", "valid_from").alias("last"))
    carried = last.select("ind", "day", F.lag("last").over(over_days).alias("carried"))
    changes = (
        states.withColumn("before", F.lag("state").over(in_day))
        .join(carried, ["ind", "day"])
        .where(~F.col("state").eqNullSafe(F.coalesce("before", "carried")))
        .select("ind", "day", "valid_from", "state")
    )
    days = changes.groupBy("ind", "day").agg(F.count("*").alias("n"), F.min("valid_from").alias("first"))
    placed = days.select(
        "ind", "day",
        F.coalesce(F.sum("n").over(over_days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
        F.lead("first").over(over_days).alias("next_day"),
    )
    numbered = changes.withColumns({"number": F.row_number().over(in_day), "next": F.lead("valid_from").over(in_day)})
    return numbered.join(placed, ["ind", "day"]).select(
        "state.*",
        (F.col("earlier") + F.col("number")).cast("int").alias("version"),
        "valid_from",
        F.coalesce("next", "next_day").alias("valid_to"),
    )
