"""Cleaning profile of the raw feeds: how many raw rows each cleaning rule
touches, so a run's dirt can be watched over time.

Each table is grouped once by all its columns with a row count (a partial
aggregate, so identical rows - however many - collapse on the map side);
every check is then a count-weighted sum over the distinct rows.  Output is
long: one row per table and check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.functions.counts import follower_count_to_int
from feedsmith.functions.sentinels import null_sentinel
from feedsmith.functions.times import parse_local_timestamp
from feedsmith.schemas import AGE_GROUPS, PIN_SENTINELS, SAVE_LOCATION_LABEL


def _profile(df: DataFrame, feed: str, checks: dict[str, Column]) -> DataFrame:
    grouped = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    sums = [F.sum(n).alias("rows"), F.sum(n - 1).alias("duplicate_rows")]
    sums += [F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).alias(name) for name, cond in checks.items()]
    totals = grouped.agg(*sums)
    names = ["rows", "duplicate_rows", *checks]
    pairs = F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("rows")) for c in names])
    return totals.select(F.explode(pairs).alias("p")).select(F.lit(feed).alias("feed"), "p.check", "p.rows")


def cleaning_profile(pin: DataFrame, geo: DataFrame, user: DataFrame) -> DataFrame:
    """Rows touched by each cleaning rule, per raw table: ``feed``,
    ``check``, ``rows``."""
    pin_checks = {"null_key": F.col("index").isNull()}
    for column, values in PIN_SENTINELS.items():
        pin_checks[f"placeholder_{column}"] = F.col(column).isin(list(values))
    readable = null_sentinel("follower_count", PIN_SENTINELS["follower_count"])
    pin_checks["unreadable_follower_count"] = readable.isNotNull() & follower_count_to_int(readable).isNull()
    pin_checks["missing_save_label"] = F.col("save_location").isNotNull() & ~F.col("save_location").contains(
        SAVE_LOCATION_LABEL
    )
    lat, lon = F.col("latitude"), F.col("longitude")
    geo_checks = {
        "null_key": F.col("ind").isNull(),
        "unreadable_timestamp": F.col("timestamp").isNotNull() & parse_local_timestamp("timestamp").isNull(),
        "null_coordinates": lat.isNull() | lon.isNull(),
        "coordinates_out_of_range": ~lat.between(-90, 90) | ~lon.between(-180, 180),
    }
    lowest_band = min(lo for _, lo, _ in AGE_GROUPS)
    user_checks = {
        "null_key": F.col("ind").isNull(),
        "unreadable_date_joined": F.col("date_joined").isNotNull() & parse_local_timestamp("date_joined").isNull(),
        "incomplete_name": F.col("first_name").isNull() | F.col("last_name").isNull(),
        "age_in_fallback_group": F.col("age").isNull() | (F.col("age") < lowest_band),
    }
    return (
        _profile(pin, "pin", pin_checks)
        .unionByName(_profile(geo, "geo", geo_checks))
        .unionByName(_profile(user, "user", user_checks))
    )


def _cleaning_profile_sql() -> str:
    from feedsmith.operators.cleaning import lenient_int_sql, local_time_sql

    def long(feed: str, names: list[str]) -> str:
        return " UNION ALL ".join(
            f"SELECT '{feed}' AS feed, '{c}' AS \"check\", CAST({c} AS BIGINT) AS rows FROM {feed}_totals" for c in names
        )

    fc = "CASE WHEN follower_count = 'User Info Error' THEN NULL ELSE follower_count END"
    fc_int = lenient_int_sql(f"replace(replace({fc}, 'k', '000'), 'M', '000000')")
    pin_ph = {c: " OR ".join(f"{c} = '{v}'" for v in vals) for c, vals in PIN_SENTINELS.items()}
    pin_cols = ["rows", "duplicate_rows", "null_key"] + [f"placeholder_{c}" for c in PIN_SENTINELS] + [
        "unreadable_follower_count", "missing_save_label"]
    geo_cols = ["rows", "duplicate_rows", "null_key", "unreadable_timestamp", "null_coordinates", "coordinates_out_of_range"]
    user_cols = ["rows", "duplicate_rows", "null_key", "unreadable_date_joined", "incomplete_name", "age_in_fallback_group"]
    ph_sums = ", ".join(f"COALESCE(SUM(CASE WHEN {cond} THEN n END), 0) AS placeholder_{c}" for c, cond in pin_ph.items())
    return f"""
WITH pin_g AS (SELECT *, COUNT(*) AS n FROM pin_post GROUP BY ALL),
pin_totals AS (
  SELECT SUM(n) AS rows, SUM(n - 1) AS duplicate_rows, COALESCE(SUM(CASE WHEN "index" IS NULL THEN n END), 0) AS null_key,
    {ph_sums},
    COALESCE(SUM(CASE WHEN ({fc}) IS NOT NULL AND ({fc_int}) IS NULL THEN n END), 0) AS unreadable_follower_count,
    COALESCE(SUM(CASE WHEN save_location IS NOT NULL AND NOT contains(save_location, 'Local save in') THEN n END), 0)
      AS missing_save_label
  FROM pin_g),
geo_g AS (SELECT *, COUNT(*) AS n FROM geo_point GROUP BY ALL),
geo_totals AS (
  SELECT SUM(n) AS rows, SUM(n - 1) AS duplicate_rows, COALESCE(SUM(CASE WHEN ind IS NULL THEN n END), 0) AS null_key,
    COALESCE(SUM(CASE WHEN "timestamp" IS NOT NULL AND ({local_time_sql('"timestamp"')}) IS NULL THEN n END), 0)
      AS unreadable_timestamp,
    COALESCE(SUM(CASE WHEN latitude IS NULL OR longitude IS NULL THEN n END), 0) AS null_coordinates,
    COALESCE(SUM(CASE WHEN NOT latitude BETWEEN -90 AND 90 OR NOT longitude BETWEEN -180 AND 180 THEN n END), 0)
      AS coordinates_out_of_range
  FROM geo_g),
user_g AS (SELECT *, COUNT(*) AS n FROM user_profile GROUP BY ALL),
user_totals AS (
  SELECT SUM(n) AS rows, SUM(n - 1) AS duplicate_rows, COALESCE(SUM(CASE WHEN ind IS NULL THEN n END), 0) AS null_key,
    COALESCE(SUM(CASE WHEN date_joined IS NOT NULL AND ({local_time_sql('date_joined')}) IS NULL THEN n END), 0)
      AS unreadable_date_joined,
    COALESCE(SUM(CASE WHEN first_name IS NULL OR last_name IS NULL THEN n END), 0) AS incomplete_name,
    COALESCE(SUM(CASE WHEN age IS NULL OR age < 18 THEN n END), 0) AS age_in_fallback_group
  FROM user_g)
{long('pin', pin_cols)} UNION ALL {long('geo', geo_cols)} UNION ALL {long('user', user_cols)}"""


# Reference SQL (DuckDB) of the cleaning profile over the source tables.
CLEANING_PROFILE_SQL = _cleaning_profile_sql()
