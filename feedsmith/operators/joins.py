"""The joined table of posts, places and authors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_posts(pin: DataFrame, geo: DataFrame, user: DataFrame) -> DataFrame:
    """Inner equi-join of cleaned posts, places and authors on ``ind``.

    One row per combination of pin, geo and user rows sharing a non-NULL key,
    so repeated keys multiply.  Output: the 11 post columns, then country,
    coordinates, timestamp, user_name, age, date_joined.

    All three inputs grow with the number of posts, so no side is broadcast
    by hint; Spark chooses (AQE switches to a broadcast join at run time only
    when a side is measured to be small).  Both joins are on the same key, so
    the result of the first join keeps its hash partitioning and the second
    join shuffles only the author side.  NULL keys are filtered before the
    shuffle (inferred ``isnotnull``), so they cannot pile up in one task.  A
    key repeated very often is split over several tasks where
    ``spark.sql.adaptive.forceOptimizeSkewedJoin`` is on, as
    :func:`feedsmith.session.build_session` sets it: Spark otherwise keeps
    the partitioning for the second join rather than split it.
    """
    key = F.col("ind").cast("bigint")
    p = pin.withColumn("_k", key)
    g = geo.withColumn("_k", key).drop("ind")
    u = user.withColumn("_k", key).drop("ind")
    joined = p.join(g, "_k", "inner").join(u, "_k", "inner")
    return joined.select(
        F.col("ind"),
        "unique_id", "title", "description", "follower_count", "poster_name",
        "tag_list", "is_image_or_video", "image_src", "save_location", "category",
        "country", "coordinates", "timestamp", "user_name", "age", "date_joined",
    )


def clean_and_join_colocated(pin_raw: DataFrame, geo_raw: DataFrame, user_raw: DataFrame,
                             partitions: int | None = None) -> DataFrame:
    """The cleaned, joined table with one shuffle per input instead of two.

    Each raw table is hash-partitioned once by its post key (rows without a
    key are dropped first: they cannot join); the whole-row dedup then finds
    every copy of a row in its key's partition, and both joins find their
    partners there too, so neither needs another exchange.  Result equals
    cleaning each table and calling :func:`join_posts`.

    Use it when post keys are known not to be hot (one post per key by
    design): all rows of a key share one task, and the fixed partitioning
    cannot be split by adaptive skew handling.  With unknown data keep the
    default plan, whose dedup hashes whole rows."""
    from feedsmith.operators.cleaning import clean_geo_rows, clean_pin_rows, clean_user_rows, dedup_rows

    spark = pin_raw.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def keyed(df: DataFrame, key) -> DataFrame:
        with_key = df.withColumn("_k", key.cast("bigint")).where(F.col("_k").isNotNull())
        return dedup_rows(with_key.repartition(n, "_k"))

    pin = keyed(pin_raw, F.col("index").try_cast("int"))
    geo = keyed(geo_raw, F.col("ind"))
    user = keyed(user_raw, F.col("ind"))
    # The key column itself is carried through, so its partitioning is kept.
    p = clean_pin_rows(pin, carry=("_k",))
    g = clean_geo_rows(geo, carry=("_k",)).drop("ind")
    u = clean_user_rows(user, carry=("_k",)).drop("ind")
    joined = p.join(g, "_k", "inner").join(u, "_k", "inner")
    return joined.select(
        F.col("ind"),
        "unique_id", "title", "description", "follower_count", "poster_name",
        "tag_list", "is_image_or_video", "image_src", "save_location", "category",
        "country", "coordinates", "timestamp", "user_name", "age", "date_joined",
    )


# Reference SQL (DuckDB dialect) of the joined table, a common table
# expression over clean_pin, clean_geo and clean_user.
JOIN_POSTS_SQL = """
joined AS (
  SELECT p.ind, p.unique_id, p.title, p.description, p.follower_count, p.poster_name,
    p.tag_list, p.is_image_or_video, p.image_src, p.save_location, p.category,
    g.country, g.coordinates, g."timestamp", u.user_name, u.age, u.date_joined
  FROM clean_pin AS p
  JOIN clean_geo AS g ON p.ind = g.ind
  JOIN clean_user AS u ON p.ind = u.ind
)"""


def with_joined_posts(select_sql: str) -> str:
    """A complete reference query: the cleaners and the join as common table
    expressions, then ``select_sql`` over ``joined`` (or the cleaned tables)."""
    from feedsmith.operators.cleaning import CLEAN_GEO_SQL, CLEAN_PIN_SQL, CLEAN_USER_SQL

    return "WITH " + ",".join([CLEAN_PIN_SQL, CLEAN_GEO_SQL, CLEAN_USER_SQL, JOIN_POSTS_SQL]) + "\n" + select_sql
