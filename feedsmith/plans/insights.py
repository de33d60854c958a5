"""What the cleaned feeds tell about each other: why the joined table has the
size it has, and which tags go together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEEDS = ("pin", "geo", "user")


def join_coverage(pin: DataFrame, geo: DataFrame, user: DataFrame) -> DataFrame:
    """Per post key of the cleaned feeds: pin_rows, geo_rows, user_rows,
    joined_rows (rows of the inner join with that key) and outcome
    (``dropped``, ``single`` or ``multiplied``).

    Nothing is joined: the join holds the product of the three counts, and
    counting adds up in parts, so a hot key costs one row per task."""
    marks = None
    for name, feed in zip(FEEDS, (pin, geo, user)):
        rows = feed.where("ind IS NOT NULL").select(
            F.col("ind").cast("bigint").alias("ind"), *[F.lit(int(name == x)).alias(f"{x}_rows") for x in FEEDS]
        )
        marks = rows if marks is None else marks.union(rows)
    counts = marks.groupBy("ind").agg(*[F.sum(f"{x}_rows").alias(f"{x}_rows") for x in FEEDS])
    joined = counts.withColumn("joined_rows", F.col("pin_rows") * F.col("geo_rows") * F.col("user_rows"))
    outcome = F.when(F.col("joined_rows") == 0, "dropped").when(F.col("joined_rows") == 1, "single").otherwise("multiplied")
    return joined.withColumn("outcome", outcome)


def related_tags(pin: DataFrame) -> DataFrame:
    """Pairs of tags that share posts: tag, other_tag (later in binary order),
    posts_together, tag_posts, other_tag_posts, and lift, how many times more
    often than by chance they meet.

    ``pin``: cleaned posts.  A post is a key with the distinct tags of all its
    rows; posts without a key and empty tags are left out."""
    tags = pin.where("ind IS NOT NULL").select("ind", F.explode(F.split("tag_list", ",")).alias("tag"))
    tags = tags.select("ind", F.trim("tag").alias("tag")).where("tag <> ''").distinct()
    others = tags.select("ind", F.col("tag").alias("other_tag"))
    pairs = tags.join(others, "ind").where("tag < other_tag").groupBy("tag", "other_tag").agg(F.count("*").alias("posts_together"))
    posts = tags.groupBy("tag").agg(F.count("*").alias("tag_posts"))
    all_posts = tags.agg(F.count_distinct("ind").cast("double")).scalar()
    return (
        pairs.join(posts, "tag")
        .join(posts.select(F.col("tag").alias("other_tag"), F.col("tag_posts").alias("other_tag_posts")), "other_tag")
        .select(
            "tag", "other_tag", "posts_together", "tag_posts", "other_tag_posts",
            (F.col("posts_together") * all_posts / (F.col("tag_posts").cast("double") * F.col("other_tag_posts"))).alias("lift"),
        )
    )


# Reference SQL (DuckDB) over the cleaned tables.
JOIN_COVERAGE_SQL = """
SELECT ind, pin_rows, geo_rows, user_rows, pin_rows * geo_rows * user_rows AS joined_rows,
  CASE pin_rows * geo_rows * user_rows WHEN 0 THEN 'dropped' WHEN 1 THEN 'single' ELSE 'multiplied' END AS outcome
FROM (
  SELECT CAST(ind AS BIGINT) AS ind, COUNT(*) FILTER (feed = 'pin') AS pin_rows,
    COUNT(*) FILTER (feed = 'geo') AS geo_rows, COUNT(*) FILTER (feed = 'user') AS user_rows
  FROM (
    SELECT ind, 'pin' AS feed FROM clean_pin UNION ALL SELECT ind, 'geo' FROM clean_geo UNION ALL SELECT ind, 'user' FROM clean_user
  ) AS rows WHERE ind IS NOT NULL GROUP BY ind
) AS counts"""
RELATED_TAGS_SQL = """
SELECT * FROM (
  WITH tags AS (
    SELECT DISTINCT ind, tag FROM (SELECT ind, trim(unnest(string_split(tag_list, ','))) AS tag FROM clean_pin WHERE ind IS NOT NULL) AS t
    WHERE tag <> ''
  ),
  tagged AS (SELECT *, COUNT(*) OVER (PARTITION BY tag) AS n, (SELECT COUNT(DISTINCT ind) FROM tags) AS posts FROM tags)
  SELECT a.tag, b.tag AS other_tag, COUNT(*) AS posts_together, MAX(a.n) AS tag_posts, MAX(b.n) AS other_tag_posts,
    CAST(COUNT(*) AS DOUBLE) * MAX(a.posts) / (CAST(MAX(a.n) AS DOUBLE) * MAX(b.n)) AS lift
  FROM tagged AS a JOIN tagged AS b ON a.ind = b.ind AND a.tag < b.tag
  GROUP BY a.tag, b.tag
) AS related"""
