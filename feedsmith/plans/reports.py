"""Reports over the joined table of posts, places and authors.

Every report takes the joined DataFrame (see
:func:`feedsmith.operators.joins.join_posts`, or a stored snapshot of it) and
returns a small DataFrame.  Text is compared exactly: case and white space
matter, and NULL is a group value of its own.  Year windows are calendar
years in UTC, written as instant ranges so that a Parquet snapshot scan can
push them down.

Each report has reference SQL beside it, in the DuckDB dialect, over the
``joined`` common table expression (see
:func:`feedsmith.operators.joins.with_joined_posts`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.functions.groups import age_group
from feedsmith.functions.times import in_years, utc_year
from feedsmith.operators.aggregates import approx_median, count_non_null, exact_median, per_user_max
from feedsmith.operators.ranking import rank_in_group, top_k, top_per_group
from feedsmith.schemas import JOIN_YEARS, POST_YEARS

USER_KEY = ("user_name", "age", "date_joined")

_AGE_GROUP_SQL = (
    "CASE WHEN age BETWEEN 18 AND 24 THEN '18-24' WHEN age BETWEEN 25 AND 35 THEN '25-35'"
    " WHEN age BETWEEN 36 AND 50 THEN '36-50' WHEN age >= 51 THEN '50+' ELSE 'NA' END"
)


# ---------------------------------------------------------------- categories

def category_counts_by_country(joined: DataFrame) -> DataFrame:
    """Per country and category, the rows with a non-NULL category (the NULL
    category has count 0)."""
    return count_non_null(joined, ["country", "category"], "category", "category_count")


CATEGORY_COUNTS_BY_COUNTRY_SQL = """
SELECT country, category, COUNT(category) AS category_count
FROM joined GROUP BY country, category"""


def category_rank_by_country(joined: DataFrame) -> DataFrame:
    """Every category of a country ranked by count, ties sharing a rank."""
    counts = category_counts_by_country(joined)
    return rank_in_group(counts, ["country"], [F.desc("category_count")], "category_rank")


CATEGORY_RANK_BY_COUNTRY_SQL = """
SELECT country, category, COUNT(category) AS category_count,
  CAST(RANK() OVER (PARTITION BY country ORDER BY COUNT(category) DESC) AS INTEGER) AS category_rank
FROM joined GROUP BY country, category"""


def top_category_by_country(joined: DataFrame) -> DataFrame:
    """Most-posted categories of each country, ties kept, sorted by country."""
    counts = category_counts_by_country(joined)
    top = top_per_group(counts, ["country"], [F.desc("category_count")])
    return top.orderBy(F.asc_nulls_first("country"))


TOP_CATEGORY_BY_COUNTRY_SQL = """
SELECT country, category, category_count FROM (
  SELECT country, category, COUNT(category) AS category_count,
    RANK() OVER (PARTITION BY country ORDER BY COUNT(category) DESC) AS r
  FROM joined GROUP BY country, category) AS t
WHERE r = 1 ORDER BY country NULLS FIRST"""


def _category_counts_by_post_year(joined: DataFrame, years: tuple[int, int]) -> DataFrame:
    lo, hi = years
    in_window = joined.where(in_years("timestamp", lo, hi))
    return count_non_null(in_window, [utc_year("timestamp").alias("post_year"), "category"], "category", "category_count")


def category_counts_by_year(joined: DataFrame, years: tuple[int, int] = POST_YEARS) -> DataFrame:
    """Post counts of every category per post year within ``years``."""
    return _category_counts_by_post_year(joined, years)


CATEGORY_COUNTS_BY_YEAR_SQL = """
SELECT CAST(year("timestamp") AS INTEGER) AS post_year, category, COUNT(category) AS category_count
FROM joined WHERE year("timestamp") BETWEEN 2018 AND 2022
GROUP BY 1, 2"""


def top_category_by_year(joined: DataFrame, years: tuple[int, int] = POST_YEARS) -> DataFrame:
    """Most-posted categories per post year within ``years``, ties kept,
    sorted by year."""
    counts = _category_counts_by_post_year(joined, years)
    top = top_per_group(counts, ["post_year"], [F.desc("category_count")])
    return top.orderBy("post_year")


TOP_CATEGORY_BY_YEAR_SQL = """
SELECT post_year, category, category_count FROM (
  SELECT CAST(year("timestamp") AS INTEGER) AS post_year, category, COUNT(category) AS category_count,
    RANK() OVER (PARTITION BY CAST(year("timestamp") AS INTEGER) ORDER BY COUNT(category) DESC) AS r
  FROM joined WHERE year("timestamp") BETWEEN 2018 AND 2022
  GROUP BY 1, 2) AS t
WHERE r = 1 ORDER BY post_year"""


def top_category_by_age_group(joined: DataFrame) -> DataFrame:
    """Most-posted categories per author age group, ties kept."""
    counts = count_non_null(joined, [age_group("age").alias("age_group"), "category"], "category", "category_count")
    return top_per_group(counts, ["age_group"], [F.desc("category_count")])


TOP_CATEGORY_BY_AGE_GROUP_SQL = f"""
SELECT age_group, category, category_count FROM (
  SELECT {_AGE_GROUP_SQL} AS age_group, category, COUNT(category) AS category_count,
    RANK() OVER (PARTITION BY {_AGE_GROUP_SQL} ORDER BY COUNT(category) DESC) AS r
  FROM joined GROUP BY 1, 2) AS t
WHERE r = 1"""


# ------------------------------------------------------------------ posters

def poster_followers_by_country(joined: DataFrame) -> DataFrame:
    """Highest follower count of every country and poster pair, sorted by
    followers descending (NULL last), then by both names, so that equal counts
    can be sorted in several tasks."""
    best = joined.groupBy("country", "poster_name").agg(F.max("follower_count").alias("follower_count"))
    return best.orderBy(F.desc_nulls_last("follower_count"), "country", "poster_name")


POSTER_FOLLOWERS_BY_COUNTRY_SQL = """
SELECT country, poster_name, MAX(follower_count) AS follower_count
FROM joined GROUP BY country, poster_name ORDER BY follower_count DESC NULLS LAST"""


def _poster_best(joined: DataFrame) -> DataFrame:
    return joined.groupBy("country", "poster_name").agg(F.max("follower_count").alias("follower_count"))


def country_of_top_poster(joined: DataFrame) -> DataFrame:
    """The country whose poster has the most followers, with that count; ties
    go to the smallest country (binary order, NULL last).  One row."""
    best = _poster_best(joined)
    return best.orderBy(F.desc_nulls_last("follower_count"), F.asc_nulls_last("country")).limit(1).select(
        "country", "follower_count"
    )


COUNTRY_OF_TOP_POSTER_SQL = """
SELECT country, follower_count FROM (
  SELECT country, poster_name, MAX(follower_count) AS follower_count
  FROM joined GROUP BY country, poster_name) AS t
ORDER BY follower_count DESC NULLS LAST, country ASC NULLS LAST LIMIT 1"""


def top_poster_by_country(joined: DataFrame) -> DataFrame:
    """Only the most-followed posters of each country, ties kept; NULL counts
    rank below every number."""
    return top_per_group(_poster_best(joined), ["country"], [F.desc_nulls_last("follower_count")])


TOP_POSTER_BY_COUNTRY_SQL = """
SELECT country, poster_name, follower_count FROM (
  SELECT country, poster_name, MAX(follower_count) AS follower_count,
    RANK() OVER (PARTITION BY country ORDER BY MAX(follower_count) DESC NULLS LAST) AS r
  FROM joined GROUP BY country, poster_name) AS t
WHERE r = 1"""


def top_k_posters_by_followers(joined: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` country and poster pairs with the most followers, numbered
    by ``position`` (followers descending, then country, then poster)."""
    order = [F.desc_nulls_last("follower_count"), F.asc_nulls_last("country"), F.asc_nulls_last("poster_name")]
    head = top_k(_poster_best(joined), order, k)
    return head.select(F.col("position").cast("int"), "country", "poster_name", "follower_count")


TOP_K_POSTERS_BY_FOLLOWERS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY follower_count DESC NULLS LAST, country ASC NULLS LAST,
    poster_name ASC NULLS LAST) AS INTEGER) AS position, country, poster_name, follower_count
FROM (SELECT country, poster_name, MAX(follower_count) AS follower_count
  FROM joined GROUP BY country, poster_name) AS t
ORDER BY position LIMIT 10"""


def distinct_posters_by_country(joined: DataFrame) -> DataFrame:
    """Number of distinct non-NULL poster names per country."""
    return joined.groupBy("country").agg(F.count_distinct("poster_name").alias("posters"))


DISTINCT_POSTERS_BY_COUNTRY_SQL = """
SELECT country, COUNT(DISTINCT poster_name) AS posters FROM joined GROUP BY country"""


# ---------------------------------------------------------------- followers

def median_followers_by_age_group(joined: DataFrame) -> DataFrame:
    """Exact median follower count per age group (each joined row counts),
    sorted by the median descending."""
    grouped = joined.select(age_group("age").alias("age_group"), "follower_count")
    return exact_median(grouped, ["age_group"], "follower_count", "median_follower_count").orderBy(
        F.desc("median_follower_count")
    )


MEDIAN_FOLLOWERS_BY_AGE_GROUP_SQL = f"""
SELECT {_AGE_GROUP_SQL} AS age_group,
  CAST(quantile_cont(follower_count, 0.5) AS DOUBLE) AS median_follower_count
FROM joined GROUP BY 1 ORDER BY median_follower_count DESC"""


def _joined_in_join_years(joined: DataFrame, years: tuple[int, int]) -> DataFrame:
    lo, hi = years
    return joined.where(in_years("date_joined", lo, hi))


def users_joined_by_year(joined: DataFrame, years: tuple[int, int] = JOIN_YEARS) -> DataFrame:
    """Distinct non-NULL user names per join year within ``years``."""
    rows = _joined_in_join_years(joined, years)
    return rows.groupBy(utc_year("date_joined").alias("post_year")).agg(
        F.count_distinct("user_name").alias("number_users_joined")
    )


USERS_JOINED_BY_YEAR_SQL = """
SELECT CAST(year(date_joined) AS INTEGER) AS post_year, COUNT(DISTINCT user_name) AS number_users_joined
FROM joined WHERE year(date_joined) BETWEEN 2015 AND 2020 GROUP BY 1"""


def approx_users_joined_by_year(
    joined: DataFrame, years: tuple[int, int] = JOIN_YEARS, relative_sd: float = 0.01
) -> DataFrame:
    """Estimated distinct user names per join year (HyperLogLog++ with
    relative standard deviation ``relative_sd``); memory per year is the
    fixed sketch size, however many names there are."""
    rows = _joined_in_join_years(joined, years)
    return rows.groupBy(utc_year("date_joined").alias("post_year")).agg(
        F.approx_count_distinct("user_name", relative_sd).cast("bigint").alias("number_users_joined")
    )


def median_followers_by_join_year(joined: DataFrame, years: tuple[int, int] = JOIN_YEARS) -> DataFrame:
    """Exact median follower count per join year within ``years``."""
    rows = _joined_in_join_years(joined, years).select(
        utc_year("date_joined").alias("post_year"), "follower_count"
    )
    return exact_median(rows, ["post_year"], "follower_count", "median_follower_count")


MEDIAN_FOLLOWERS_BY_JOIN_YEAR_SQL = """
SELECT CAST(year(date_joined) AS INTEGER) AS post_year,
  CAST(quantile_cont(follower_count, 0.5) AS DOUBLE) AS median_follower_count
FROM joined WHERE year(date_joined) BETWEEN 2015 AND 2020 GROUP BY 1"""


def median_followers_by_age_and_year(joined: DataFrame, years: tuple[int, int] = JOIN_YEARS) -> DataFrame:
    """Exact median follower count per age group and join year, sorted by
    both."""
    rows = _joined_in_join_years(joined, years).select(
        age_group("age").alias("age_group"), utc_year("date_joined").alias("post_year"), "follower_count"
    )
    return exact_median(rows, ["age_group", "post_year"], "follower_count", "median_follower_count").orderBy(
        "age_group", "post_year"
    )


MEDIAN_FOLLOWERS_BY_AGE_AND_YEAR_SQL = f"""
SELECT {_AGE_GROUP_SQL} AS age_group, CAST(year(date_joined) AS INTEGER) AS post_year,
  CAST(quantile_cont(follower_count, 0.5) AS DOUBLE) AS median_follower_count
FROM joined WHERE year(date_joined) BETWEEN 2015 AND 2020 GROUP BY 1, 2 ORDER BY 1, 2"""


def approx_median_followers_by_age_group(joined: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Median follower count per age group from a quantile sketch: one of the
    group's values within ``rank_error`` of the middle rank."""
    grouped = joined.select(age_group("age").alias("age_group"), "follower_count")
    return approx_median(grouped, ["age_group"], "follower_count", "median_follower_count", rank_error)


def _users(joined: DataFrame) -> DataFrame:
    """One row per user (name, age and join date stand in for a user id)
    with the largest follower count among its rows."""
    return per_user_max(joined, list(USER_KEY), "follower_count")


def median_followers_per_user_by_age_group(joined: DataFrame) -> DataFrame:
    """Exact median per age group with each user counted once."""
    users = _users(joined).select(age_group("age").alias("age_group"), "follower_count")
    return exact_median(users, ["age_group"], "follower_count", "median_follower_count").orderBy(
        F.desc("median_follower_count")
    )


_USERS_SQL = """(SELECT user_name, age, date_joined, MAX(follower_count) AS follower_count
  FROM joined GROUP BY user_name, age, date_joined) AS users"""

MEDIAN_FOLLOWERS_PER_USER_BY_AGE_GROUP_SQL = f"""
SELECT {_AGE_GROUP_SQL} AS age_group,
  CAST(quantile_cont(follower_count, 0.5) AS DOUBLE) AS median_follower_count
FROM {_USERS_SQL} GROUP BY 1 ORDER BY median_follower_count DESC"""


def median_followers_per_user_by_join_year(joined: DataFrame, years: tuple[int, int] = JOIN_YEARS) -> DataFrame:
    """Exact median per join year within ``years`` with each user counted
    once."""
    users = _users(_joined_in_join_years(joined, years)).select(
        utc_year("date_joined").alias("post_year"), "follower_count"
    )
    return exact_median(users, ["post_year"], "follower_count", "median_follower_count")


MEDIAN_FOLLOWERS_PER_USER_BY_JOIN_YEAR_SQL = f"""
SELECT CAST(year(date_joined) AS INTEGER) AS post_year,
  CAST(quantile_cont(follower_count, 0.5) AS DOUBLE) AS median_follower_count
FROM {_USERS_SQL} WHERE year(date_joined) BETWEEN 2015 AND 2020 GROUP BY 1"""


def median_followers_per_user_by_age_and_year(
    joined: DataFrame, years: tuple[int, int] = JOIN_YEARS
) -> DataFrame:
    """Exact median per age group and join year with each user counted once,
    sorted by both."""
    users = _users(_joined_in_join_years(joined, years)).select(
        age_group("age").alias("age_group"), utc_year("date_joined").alias("post_year"), "follower_count"
    )
    return exact_median(users, ["age_group", "post_year"], "follower_count", "median_follower_count").orderBy(
        "age_group", "post_year"
    )


MEDIAN_FOLLOWERS_PER_USER_BY_AGE_AND_YEAR_SQL = f"""
SELECT {_AGE_GROUP_SQL} AS age_group, CAST(year(date_joined) AS INTEGER) AS post_year,
  CAST(quantile_cont(follower_count, 0.5) AS DOUBLE) AS median_follower_count
FROM {_USERS_SQL} WHERE year(date_joined) BETWEEN 2015 AND 2020 GROUP BY 1, 2 ORDER BY 1, 2"""


# ------------------------------------------------------- activity and share

def poster_activity_span(joined: DataFrame) -> DataFrame:
    """Per poster name (NULL is a poster): joined posts, first and last post
    time, distinct countries posted from and the highest follower count.
    Finds dormant accounts and bursts; a poster with a third of all rows
    costs one partial row per task thanks to map-side aggregation."""
    return joined.groupBy("poster_name").agg(
        F.count(F.lit(1)).alias("posts"),
        F.min("timestamp").alias("first_post"),
        F.max("timestamp").alias("last_post"),
        F.count_distinct("country").alias("countries"),
        F.max("follower_count").alias("follower_count"),
    )


POSTER_ACTIVITY_SPAN_SQL = """
SELECT poster_name, COUNT(*) AS posts, MIN("timestamp") AS first_post, MAX("timestamp") AS last_post,
  COUNT(DISTINCT country) AS countries, MAX(follower_count) AS follower_count
FROM joined GROUP BY poster_name"""


def monthly_posts_by_country(joined: DataFrame) -> DataFrame:
    """Joined posts per country and calendar month (UTC, as the month's
    first day); posts without a valid time are left out."""
    from feedsmith.functions.times import utc_date

    dated = joined.where(F.col("timestamp").isNotNull())
    return dated.groupBy("country", F.trunc(utc_date("timestamp"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("posts")
    )


MONTHLY_POSTS_BY_COUNTRY_SQL = """
SELECT country, CAST(date_trunc('month', "timestamp") AS DATE) AS month, COUNT(*) AS posts
FROM joined WHERE "timestamp" IS NOT NULL GROUP BY 1, 2"""


def posts_by_hour_of_day(joined: DataFrame) -> DataFrame:
    """Joined posts per country and UTC hour of day (0-23), to see when each
    market posts; posts without a valid time are left out."""
    from feedsmith.functions.times import utc_hour

    dated = joined.where(F.col("timestamp").isNotNull())
    return dated.groupBy("country", utc_hour("timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("posts"))


POSTS_BY_HOUR_OF_DAY_SQL = """
SELECT country, CAST(hour("timestamp") AS INTEGER) AS hour, COUNT(*) AS posts
FROM joined WHERE "timestamp" IS NOT NULL GROUP BY 1, 2"""


def category_share_by_country(joined: DataFrame) -> DataFrame:
    """Each non-NULL category's share of its country's posts that have a
    category.  The share is computed over the small per-country counts, so
    the window never sees raw rows."""
    from pyspark.sql import Window

    counts = joined.where(F.col("category").isNotNull()).groupBy("country", "category").agg(
        F.count(F.lit(1)).alias("category_count")
    )
    total = F.sum("category_count").over(Window.partitionBy("country"))
    return counts.withColumn("share", F.col("category_count") / total)


CATEGORY_SHARE_BY_COUNTRY_SQL = """
SELECT country, category, COUNT(*) AS category_count,
  COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY country) AS share
FROM joined WHERE category IS NOT NULL GROUP BY country, category"""


# The nine statements of the daily batch report, by result name.
DAILY_REPORTS = {
    "top_category_per_country": top_category_by_country,
    "top_category_per_year": top_category_by_year,
    "top_user_per_country": poster_followers_by_country,
    "country_with_top_user": country_of_top_poster,
    "top_category_per_age": top_category_by_age_group,
    "median_follower_per_age_group": median_followers_by_age_group,
    "users_joined_per_year": users_joined_by_year,
    "median_follower_per_join_year": median_followers_by_join_year,
    "median_follower_per_join_year_age_group": median_followers_by_age_and_year,
}
