"""Every transform and report run over the source tables of one folder.

Each function takes ``(spark, root)``, where ``root`` holds ``pin_post``,
``geo_point`` and ``user_profile`` as Parquet, and returns a DataFrame
without running it.  These are the entry points a scheduler or notebook
calls; the DataFrame-level functions they wrap live in
:mod:`feedsmith.operators` and :mod:`feedsmith.plans.reports`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.functions import payloads
from feedsmith.functions.counts import follower_count_scaled as _scaled
from feedsmith.functions.counts import follower_count_to_int as _to_int
from feedsmith.functions.groups import age_group
from feedsmith.functions.text import strip_location_label as _strip
from feedsmith.functions.times import in_years, parse_local_timestamp, utc_year
from feedsmith.operators import cleaning, joins
from feedsmith.operators.cleaning import lenient_int_sql, local_time_sql
from feedsmith.operators.positions import page_by_key
from feedsmith.operators.records import PARSE_USER_RECORDS_SQL, QUARANTINE_SQL, explode_records, parse_records
from feedsmith.operators.sampling import aligned_sample, draw_keys, sampled_rows
from feedsmith.plans import delivery, insights, profile, reports
from feedsmith.plans.audience import audience_in_ranges, summarise_days, year_ranges
from feedsmith.plans.batch import quarantine_lines
from feedsmith.plans.history import post_version_history as _versions
from feedsmith.plans.publish import publish_to_streams, publish_to_topics, read_published_lines
from feedsmith.functions.sentinels import null_sentinel
from feedsmith.schemas import PIN_SENTINELS, POST_YEARS, STREAM_SCHEMAS
from feedsmith.session import work_dir
from feedsmith.sources.snapshot import read_snapshot, write_snapshot
from feedsmith.sources.tables import (
    STREAM_RECORD_TABLE,
    read_geo,
    read_landed_lines,
    read_pin,
    read_sources,
    read_stream_records,
    read_tenant_records,
    read_user,
)
from feedsmith.sources.views import sql_over_view
from feedsmith.streaming.decode import decode_records
from feedsmith.streaming.sinks import keep_result
from feedsmith.streaming.source import open_stream, publish_view, topic_records
from feedsmith.streaming.top_tags import top_tags_by_day

def joined_posts(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned, joined table of posts, places and authors (17 columns)."""
    pin, geo, user = read_sources(spark, root)
    return joins.join_posts(cleaning.clean_pin(pin), cleaning.clean_geo(geo), cleaning.clean_user(user))


# ------------------------------------------------------- raw-table transforms

def dedup_raw_posts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw post rows, all 12 columns unchanged."""
    return cleaning.dedup_rows(read_pin(spark, root))


def null_sentinels(spark: SparkSession, root: str) -> DataFrame:
    """Every raw post row with placeholder texts replaced by NULL."""
    pin = read_pin(spark, root)
    cols = ["index", "title", "description", "poster_name", "follower_count", "tag_list", "image_src"]
    return cleaning.null_pin_sentinels(pin.select(*cols))


def follower_count_to_int(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct displayed follower count with the cleaner's integer."""
    raw = read_pin(spark, root).select(F.col("follower_count").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    sentinel_free = null_sentinel("raw", PIN_SENTINELS["follower_count"])
    return raw.select("raw", _to_int(sentinel_free).alias("follower_count"))


def follower_count_scaled(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct displayed follower count with k and M as multipliers."""
    raw = read_pin(spark, root).select(F.col("follower_count").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", _scaled("raw").alias("followers"))


def strip_location_label(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct save location (NULL included) without its label."""
    raw = read_pin(spark, root).select(F.col("save_location").alias("raw")).distinct()
    return raw.select("raw", _strip("raw").alias("save_location"))


def parse_event_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct post-time or join-date text with its timestamp and
    calendar year."""
    texts = (
        read_geo(spark, root).select(F.col("timestamp").alias("raw"))
        .union(read_user(spark, root).select(F.col("date_joined").alias("raw")))
        .where(F.col("raw").isNotNull())
        .distinct()
    )
    parsed = texts.withColumn("parsed", parse_local_timestamp("raw"))
    return parsed.select("raw", "parsed", utc_year("parsed").alias("year"))


def age_group_of_users(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct author age (NULL included) with its report age group."""
    ages = read_user(spark, root).select("age").distinct()
    return ages.select(F.col("age").cast("int"), age_group("age").alias("age_group"))


def clean_pin(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned posts."""
    return cleaning.clean_pin(read_pin(spark, root))


def clean_geo(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned places."""
    return cleaning.clean_geo(read_geo(spark, root))


def clean_user(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned authors."""
    return cleaning.clean_user(read_user(spark, root))


def join_posts(spark: SparkSession, root: str) -> DataFrame:
    """The joined table (17 columns)."""
    return joined_posts(spark, root)


def posts_in_year_range(spark: SparkSession, root: str, lo: int = POST_YEARS[0], hi: int = POST_YEARS[1]) -> DataFrame:
    """Cleaned place rows posted within calendar years ``lo`` to ``hi``."""
    return cleaning.clean_geo(read_geo(spark, root)).where(in_years("timestamp", lo, hi))


# ---------------------------------------------------------------- reports

def top_category_by_country(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_category_by_country(joined_posts(spark, root))


def top_category_by_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_category_by_year(joined_posts(spark, root))


def poster_followers_by_country(spark: SparkSession, root: str) -> DataFrame:
    return reports.poster_followers_by_country(joined_posts(spark, root))


def country_of_top_poster(spark: SparkSession, root: str) -> DataFrame:
    return reports.country_of_top_poster(joined_posts(spark, root))


def top_category_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_category_by_age_group(joined_posts(spark, root))


def median_followers_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    return reports.median_followers_by_age_group(joined_posts(spark, root))


def users_joined_by_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.users_joined_by_year(joined_posts(spark, root))


def median_followers_by_join_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.median_followers_by_join_year(joined_posts(spark, root))


def median_followers_by_age_and_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.median_followers_by_age_and_year(joined_posts(spark, root))


def category_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_counts_by_year(joined_posts(spark, root))


def category_counts_by_country(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_counts_by_country(joined_posts(spark, root))


def category_rank_by_country(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_rank_by_country(joined_posts(spark, root))


def distinct_posters_by_country(spark: SparkSession, root: str) -> DataFrame:
    return reports.distinct_posters_by_country(joined_posts(spark, root))


def top_poster_by_country(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_poster_by_country(joined_posts(spark, root))


def top_k_posters_by_followers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reports.top_k_posters_by_followers(joined_posts(spark, root), k)


def median_followers_per_user_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    return reports.median_followers_per_user_by_age_group(joined_posts(spark, root))


def median_followers_per_user_by_join_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.median_followers_per_user_by_join_year(joined_posts(spark, root))


def median_followers_per_user_by_age_and_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.median_followers_per_user_by_age_and_year(joined_posts(spark, root))


def approx_median_followers_by_age_group(spark: SparkSession, root: str, rank_error: float = 0.001) -> DataFrame:
    return reports.approx_median_followers_by_age_group(joined_posts(spark, root), rank_error)


def approx_users_joined_by_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_users_joined_by_year(joined_posts(spark, root))


def poster_activity_span(spark: SparkSession, root: str) -> DataFrame:
    return reports.poster_activity_span(joined_posts(spark, root))


def monthly_posts_by_country(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_posts_by_country(joined_posts(spark, root))


def posts_by_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.posts_by_hour_of_day(joined_posts(spark, root))


def category_share_by_country(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_share_by_country(joined_posts(spark, root))


# ------------------------------------------------------------ payload lines

DEFAULT_NAMESPACE = "feeds"


def explode_payload_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of every landed line holding a JSON array."""

    lines = read_landed_lines(spark, root).select("file_path", "line_no", "topic", "line")
    return explode_records(lines).select("file_path", "line_no", "element_no", "element", "ind")


def parse_topic_records(spark: SparkSession, root: str, topic: str = "user") -> DataFrame:
    """Records of one topic's landed lines parsed with its stream schema."""

    lines = read_landed_lines(spark, root).where(payloads.topic_name("topic") == topic)
    elements = explode_records(lines.select("file_path", "line_no", "topic", "line")).drop("topic")
    return parse_records(elements, STREAM_SCHEMAS[topic])


def quarantine_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines that yield no usable record, with the reason, written to
    a side table and read back from it."""

    side_table = work_dir(spark, "quarantine")
    quarantine_lines(read_landed_lines(spark, root), side_table)
    return spark.read.parquet(side_table).select("file_path", "line_no", "topic", "reason")


def encode_rows_as_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned place row as a one-record JSON payload."""

    geo = cleaning.clean_geo(read_geo(spark, root))
    return geo.select("ind", payloads.encode_payload(*geo.columns).alias("payload"))


def topic_envelope(spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Each author row wrapped as the body of a topic endpoint request."""

    user = read_user(spark, root)
    return user.select(
        F.lit(f"{namespace}.user").alias("topic"),
        payloads.topic_envelope(payloads.record_array(*user.columns)).alias("body"),
    )


def stream_envelope(spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE, partition_key=None) -> DataFrame:
    """Each author row wrapped as the body of a stream endpoint request, with
    a stream name and a partition key (a fresh random UUID by default)."""

    user = read_user(spark, root)
    key = F.uuid() if partition_key is None else partition_key
    keyed = user.select(
        F.lit(f"streaming-{namespace}-user").alias("stream_name"),
        key.cast("string").alias("partition_key"),
        payloads.record_array(*user.columns).alias("_payload"),
    )
    return keyed.select(
        "stream_name", "partition_key",
        payloads.stream_envelope(F.col("stream_name"), F.col("_payload"), F.col("partition_key")).alias("body"),
    )


# ------------------------------------------------------------- export jobs

def aligned_post_sample(spark: SparkSession, root: str, draws: int = 1000, seed: int = 42) -> DataFrame:
    """Seeded sample with replacement of posts, aligned over the three
    tables: rows per draw and source table."""

    pin, geo, user = read_sources(spark, root)
    return aligned_sample(spark, pin, geo, user, draws, seed)


def posts_at_offset(spark: SparkSession, root: str, offset: int = 1000, count: int = 1) -> DataFrame:
    """Raw post rows at positions ``offset + 1`` to ``offset + count`` when
    ordered by every column, index first (NULLs first)."""
    page = page_by_key(read_pin(spark, root), "index", offset, count)
    return page.withColumn("position", F.col("position").cast("bigint"))


def publish_tables_to_topics(spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE,
                             draws: int | None = None, seed: int = 42) -> DataFrame:
    """Export the three source tables as payload lines into a new landed
    folder and read the lines back (topic folder name and line).  With
    ``draws``, only the rows of an aligned sample of that many draws."""

    pin, geo, user = read_sources(spark, root)
    tables = {"pin": pin, "geo": geo, "user": user}
    if draws is not None:
        chosen = draw_keys(spark, pin, draws, seed)
        tables = {
            "pin": sampled_rows(chosen, pin, "index"),
            "geo": sampled_rows(chosen, geo, "ind"),
            "user": sampled_rows(chosen, user, "ind"),
        }
    landed = work_dir(spark, "published")
    publish_to_topics(tables, landed, namespace)
    return read_published_lines(spark, landed)


def cleaning_profile(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows touched by each cleaning rule, per source table."""
    return profile.cleaning_profile(*read_sources(spark, root))


def stream_delivery_quality(spark: SparkSession, root: str) -> DataFrame:
    """Redelivered, resent, NULL and invalid payloads per stream of the
    recorded stream table."""
    return delivery.stream_delivery_quality(read_stream_records(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Stalls in the delivery of both namespaces' streams."""
    return delivery.late_arrivals(read_stream_records(spark, root).unionByName(read_tenant_records(spark, root)))


def join_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rows per post key in each cleaned feed, and what the join makes of them."""
    pin, geo, user = read_sources(spark, root)
    return insights.join_coverage(cleaning.clean_pin(pin), cleaning.clean_geo(geo), cleaning.clean_user(user))


def related_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tags that share posts, with their lift over chance."""
    return insights.related_tags(cleaning.clean_pin(read_pin(spark, root)))


CATEGORY_REACH_SQL = """
SELECT category, COUNT(*) AS posts, COUNT(DISTINCT poster_name) AS posters, COUNT(DISTINCT country) AS countries,
  CAST(MEDIAN(follower_count) AS DOUBLE) AS median_follower_count
FROM df_all GROUP BY category"""


def snapshot_sql_query(spark: SparkSession, root: str, text: str = CATEGORY_REACH_SQL) -> DataFrame:
    """Store the joined posts as a snapshot and answer ``text``, a SELECT over
    ``df_all``, from it; by default, how far each category reaches."""
    location = work_dir(spark, "snapshot")
    write_snapshot(joined_posts(spark, root), location)
    return sql_over_view(spark, read_snapshot(spark, location), "df_all", text)


#: Namespace of the streams in the recorded stream table.
RECORDED_NAMESPACE = "0a7f3c19e2b4"
POSTS_BY_COUNTRY_SQL = """
SELECT country, COUNT(*) AS records, MIN(timestamp) AS first_post, MAX(timestamp) AS last_post
FROM df_geo GROUP BY country"""


def stream_view_sql(spark: SparkSession, root: str, namespace: str = RECORDED_NAMESPACE, topic: str = "geo",
                    text: str = POSTS_BY_COUNTRY_SQL) -> DataFrame:
    """Replay one topic's stream into ``text``, a SQL aggregate over
    ``df_<topic>``, and return its final result."""
    # A pattern, since a stream of files takes no single file.
    records = open_stream(spark, "parquet", f"{root.rstrip('/')}/{STREAM_RECORD_TABLE}.parquet*")
    decoded = decode_records(topic_records(records, namespace, topic), topic, keep=()).drop("element_no")
    publish_view(decoded, f"df_{topic}", global_view=False)
    result = work_dir(spark, "live-result")
    keep_result(spark.sql(text), result, work_dir(spark, "live-result-checkpoint")).awaitTermination()
    return read_snapshot(spark, result)


def stream_top_tags_by_day(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Replay the stream of posts into the live list of each day's most used
    tags, and return its final state."""
    records = open_stream(spark, "parquet", f"{root.rstrip('/')}/{STREAM_RECORD_TABLE}.parquet*")
    pins = decode_records(records, "pin", keep=("approximate_arrival_timestamp",))
    result = work_dir(spark, "top-tags")
    keep_result(top_tags_by_day(pins, share), result, work_dir(spark, "top-tags-checkpoint")).awaitTermination()
    return read_snapshot(spark, result)


def audience_by_date_range(spark: SparkSession, root: str, ranges=None) -> DataFrame:
    """Active posters and median followers per inclusive range of post dates
    (by default every run of whole report years), from stored daily summaries."""
    days = work_dir(spark, "audience-by-day")
    write_snapshot(summarise_days(joined_posts(spark, root)), days)
    return audience_in_ranges(spark, read_snapshot(spark, days), year_ranges(*POST_YEARS) if ranges is None else ranges)


def publish_tables_to_streams(spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """The three source tables as stream records, one per row."""

    pin, geo, user = read_sources(spark, root)
    return publish_to_streams({"pin": pin, "geo": geo, "user": user}, namespace)


# --------------------------------------------------- reference SQL (DuckDB)
# Reference SQL of the raw-table transforms above, over the source tables
# registered as views under their names; the queries marked "joined" need
# the cleaner and join expressions of
# feedsmith.operators.joins.with_joined_posts in front.

def _reference_sql():

    expanded = "replace(replace(raw, 'k', '000'), 'M', '000000')"
    scaled = r"\s*([0-9]+(\.[0-9]+)?)([kM]?)\s*"
    age = (
        "CASE WHEN age BETWEEN 18 AND 24 THEN '18-24' WHEN age BETWEEN 25 AND 35 THEN '25-35'"
        " WHEN age BETWEEN 36 AND 50 THEN '36-50' WHEN age >= 51 THEN '50+' ELSE 'NA' END"
    )
    return {
        "dedup_raw_posts": "SELECT DISTINCT * FROM pin_post",
        "null_sentinels": """
SELECT "index",
  CASE WHEN title = 'No Title Data Available' THEN NULL ELSE title END AS title,
  CASE WHEN description IN ('Untitled', 'No description available Story format',
    'No description available', 'Art.') THEN NULL ELSE description END AS description,
  CASE WHEN poster_name = 'User Info Error' THEN NULL ELSE poster_name END AS poster_name,
  CASE WHEN follower_count = 'User Info Error' THEN NULL ELSE follower_count END AS follower_count,
  CASE WHEN tag_list = 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e' THEN NULL ELSE tag_list END AS tag_list,
  CASE WHEN image_src = 'Image src error.' THEN NULL ELSE image_src END AS image_src
FROM pin_post""",
        "follower_count_to_int": f"""
SELECT raw, CASE WHEN raw = 'User Info Error' THEN NULL ELSE {lenient_int_sql(expanded)} END AS follower_count
FROM (SELECT DISTINCT follower_count AS raw FROM pin_post WHERE follower_count IS NOT NULL) AS t""",
        "follower_count_scaled": f"""
SELECT raw, CASE WHEN regexp_full_match(raw, '{scaled}')
  THEN TRY_CAST(floor(CAST(regexp_extract(raw, '{scaled}', 1) AS DECIMAL(38, 10))
    * CASE regexp_extract(raw, '{scaled}', 3) WHEN 'k' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END) AS BIGINT)
  END AS followers
FROM (SELECT DISTINCT follower_count AS raw FROM pin_post WHERE follower_count IS NOT NULL) AS t""",
        "strip_location_label": """
SELECT DISTINCT save_location AS raw, replace(save_location, 'Local save in', '') AS save_location
FROM pin_post""",
        "parse_event_timestamps": f"""
SELECT raw, {local_time_sql('raw')} AS parsed, CAST(year({local_time_sql('raw')}) AS INTEGER) AS year
FROM (SELECT "timestamp" AS raw FROM geo_point UNION SELECT date_joined FROM user_profile) AS t
WHERE raw IS NOT NULL""",
        "age_group_of_users": f"SELECT DISTINCT age, {age} AS age_group FROM user_profile",
        # joined
        "clean_pin": "SELECT * FROM clean_pin",
        "clean_geo": "SELECT * FROM clean_geo",
        "clean_user": "SELECT * FROM clean_user",
        "join_posts": "SELECT * FROM joined",
        "posts_in_year_range": """
SELECT * FROM clean_geo
WHERE "timestamp" >= TIMESTAMP '2018-01-01 00:00:00' AND "timestamp" < TIMESTAMP '2023-01-01 00:00:00'""",
    }


RAW_TABLE_SQL = _reference_sql()
RAW_TABLE_SQL["quarantine_malformed_lines"] = QUARANTINE_SQL
RAW_TABLE_SQL["parse_topic_records"] = PARSE_USER_RECORDS_SQL
_PIN_ORDER = ", ".join(f'"{c}" NULLS FIRST' for c in (
    "index", "unique_id", "title", "description", "poster_name", "follower_count", "tag_list",
    "is_image_or_video", "image_src", "downloaded", "save_location", "category",
))
RAW_TABLE_SQL["posts_at_offset"] = f"""
SELECT * FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY {_PIN_ORDER}) AS BIGINT) AS position FROM pin_post
) AS ordered WHERE position BETWEEN 1001 AND 1001"""
JOINED_SQL_NAMES = ("clean_pin", "clean_geo", "clean_user", "join_posts", "posts_in_year_range")


def post_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each post that the second namespace sent, for follower
    growth and edits."""
    return _versions(read_tenant_records(spark, root))
