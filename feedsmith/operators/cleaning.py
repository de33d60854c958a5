"""The three cleaners, shared by the batch and the streaming jobs.

Each cleaner is two steps: :func:`dedup_rows` removes raw rows equal in every
column, then a single projection (``clean_*_rows``) fixes placeholders, types
and names.  Streams apply the stateful streaming dedup themselves and reuse
the projection, so batch and stream results agree.

The dedup compares whole raw rows, so rows that differ only in a column the
projection drops (``downloaded``) or in which placeholder they held survive
it and give identical cleaned rows.  That is intended: the cleaned feed keeps
one row per distinct raw record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.functions.counts import follower_count_to_int
from feedsmith.functions.sentinels import null_sentinel
from feedsmith.functions.text import full_name, strip_location_label
from feedsmith.functions.times import to_utc_timestamp_of
from feedsmith.schemas import PIN_SENTINELS


def dedup_rows(df: DataFrame) -> DataFrame:
    """Distinct rows: rows equal in every column (NULLs equal) collapse to
    one.  Spark hashes the whole row for the shuffle, so no key, however
    common, concentrates in one task, and the aggregation is partial on the
    map side."""
    return df.dropDuplicates()


def null_pin_sentinels(df: DataFrame, sentinels=PIN_SENTINELS) -> DataFrame:
    """Post rows with each column's placeholder texts replaced by NULL."""
    return df.withColumns({c: null_sentinel(c, v) for c, v in sentinels.items()})


def clean_pin_rows(df: DataFrame, sentinels=PIN_SENTINELS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Projection of the post cleaner: placeholders to NULL, follower counts
    to int, save label removed, ``index`` to ``ind`` int (NULL beyond the int
    range); ``downloaded`` is dropped.  Columns in ``carry`` pass through
    unchanged in front."""
    def s(name: str):
        return null_sentinel(name, sentinels.get(name, ()))

    return df.select(
        *carry,
        F.col("index").try_cast("int").alias("ind"),
        F.col("unique_id"),
        s("title").alias("title"),
        s("description").alias("description"),
        follower_count_to_int(s("follower_count")).alias("follower_count"),
        s("poster_name").alias("poster_name"),
        s("tag_list").alias("tag_list"),
        F.col("is_image_or_video"),
        s("image_src").alias("image_src"),
        strip_location_label("save_location").alias("save_location"),
        F.col("category"),
    )


def clean_geo_rows(df: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Projection of the place cleaner: ``[latitude, longitude]`` as
    ``coordinates`` and the post time as a UTC timestamp."""
    return df.select(
        *carry,
        F.col("ind"),
        F.col("country"),
        F.array(F.col("latitude").try_cast("double"), F.col("longitude").try_cast("double")).alias("coordinates"),
        to_utc_timestamp_of("timestamp", df.schema["timestamp"].dataType).alias("timestamp"),
    )


def clean_user_rows(df: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Projection of the author cleaner: first and last name joined by a
    space as ``user_name`` and the join date as a UTC timestamp (a date alone
    means midnight)."""
    return df.select(
        *carry,
        F.col("ind"),
        full_name("first_name", "last_name").alias("user_name"),
        F.col("age").try_cast("int").alias("age"),
        to_utc_timestamp_of("date_joined", df.schema["date_joined"].dataType).alias("date_joined"),
    )


def clean_pin(df: DataFrame, sentinels=PIN_SENTINELS) -> DataFrame:
    """Raw post rows to cleaned posts (11 columns)."""
    return clean_pin_rows(dedup_rows(df), sentinels)


def clean_geo(df: DataFrame) -> DataFrame:
    """Raw place rows to cleaned places (4 columns)."""
    return clean_geo_rows(dedup_rows(df))


def clean_user(df: DataFrame) -> DataFrame:
    """Raw author rows to cleaned authors (4 columns)."""
    return clean_user_rows(dedup_rows(df))


# Reference SQL (DuckDB dialect) of the three cleaners over the source tables
# pin_post, geo_point and user_profile, as common table expressions.  Tests
# compare the DataFrame cleaners with it.
_LOCAL_TIME_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?)?')"
    " AND NOT starts_with({c}, '0000')"
    " THEN TRY_CAST(CASE WHEN length({c}) = 10 THEN {c} || ' 00:00:00' ELSE replace({c}, 'T', ' ') END AS TIMESTAMP) END"
)
_LENIENT_INT_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({c}) AS INTEGER)"
    " WHEN regexp_full_match({c}, '\\s*[+-]?([0-9]+\\.[0-9]*|\\.[0-9]+)\\s*')"
    " THEN TRY_CAST(regexp_extract(trim({c}), '^([+-]?)', 1)"
    " || coalesce(nullif(regexp_extract(trim({c}), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END"
)

CLEAN_PIN_SQL = f"""
clean_pin AS (
  SELECT TRY_CAST("index" AS INTEGER) AS ind, unique_id,
    CASE WHEN title = 'No Title Data Available' THEN NULL ELSE title END AS title,
    CASE WHEN description IN ('Untitled', 'No description available Story format',
      'No description available', 'Art.') THEN NULL ELSE description END AS description,
    {_LENIENT_INT_SQL.format(c='fc_text')} AS follower_count,
    CASE WHEN poster_name = 'User Info Error' THEN NULL ELSE poster_name END AS poster_name,
    CASE WHEN tag_list = 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e' THEN NULL ELSE tag_list END AS tag_list,
    is_image_or_video,
    CASE WHEN image_src = 'Image src error.' THEN NULL ELSE image_src END AS image_src,
    replace(save_location, 'Local save in', '') AS save_location,
    category
  FROM (
    SELECT *, replace(replace(CASE WHEN follower_count = 'User Info Error' THEN NULL
      ELSE follower_count END, 'k', '000'), 'M', '000000') AS fc_text
    FROM (SELECT DISTINCT * FROM pin_post) AS distinct_pin
  ) AS p
)"""

CLEAN_GEO_SQL = f"""
clean_geo AS (
  SELECT ind, country, [latitude, longitude] AS coordinates,
    {_LOCAL_TIME_SQL.format(c='"timestamp"')} AS "timestamp"
  FROM (SELECT DISTINCT * FROM geo_point) AS g
)"""

CLEAN_USER_SQL = f"""
clean_user AS (
  SELECT ind, first_name || ' ' || last_name AS user_name, age,
    {_LOCAL_TIME_SQL.format(c='date_joined')} AS date_joined
  FROM (SELECT DISTINCT * FROM user_profile) AS u
)"""


def local_time_sql(column: str) -> str:
    """Reference SQL reading a text column as :func:`parse_local_timestamp`."""
    return _LOCAL_TIME_SQL.format(c=column)


def lenient_int_sql(column: str) -> str:
    """Reference SQL reading a text column as :func:`lenient_int`."""
    return _LENIENT_INT_SQL.format(c=column)
