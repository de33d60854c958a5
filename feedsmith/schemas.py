"""Declared schemas and fixed values shared by the batch and stream paths.

Raw feeds come in three topics: ``pin`` (a post), ``geo`` (where and when it
was made) and ``user`` (its author).  Batch reads of landed files use the
*batch* schemas, which keep times as text so that the cleaners decide how to
read them; streams use the *stream* schemas, which type times directly.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,

    StringType,
    StructField,
    StructType,
    TimestampType,
)

TOPICS = ("pin", "geo", "user")


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Batch schemas of landed topic files: every field nullable, times kept as text.
PIN_BATCH_SCHEMA = _struct(
    ("index", IntegerType()),
    ("unique_id", StringType()),
    ("title", StringType()),
    ("description", StringType()),
    ("poster_name", StringType()),
    ("follower_count", StringType()),
    ("tag_list", StringType()),
    ("is_image_or_video", StringType()),
    ("image_src", StringType()),
    ("downloaded", IntegerType()),
    ("save_location", StringType()),
    ("category", StringType()),
)
GEO_BATCH_SCHEMA = _struct(
    ("ind", IntegerType()),
    ("timestamp", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("country", StringType()),
)
USER_BATCH_SCHEMA = _struct(
    ("ind", IntegerType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("age", IntegerType()),
    ("date_joined", StringType()),
)

# Stream schemas: the post time is a timestamp and the join date a date.
PIN_STREAM_SCHEMA = PIN_BATCH_SCHEMA
GEO_STREAM_SCHEMA = _struct(
    ("ind", IntegerType()),
    ("timestamp", TimestampType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("country", StringType()),
)
USER_STREAM_SCHEMA = _struct(
    ("ind", IntegerType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("age", IntegerType()),
    ("date_joined", DateType()),
)

BATCH_SCHEMAS = {"pin": PIN_BATCH_SCHEMA, "geo": GEO_BATCH_SCHEMA, "user": USER_BATCH_SCHEMA}
STREAM_SCHEMAS = {"pin": PIN_STREAM_SCHEMA, "geo": GEO_STREAM_SCHEMA, "user": USER_STREAM_SCHEMA}

# Name of the post key field in each topic's records.
KEY_FIELD = {"pin": "index", "geo": "ind", "user": "ind"}

# Columns of the source tables, in table order.
PIN_COLUMNS = [f.name for f in PIN_BATCH_SCHEMA.fields]
GEO_COLUMNS = [f.name for f in GEO_BATCH_SCHEMA.fields]
USER_COLUMNS = [f.name for f in USER_BATCH_SCHEMA.fields]

# Output columns of the cleaners and of the joined table, in order.
CLEAN_PIN_COLUMNS = [
    "ind", "unique_id", "title", "description", "follower_count", "poster_name",
    "tag_list", "is_image_or_video", "image_src", "save_location", "category",
]
CLEAN_GEO_COLUMNS = ["ind", "country", "coordinates", "timestamp"]
CLEAN_USER_COLUMNS = ["ind", "user_name", "age", "date_joined"]
JOINED_COLUMNS = CLEAN_PIN_COLUMNS + CLEAN_GEO_COLUMNS[1:] + CLEAN_USER_COLUMNS[1:]

# Placeholder texts that the source systems write instead of a missing value,
# per column of the post feed.  Matching is whole-value and case-sensitive.
PIN_SENTINELS: dict[str, tuple[str, ...]] = {
    "title": ("No Title Data Available",),
    "description": (
        "Untitled",
        "No description available Story format",
        "No description available",
        "Art.",
    ),
    "poster_name": ("User Info Error",),
    "follower_count": ("User Info Error",),
    "tag_list": ("N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e",),
    "image_src": ("Image src error.",),
}

# Label that prefixes save locations ("Local save in /data/art").
SAVE_LOCATION_LABEL = "Local save in"

# Report age groups: (label, lowest age, highest age), bounds inclusive; any
# other age, NULL included, falls in the fallback group.
AGE_GROUPS: tuple[tuple[str, int, int | None], ...] = (
    ("18-24", 18, 24),
    ("25-35", 25, 35),
    ("36-50", 36, 50),
    ("50+", 51, None),
)
AGE_GROUP_FALLBACK = "NA"

# Year windows of the reports: post years for category reports, join years
# for sign-up and follower reports (both inclusive).
POST_YEARS = (2018, 2022)
JOIN_YEARS = (2015, 2020)

