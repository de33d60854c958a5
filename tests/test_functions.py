"""Column expressions on small hand-built inputs, odd values included."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from feedsmith.functions import (
    follower_count_scaled,
    follower_count_to_int,
    full_name,
    lenient_int,
    null_sentinel,
    parse_local_timestamp,
    strip_location_label,
    utc_year,
)
from feedsmith.functions.times import utc_hour


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_follower_count_to_int(spark):
    cases = {
        "25": 25, "12k": 12000, "3M": 3000000, "k": 0, "1.5k": 1, "2.5M": 2, "2.4M": 2,
        "12K": None, "1,200": None, "1e3": None, "": None, "3000M": None, "3.4 k": None,
        " 731 ": 731, ".5": 0, "-7": -7, "+8": 8, "0": 0,
    }
    df = one_col(spark, list(cases))
    got = {r[0]: r[1] for r in df.select("v", follower_count_to_int("v")).collect()}
    assert got == cases


def test_lenient_int_overflow_and_fraction(spark):
    df = one_col(spark, ["2147483647", "2147483648", "1.9999", "-1.5", "abc", None])
    got = [r[0] for r in df.select(lenient_int("v")).collect()]
    assert got == [2147483647, None, 1, -1, None, None]


def test_follower_count_scaled(spark):
    cases = {
        "1.5k": 1500, "2.4M": 2400000, "48k": 48000, "731": 731, "2M": 2000000,
        "12K": None, "1,200": None, "3.4 k": None, "1e3": None, "": None, "User Info Error": None,
        "0.0005k": 0, " 3k ": 3000,
    }
    df = one_col(spark, list(cases))
    got = {r[0]: r[1] for r in df.select("v", follower_count_scaled("v")).collect()}
    assert got == cases


def test_null_sentinel_whole_value_case_sensitive(spark):
    values = ["Art.", "Art. Deco lamp", "art.", "", "Untitled ", "Untitled", None]
    df = one_col(spark, values)
    got = [r[0] for r in df.select(null_sentinel("v", ["Untitled", "Art."])).collect()]
    assert got == [None, "Art. Deco lamp", "art.", "", "Untitled ", None, None]


def test_strip_location_label(spark):
    df = one_col(spark, ["Local save in /data/art", "Local save in/data/misc", "local save in /x", "/data/misc", None])
    got = [r[0] for r in df.select(strip_location_label("v")).collect()]
    assert got == [" /data/art", "/data/misc", "local save in /x", "/data/misc", None]
    trimmed = [r[0] for r in df.select(strip_location_label("v", trim=True)).collect()]
    assert trimmed == ["/data/art", "/data/misc", "local save in /x", "/data/misc", None]


def test_full_name_null_if_either_part_null(spark):
    df = spark.createDataFrame([("Ada", "Lovelace"), ("Ada", None), (None, "X"), (" a", "b ")], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["Ada Lovelace", None, None, " a b "]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2020-01-02T03:04:05", datetime(2020, 1, 2, 3, 4, 5)),
        ("2020-01-02 03:04:05", datetime(2020, 1, 2, 3, 4, 5)),
        ("2020-01-02", datetime(2020, 1, 2)),
        ("2020-01-02T03:04:05.250", datetime(2020, 1, 2, 3, 4, 5, 250000)),
        ("2019-02-30T10:00:00", None),
        ("0000-00-00 00:00:00", None),
        ("0000-01-01", None),
        ("2020-13-01T00:00:00", None),
        ("not available", None),
        ("", None),
        ("2020-01-02T03:04:05Z", None),
        (" 2020-01-02", None),
        (None, None),
    ],
)
def test_parse_local_timestamp(spark, text, expected):
    row = one_col(spark, [text]).select(parse_local_timestamp("v").alias("t"), utc_year(parse_local_timestamp("v"))).first()
    assert row[0] == expected
    assert row[1] == (expected.year if expected else None)


def test_timestamp_reading_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = one_col(spark, ["2020-01-01T02:00:00"]).select(
            F.unix_timestamp(parse_local_timestamp("v")), utc_year(parse_local_timestamp("v"))
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row[0] == 1577844000
    assert row[1] == 2020


def test_utc_year_at_year_boundary_in_other_zones(spark):
    df = one_col(spark, ["2020-12-31T23:30:00", "2021-01-01T00:30:00", "1969-12-31T23:59:59"])
    for zone in ("Asia/Tokyo", "America/Los_Angeles", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = [r[0] for r in df.select(utc_year(parse_local_timestamp("v"))).collect()]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == [2020, 2021, 1969]


def test_utc_hour_in_other_zones(spark):
    df = one_col(spark, ["2020-12-31T23:30:00", "1969-12-31T05:00:00", "2021-06-01"])
    for zone in ("Asia/Kolkata", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = [r[0] for r in df.select(utc_hour(parse_local_timestamp("v"))).collect()]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == [23, 5, 0]
