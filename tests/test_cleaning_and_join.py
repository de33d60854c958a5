"""Cleaners and the join, on hand-built rows and against reference SQL."""

import pytest

from feedsmith.operators import clean_geo, clean_pin, clean_user, dedup_rows, join_posts
from feedsmith.operators.joins import with_joined_posts
from feedsmith.plans import catalog
from feedsmith.schemas import JOINED_COLUMNS
from tests.conftest import as_bag, duck_over

PIN_DDL = (
    "index bigint, unique_id string, title string, description string, poster_name string, "
    "follower_count string, tag_list string, is_image_or_video string, image_src string, "
    "downloaded int, save_location string, category string"
)
GEO_DDL = "ind bigint, timestamp string, latitude double, longitude double, country string"
USER_DDL = "ind bigint, first_name string, last_name string, age int, date_joined string"


def pin_row(index, downloaded=1, follower="1.5k", description="About", category="art", poster="P"):
    return (index, f"u{index}", "No Title Data Available", description, poster, follower,
            "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e", "image", "Image src error.", downloaded,
            "Local save in /data/art", category)


def test_clean_pin_dedup_then_identical_rows(spark):
    rows = [pin_row(1, 1), pin_row(1, 1), pin_row(1, 0), pin_row(2, follower="User Info Error"),
            pin_row(3_000_000_000), (None,) * 12]
    df = clean_pin(spark.createDataFrame(rows, PIN_DDL))
    assert df.columns == ["ind", "unique_id", "title", "description", "follower_count", "poster_name",
                          "tag_list", "is_image_or_video", "image_src", "save_location", "category"]
    got = df.collect()
    assert len(got) == 5
    by_id = {}
    for r in got:
        by_id.setdefault(r.unique_id, []).append(r)
    # two raw rows differing only in downloaded give two identical cleaned rows
    first, second = by_id["u1"]
    assert first == second
    assert first.title is None and first.tag_list is None and first.image_src is None
    assert first.follower_count == 1 and first.save_location == " /data/art"
    assert by_id["u2"][0].follower_count is None
    assert by_id["u3000000000"][0].ind is None  # beyond the int range
    assert all(v is None for v in by_id[None][0])


def test_clean_geo_and_user(spark):
    geo = spark.createDataFrame(
        [(1, "2020-01-02T03:04:05", None, 2.5, "Chile"), (1, "2020-01-02T03:04:05", None, 2.5, "Chile"),
         (2, "junk", 95.0, 0.0, "chile "), (None, None, None, None, None)],
        GEO_DDL,
    )
    g = clean_geo(geo).orderBy("ind").collect()
    assert len(g) == 3
    assert g[1].coordinates == [None, 2.5] and g[1].timestamp.year == 2020
    assert g[2].coordinates == [95.0, 0.0] and g[2].timestamp is None and g[2].country == "chile "
    user = spark.createDataFrame(
        [(1, "Ada", None, 30, "2015-10-24"), (2, "A", "B", -1, "2015-13-01T00:00:00"), (3, "A", "B", 7, "0000-00-00 00:00:00")],
        USER_DDL,
    )
    u = clean_user(user).orderBy("ind").collect()
    assert u[0].user_name is None and u[0].date_joined.hour == 0 and u[0].date_joined.day == 24
    assert u[1].date_joined is None and u[1].age == -1 and u[2].date_joined is None


def test_join_multiplies_repeated_keys_and_drops_missing(spark):
    pin = clean_pin(spark.createDataFrame([pin_row(1), pin_row(1, 0), pin_row(2), pin_row(None)], PIN_DDL))
    geo = clean_geo(spark.createDataFrame(
        [(1, "2020-01-01", 1.0, 1.0, "A"), (1, "2021-01-01", 1.0, 1.0, "A"), (3, None, None, None, "B"), (None, None, None, None, "C")],
        GEO_DDL))
    user = clean_user(spark.createDataFrame([(1, "a", "b", 20, "2016-01-01"), (2, "c", "d", 30, "2016-01-01"), (None, "x", "y", 1, None)], USER_DDL))
    joined = join_posts(pin, geo, user)
    assert joined.columns == JOINED_COLUMNS
    rows = joined.collect()
    assert len(rows) == 4 and {r.ind for r in rows} == {1}


def test_dedup_keeps_rows_differing_in_case_or_space(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "A"), (1, "a "), (None, None), (None, None)], "k int, v string")
    assert dedup_rows(df).count() == 4


@pytest.mark.parametrize("name", ["clean_pin", "clean_geo", "clean_user", "join_posts", "posts_in_year_range"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_reference_sql(spark, data_root, name, folder):
    import os

    root = os.path.join(data_root, folder)
    got = getattr(catalog, name)(spark, root).collect()
    want = duck_over(root).execute(with_joined_posts(catalog.RAW_TABLE_SQL[name])).fetchall()
    assert as_bag(got) == as_bag(want)


@pytest.mark.parametrize(
    "name",
    ["dedup_raw_posts", "null_sentinels", "follower_count_to_int", "follower_count_scaled",
     "strip_location_label", "parse_event_timestamps", "age_group_of_users"],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_raw_transforms_against_reference_sql(spark, data_root, name, folder):
    import os

    root = os.path.join(data_root, folder)
    got = getattr(catalog, name)(spark, root).collect()
    want = duck_over(root).execute(catalog.RAW_TABLE_SQL[name]).fetchall()
    assert as_bag(got) == as_bag(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_colocated_clean_and_join_equals_default(spark, data_root, folder):
    import os

    from feedsmith.operators.joins import clean_and_join_colocated
    from feedsmith.sources.tables import read_sources

    root = os.path.join(data_root, folder)
    fast = clean_and_join_colocated(*read_sources(spark, root), partitions=5)
    ref = catalog.joined_posts(spark, root)
    assert fast.columns == ref.columns
    assert fast.exceptAll(ref).count() == 0 and ref.exceptAll(fast).count() == 0


def test_colocated_plan_shuffles_each_table_once(spark, sf0001):
    from feedsmith.operators.joins import clean_and_join_colocated
    from feedsmith.sources.tables import read_sources

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = clean_and_join_colocated(*read_sources(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange ") == 3


def test_clean_user_age_out_of_int_range_is_null(spark):
    user = spark.createDataFrame([(1, "a", "b", 2**40, "2016-01-01")], "ind bigint, first_name string, last_name string, age bigint, date_joined string")
    assert clean_user(user).first().age is None


def test_clean_geo_reads_text_coordinates_leniently(spark):
    geo = spark.createDataFrame([(1, "2020-01-01", "n/a", "2.5", "X")],
                                "ind bigint, timestamp string, latitude string, longitude string, country string")
    assert clean_geo(geo).first().coordinates == [None, 2.5]
