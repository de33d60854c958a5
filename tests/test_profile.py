"""Cleaning profile: hand-built rows and reference SQL."""

import os

import pytest

from feedsmith.plans import catalog
from feedsmith.plans.profile import CLEANING_PROFILE_SQL, cleaning_profile
from tests.conftest import as_bag, duck_over

PIN = ("index bigint, unique_id string, title string, description string, poster_name string, follower_count string, "
       "tag_list string, is_image_or_video string, image_src string, downloaded int, save_location string, category string")
GEO = "ind bigint, timestamp string, latitude double, longitude double, country string"
USER = "ind bigint, first_name string, last_name string, age int, date_joined string"


def test_profile_counts_on_built_rows(spark):
    good = (1, "u", "t", "d", "p", "1k", "a", "image", "s", 1, "Local save in /x", "art")
    pin = spark.createDataFrame([good, good, good, (None, "u", "No Title Data Available", "Art.", "p", "12K", "a",
                                                     "image", "s", 1, "/x", "art")], PIN)
    geo = spark.createDataFrame([(1, "2020-02-30T00:00:00", 91.0, 0.0, "X"), (1, "2020-01-01", None, 0.0, "X")], GEO)
    user = spark.createDataFrame([(1, "a", None, 17, "2015-13-01"), (2, "a", "b", None, "2015-01-01")], USER)
    got = {(r.feed, r.check): r.rows for r in cleaning_profile(pin, geo, user).collect()}
    assert got[("pin", "rows")] == 4 and got[("pin", "duplicate_rows")] == 2 and got[("pin", "null_key")] == 1
    assert got[("pin", "placeholder_title")] == 1 and got[("pin", "placeholder_description")] == 1
    assert got[("pin", "unreadable_follower_count")] == 1 and got[("pin", "missing_save_label")] == 1
    assert got[("geo", "unreadable_timestamp")] == 1 and got[("geo", "coordinates_out_of_range")] == 1
    assert got[("geo", "null_coordinates")] == 1
    assert got[("user", "unreadable_date_joined")] == 1 and got[("user", "incomplete_name")] == 1
    assert got[("user", "age_in_fallback_group")] == 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_reference_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    got = catalog.cleaning_profile(spark, root).collect()
    want = duck_over(root).execute(CLEANING_PROFILE_SQL).fetchall()
    assert as_bag(got) == as_bag(want)
