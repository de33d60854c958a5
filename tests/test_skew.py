"""Reports stay exact when one poster, country and category hold a third of
all rows and a third of the post rows are copies of one raw row.  The
tables are made up for the test and written as Parquet."""

import os
import random

import pytest

from feedsmith.operators.joins import with_joined_posts
from feedsmith.plans import catalog, reports
from tests.conftest import as_bag, duck_over

PIN = ("index bigint, unique_id string, title string, description string, poster_name string, follower_count string, "
       "tag_list string, is_image_or_video string, image_src string, downloaded int, save_location string, category string")
GEO = "ind bigint, timestamp string, latitude double, longitude double, country string"
USER = "ind bigint, first_name string, last_name string, age int, date_joined string"


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    rnd = random.Random(3)
    root = str(tmp_path_factory.mktemp("skewed"))
    n = 3000
    pins, geos, users = [], [], []
    hot_row = (1, "u1", "t", "d", "Hot Poster", "48k", "a,b", "image", "src", 1, "Local save in /data/x", "home-decor")
    for i in range(1, n + 1):
        hot = i % 3 == 0
        pins.append(hot_row if i % 3 == 1 else (
            i, f"u{i}", "t", "d", "Hot Poster" if hot else f"p{rnd.randrange(200)}",
            rnd.choice(["1k", "2.5k", "731", "User Info Error", "12K", None]), "a", "image", "src", 1,
            "Local save in /data/y", "home-decor" if hot else rnd.choice(["art", "diy", None, "Travel"])))
        geos.append((i, f"20{rnd.randrange(15, 24)}-0{rnd.randrange(1, 10)}-1{rnd.randrange(0, 9)}T10:00:00",
                     1.0, 2.0, "Portugal" if hot else rnd.choice(["Spain", "France", None])))
        users.append((i, rnd.choice(["Ana", "Bo"]), rnd.choice(["X", "Y", None]), rnd.choice([17, 22, 30, 45, 70, None]),
                      f"201{rnd.randrange(4, 10)}-0{rnd.randrange(1, 10)}-05T01:02:03"))
    for name, rows, ddl in (("pin_post", pins, PIN), ("geo_point", geos, GEO), ("user_profile", users, USER)):
        spark.createDataFrame(rows, ddl).repartition(4).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


CASES = {
    "top_category_by_country": reports.TOP_CATEGORY_BY_COUNTRY_SQL,
    "poster_followers_by_country": reports.POSTER_FOLLOWERS_BY_COUNTRY_SQL,
    "distinct_posters_by_country": reports.DISTINCT_POSTERS_BY_COUNTRY_SQL,
    "median_followers_by_age_group": reports.MEDIAN_FOLLOWERS_BY_AGE_GROUP_SQL,
    "median_followers_per_user_by_age_group": reports.MEDIAN_FOLLOWERS_PER_USER_BY_AGE_GROUP_SQL,
    "users_joined_by_year": reports.USERS_JOINED_BY_YEAR_SQL,
    "poster_activity_span": reports.POSTER_ACTIVITY_SPAN_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_reports_exact_under_skew(spark, skewed, name):
    got = getattr(catalog, name)(spark, skewed).collect()
    want = duck_over(skewed).execute(with_joined_posts(CASES[name])).fetchall()
    assert as_bag(got) == as_bag(want)


def test_hot_duplicate_row_collapses(spark, skewed):
    assert catalog.clean_pin(spark, skewed).where("unique_id = 'u1'").count() == 1
