"""Reports: edge cases on hand-built joined rows, ordering, and reference
SQL over the data folders."""

import os
from datetime import datetime, timezone

import pytest

from feedsmith.operators.aggregates import exact_median
from feedsmith.operators.joins import with_joined_posts
from feedsmith.plans import catalog, reports
from feedsmith.schemas import JOINED_COLUMNS
from tests.conftest import as_bag, duck_over

JOINED_DDL = (
    "ind int, unique_id string, title string, description string, follower_count int, poster_name string, "
    "tag_list string, is_image_or_video string, image_src string, save_location string, category string, "
    "country string, coordinates array<double>, timestamp timestamp, user_name string, age int, date_joined timestamp"
)


def ts(y, m=1, d=1):
    return datetime(y, m, d, tzinfo=timezone.utc)


def joined(spark, rows):
    """rows: dicts with some of the joined columns; the rest NULL."""
    full = [tuple(r.get(c) for c in JOINED_COLUMNS) for r in rows]
    return spark.createDataFrame(full, JOINED_DDL)


def test_top_category_ties_and_null_category(spark):
    rows = (
        [{"country": "X", "category": "art"}] * 2 + [{"country": "X", "category": "diy"}] * 2
        + [{"country": "X", "category": None}] * 5 + [{"country": "Y", "category": None}] * 3
        + [{"country": None, "category": "art"}]
    )
    got = reports.top_category_by_country(joined(spark, rows)).collect()
    assert [tuple(r) for r in got] == [(None, "art", 1), ("X", "art", 2), ("X", "diy", 2), ("Y", None, 0)] or \
        [tuple(r) for r in got] == [(None, "art", 1), ("X", "diy", 2), ("X", "art", 2), ("Y", None, 0)]


def test_category_rank_gaps(spark):
    rows = [{"country": "X", "category": "a"}] * 5 + [{"country": "X", "category": "b"}] * 5 + [{"country": "X", "category": "c"}] * 3
    got = {r.category: r.category_rank for r in reports.category_rank_by_country(joined(spark, rows)).collect()}
    assert got == {"a": 1, "b": 1, "c": 3}


def test_top_category_by_year_window_and_order(spark):
    rows = [{"timestamp": ts(2017, 12, 31), "category": "a"}, {"timestamp": ts(2018), "category": "a"},
            {"timestamp": ts(2022, 12, 31), "category": "b"}, {"timestamp": ts(2023), "category": "c"},
            {"timestamp": None, "category": "d"}]
    got = [tuple(r) for r in reports.top_category_by_year(joined(spark, rows)).collect()]
    assert got == [(2018, "a", 1), (2022, "b", 1)]


def test_median_interpolates_and_ignores_nulls(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", None), ("b", None), ("c", 5), ("c", 1), ("c", 3),
                                (None, 4), (None, 4)], "g string, v int")
    got = {r.g: r.m for r in exact_median(df, ["g"], "v", "m").collect()}
    assert got == {"a": 1.5, "b": None, "c": 3.0, None: 4.0}


@pytest.mark.parametrize("bits", [0, 2, 16])
def test_median_matches_brute_force(spark, bits):
    import random
    import statistics

    rnd = random.Random(7 + bits)
    pool = [None, -70000, -5, 0, 3, 65535, 65536, 70000, 2**31 - 1] + list(range(20))
    data = [(rnd.choice("abcd"), rnd.choice(pool)) for _ in range(500)] + [(None, 4), ("e", None)]
    df = spark.createDataFrame(data, "g string, v int")
    got = {r.g: r.m for r in exact_median(df, ["g"], "v", "m", bucket_bits=bits).collect()}
    for g in ["a", "b", "c", "d", None, "e"]:
        vals = [v for k, v in data if k == g and v is not None]
        assert got[g] == (statistics.median(vals) if vals else None)


def test_users_joined_counts_names_once(spark):
    rows = [{"user_name": "A B", "date_joined": ts(2016, 3)}, {"user_name": "A B", "date_joined": ts(2016, 9)},
            {"user_name": "a b", "date_joined": ts(2016)}, {"user_name": None, "date_joined": ts(2017)},
            {"user_name": "C", "date_joined": ts(2021)}]
    got = {r.post_year: r.number_users_joined for r in reports.users_joined_by_year(joined(spark, rows)).collect()}
    assert got == {2016: 2, 2017: 0}


def test_country_of_top_poster_tie_break(spark):
    rows = [{"country": "B", "poster_name": "p", "follower_count": 10}, {"country": "A", "poster_name": "q", "follower_count": 10},
            {"country": None, "poster_name": "r", "follower_count": 10}, {"country": "C", "poster_name": "s", "follower_count": None}]
    got = [tuple(r) for r in reports.country_of_top_poster(joined(spark, rows)).collect()]
    assert got == [("A", 10)]


def test_top_poster_keeps_all_null_country(spark):
    rows = [{"country": "X", "poster_name": "a", "follower_count": None}, {"country": "X", "poster_name": "b", "follower_count": None},
            {"country": "Y", "poster_name": "a", "follower_count": 3}, {"country": "Y", "poster_name": "b", "follower_count": None}]
    got = sorted(tuple(r) for r in reports.top_poster_by_country(joined(spark, rows)).collect())
    assert got == [("X", "a", None), ("X", "b", None), ("Y", "a", 3)]


def test_per_user_median_counts_each_user_once(spark):
    heavy = [{"user_name": "H", "age": 30, "date_joined": ts(2016), "follower_count": 1000}] * 9
    rows = heavy + [{"user_name": "L", "age": 30, "date_joined": ts(2016), "follower_count": 10},
                    {"user_name": "M", "age": 31, "date_joined": ts(2016), "follower_count": 20}]
    per_row = {r.age_group: r.median_follower_count for r in reports.median_followers_by_age_group(joined(spark, rows)).collect()}
    per_user = {r.age_group: r.median_follower_count for r in reports.median_followers_per_user_by_age_group(joined(spark, rows)).collect()}
    assert per_row == {"25-35": 1000.0} and per_user == {"25-35": 20.0}


def test_sorted_reports_are_sorted(spark, sf001):
    q5 = [r.median_follower_count for r in catalog.median_followers_by_age_group(spark, sf001).collect()]
    assert q5 == sorted(q5, reverse=True)
    q8 = [(r.age_group, r.post_year) for r in catalog.median_followers_by_age_and_year(spark, sf001).collect()]
    assert q8 == sorted(q8)
    q3 = [r.follower_count for r in catalog.poster_followers_by_country(spark, sf001).collect()]
    nn = [v for v in q3 if v is not None]
    assert nn == sorted(nn, reverse=True) and q3[: len(nn)] == nn
    q1 = [r.country for r in catalog.top_category_by_country(spark, sf001).collect()]
    assert q1 == sorted(q1, key=lambda c: (c is not None, c or ""))
    top = catalog.top_k_posters_by_followers(spark, sf001).collect()
    assert [r.position for r in top] == list(range(1, len(top) + 1))


REPORT_SQL = {
    "top_category_by_country": reports.TOP_CATEGORY_BY_COUNTRY_SQL,
    "top_category_by_year": reports.TOP_CATEGORY_BY_YEAR_SQL,
    "poster_followers_by_country": reports.POSTER_FOLLOWERS_BY_COUNTRY_SQL,
    "country_of_top_poster": reports.COUNTRY_OF_TOP_POSTER_SQL,
    "top_category_by_age_group": reports.TOP_CATEGORY_BY_AGE_GROUP_SQL,
    "median_followers_by_age_group": reports.MEDIAN_FOLLOWERS_BY_AGE_GROUP_SQL,
    "users_joined_by_year": reports.USERS_JOINED_BY_YEAR_SQL,
    "median_followers_by_join_year": reports.MEDIAN_FOLLOWERS_BY_JOIN_YEAR_SQL,
    "median_followers_by_age_and_year": reports.MEDIAN_FOLLOWERS_BY_AGE_AND_YEAR_SQL,
    "category_counts_by_year": reports.CATEGORY_COUNTS_BY_YEAR_SQL,
    "category_counts_by_country": reports.CATEGORY_COUNTS_BY_COUNTRY_SQL,
    "category_rank_by_country": reports.CATEGORY_RANK_BY_COUNTRY_SQL,
    "distinct_posters_by_country": reports.DISTINCT_POSTERS_BY_COUNTRY_SQL,
    "top_poster_by_country": reports.TOP_POSTER_BY_COUNTRY_SQL,
    "top_k_posters_by_followers": reports.TOP_K_POSTERS_BY_FOLLOWERS_SQL,
    "median_followers_per_user_by_age_group": reports.MEDIAN_FOLLOWERS_PER_USER_BY_AGE_GROUP_SQL,
    "median_followers_per_user_by_join_year": reports.MEDIAN_FOLLOWERS_PER_USER_BY_JOIN_YEAR_SQL,
    "median_followers_per_user_by_age_and_year": reports.MEDIAN_FOLLOWERS_PER_USER_BY_AGE_AND_YEAR_SQL,
    "poster_activity_span": reports.POSTER_ACTIVITY_SPAN_SQL,
    "monthly_posts_by_country": reports.MONTHLY_POSTS_BY_COUNTRY_SQL,
    "category_share_by_country": reports.CATEGORY_SHARE_BY_COUNTRY_SQL,
    "posts_by_hour_of_day": reports.POSTS_BY_HOUR_OF_DAY_SQL,
}


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_against_reference_sql(spark, data_root, name, folder):
    root = os.path.join(data_root, folder)
    got = getattr(catalog, name)(spark, root).collect()
    want = duck_over(root).execute(with_joined_posts(REPORT_SQL[name])).fetchall()
    assert as_bag(got) == as_bag(want)
