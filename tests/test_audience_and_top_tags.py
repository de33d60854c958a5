"""Daily summaries and live tag counts against exact counts."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest

from feedsmith.plans import catalog
from feedsmith.plans.audience import audience_in_ranges, summarise_days
from feedsmith.sources.tables import read_stream_records
from feedsmith.streaming.decode import decode_records
from feedsmith.streaming.top_tags import top_tags_by_day

POSTS = "timestamp timestamp, poster_name string, follower_count int"


def check_range(row, posts):
    inside = [p for p in posts if p[0] is not None and row.from_date <= p[0].date() <= row.to_date]
    assert row.posts == len(inside)
    posters = len({p[1] for p in inside if p[1] is not None})
    assert abs(row.posters - posters) <= max(2, 0.05 * posters)
    counts = sorted(p[2] for p in inside if p[2] is not None)
    if not counts:
        assert row.median_follower_count is None
        return
    low, high = bisect_left(counts, row.median_follower_count) + 1, bisect_right(counts, row.median_follower_count)
    slack = 0.01 * len(counts) + 1
    assert low <= high and low <= len(counts) / 2 + slack and high >= len(counts) / 2 - slack


def test_any_range_is_within_the_error(spark):
    draw = random.Random(5)
    start = datetime(2020, 1, 1, tzinfo=timezone.utc)
    posts = [
        (start + timedelta(minutes=draw.randrange(400 * 1440)), f"p{draw.randrange(9000)}", int(draw.paretovariate(0.7)))
        for _ in range(60_000)
    ] + [(None, "p", 1), (start - timedelta(days=9), None, None)]
    days = summarise_days(spark.createDataFrame(posts, POSTS)).cache()
    ranges = [
        (date(2020, 1, 1), date(2021, 12, 31)), (date(2020, 3, 1), date(2020, 3, 1)), (date(2019, 1, 1), date(2019, 12, 31)),
        (date(2010, 1, 1), date(2010, 2, 1)), (date(2020, 5, 1), date(2020, 4, 1)), (date(2020, 2, 1), date(2020, 9, 9)),
    ]
    rows = audience_in_ranges(spark, days, ranges + ranges[:1]).collect()
    assert sorted((r.from_date, r.to_date) for r in rows) == sorted(ranges)
    for row in rows:
        check_range(row, posts)


def test_late_posts_add_a_second_summary(spark):
    at = datetime(2020, 1, 1, 12, tzinfo=timezone.utc)
    first, late = [(at, "a", 1), (at, "b", 2)], [(at, "b", 3)]
    days = summarise_days(spark.createDataFrame(first, POSTS)).union(summarise_days(spark.createDataFrame(late, POSTS)))
    [row] = audience_in_ranges(spark, days, [(at.date(), at.date())]).collect()
    assert (row.posts, row.posters, row.median_follower_count) == (3, 2, 2.0)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_year_ranges_of_the_joined_posts(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    posts = [tuple(r) for r in catalog.joined_posts(spark, root).select("timestamp", "poster_name", "follower_count").collect()]
    rows = catalog.audience_by_date_range(spark, root).collect()
    assert len(rows) == 15
    for row in rows:
        check_range(row, posts)


def check_tags(rows, uses, share):
    """``uses``: exact numbers of records per day and tag."""
    got = defaultdict(dict)
    for r in rows:
        got[r.arrival_date][r.tag] = r.uses
    assert sum(map(len, got.values())) == len(rows)
    for day, tags in uses.items():
        total = sum(tags.values())
        assert {t for t, n in tags.items() if n >= share * total} <= set(got[day])
        for tag, n in got[day].items():
            assert tags[tag] >= (share - 0.001) * total and abs(n - tags[tag]) <= 0.001 * total


def test_top_tags_under_many_rare_ones(spark):
    draw, day = random.Random(3), datetime(2024, 1, 1, 5, tzinfo=timezone.utc)
    lists = [[f"rare{draw.randrange(10**9)}" for _ in range(4)] + ["hot"] * 2 + [f"t{int(draw.paretovariate(0.8))}"] for _ in range(40_000)]
    uses = Counter(t for tags in lists for t in set(tags))
    pins = spark.createDataFrame([(day, " , ".join(tags)) for tags in lists] + [(day, None), (day, " ,"), (None, None)],
                                 "approximate_arrival_timestamp timestamp, tag_list string").repartition(8)
    rows = top_tags_by_day(pins).collect()
    assert rows
    check_tags(rows, {day.date(): uses}, 0.01)
    with pytest.raises(ValueError):
        top_tags_by_day(pins, share=0.0005)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_live_tags_equal_the_recorded_stream(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    uses = defaultdict(Counter)
    pins = decode_records(read_stream_records(spark, root), "pin", keep=("approximate_arrival_timestamp",))
    for at, tags in pins.select("approximate_arrival_timestamp", "tag_list").collect():
        if tags is not None and tags != "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e":
            uses[at and at.date()].update({t.strip(" ") for t in tags.split(",")} - {""})
    check_tags(catalog.stream_top_tags_by_day(spark, root).collect(), uses, 0.01)
