"""Join coverage, related tags, delivery stalls and SQL over stored and live
rows: hand-built rows and reference SQL."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import AnalysisException

from feedsmith.operators.joins import with_joined_posts
from feedsmith.plans import catalog
from feedsmith.plans.delivery import LATE_ARRIVALS_SQL, late_arrivals
from feedsmith.plans.insights import JOIN_COVERAGE_SQL, RELATED_TAGS_SQL, related_tags
from feedsmith.streaming.decode import decode_records
from tests.conftest import as_bag, duck_over

T = datetime(2024, 1, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("query,sql", [
    (catalog.join_coverage, with_joined_posts(JOIN_COVERAGE_SQL)),
    (catalog.related_tags, with_joined_posts(RELATED_TAGS_SQL)),
    (catalog.snapshot_sql_query, with_joined_posts(catalog.CATEGORY_REACH_SQL.replace("df_all", "joined"))),
    (catalog.late_arrival_report, LATE_ARRIVALS_SQL),
])
def test_against_reference_sql(spark, data_root, query, sql):
    root = os.path.join(data_root, "odd")
    tables = ("pin_post", "geo_point", "user_profile", "stream_record", "tenant_record")
    assert as_bag(query(spark, root).collect()) == as_bag(duck_over(root, tables).execute(sql).fetchall())


def test_stream_result_equals_the_text_over_all_records(spark, sf0001):
    decode_records(catalog.read_stream_records(spark, sf0001), "geo").createOrReplaceTempView("df_geo")
    want = spark.sql(catalog.POSTS_BY_COUNTRY_SQL).collect()
    assert want and as_bag(catalog.stream_view_sql(spark, sf0001).collect()) == as_bag(want)


def test_unknown_column_in_snapshot_query_fails(spark, sf0001):
    with pytest.raises(AnalysisException):
        catalog.snapshot_sql_query(spark, sf0001, "SELECT nothing FROM df_all").collect()


def test_tags_count_once_per_post(spark):
    rows = [(1, "b, a,,a"), (1, "a,b"), (2, "a"), (None, "a,b"), (3, None), (4, " ")]
    got = related_tags(spark.createDataFrame(rows, "ind int, tag_list string")).collect()
    assert [tuple(r) for r in got] == [("a", "b", 1, 2, 1, 1.0)]


def test_gaps_ignore_ties_redelivery_and_span_borders(spark):
    at = lambda minutes: T + timedelta(minutes=minutes)
    rows = [("s", "a", "1", at(50)), ("s", "a", "2", at(70)), ("s", "a", "4", at(130)), ("s", "a", "3", at(130)),
            ("s", "a", "3", at(130)), ("s", "a", "5", at(189)), ("s", "b", "6", at(500)), (None, None, None, None)]
    df = spark.createDataFrame(rows, "stream_name string, shard_id string, sequence_number string, approximate_arrival_timestamp timestamp")
    assert [(r.sequence_number, r.gap_seconds) for r in late_arrivals(df).collect()] == [("3", 3600.0)]
