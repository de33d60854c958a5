"""SQL over views, stream sources and the JDBC-to-topics export."""

import uuid

from feedsmith.plans import catalog, reports
from feedsmith.sources.views import sql_over_view
from feedsmith.streaming.source import as_records, open_stream, publish_view

DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def test_sql_over_view_equals_dataframe_report(spark, sf0001):
    joined = catalog.joined_posts(spark, sf0001)
    sql = """
        SELECT country, poster_name, MAX(follower_count) AS follower_count
        FROM joined_posts GROUP BY country, poster_name"""
    by_sql = sql_over_view(spark, joined, "joined_posts", sql)
    by_api = reports.poster_followers_by_country(joined)
    assert by_sql.exceptAll(by_api).count() == 0 and by_api.exceptAll(by_sql).count() == 0


def test_open_stream_and_view(spark, tmp_path):
    folder = str(tmp_path / "in")
    rows = [("streaming-ns-geo", "s", "1", "k", None, bytearray(b'[{"ind": 1}]'))]
    from feedsmith.streaming.decode import STREAM_RECORD_SCHEMA

    spark.createDataFrame(rows, STREAM_RECORD_SCHEMA).write.parquet(folder)
    stream = open_stream(spark, "parquet", folder)
    assert stream.isStreaming
    name = publish_view(stream, "records_view")
    assert spark.sql(f"SELECT stream_name FROM {name}").isStreaming


def test_as_records_maps_kafka_columns(spark):
    df = spark.createDataFrame([("t", 0, 5, "k", "2024-01-01 00:00:00", "[]")],
                               "topic string, partition int, offset long, key string, timestamp string, value string")
    out = as_records(df).first()
    assert (out.stream_name, out.shard_id, out.sequence_number, out.partition_key) == ("t", "0", "5", "k")
    assert bytes(out.data) == b"[]"
