"""Payload lines: splitting, parsing, validation, encoding and envelopes."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from feedsmith.functions.payloads import (
    encode_payload,
    json_array_elements,
    parse_record,
    record_array,
    stream_envelope,
    topic_envelope,
)
from feedsmith.operators.cleaning import clean_geo
from feedsmith.operators.records import explode_records, line_problem, parse_records, split_malformed
from feedsmith.schemas import STREAM_SCHEMAS, USER_STREAM_SCHEMA

LINES_DDL = "file_path string, line_no int, topic string, line string"


def lines(spark, items):
    return spark.createDataFrame([(f"f{t}", i + 1, f"ns.{t}", line) for i, (t, line) in enumerate(items)], LINES_DDL)


def test_explode_records(spark):
    df = lines(spark, [
        ("geo", '[{"ind": 1}, {"ind": 2.5}, {"ind": "3"}]'), ("geo", "[{}]"), ("geo", "[]"), ("geo", "junk"),
        ("geo", '{"ind": 4}'), ("geo", None), ("pin", '[{"index": 9, "ind": 1}]'), ("geo", '[{"ind": 5}, 7]'),
        ("user", '[{"ind": 6, "first_name": "Zo\\u00eb"}]'),
    ])
    got = {(r.line_no, r.element_no): (r.element, r.ind) for r in explode_records(df).collect()}
    assert set(got) == {(1, 1), (1, 2), (1, 3), (2, 1), (7, 1), (8, 1), (8, 2), (9, 1)}
    assert [got[(1, i)][1] for i in (1, 2, 3)] == [1, None, None]
    assert got[(2, 1)] == ("{}", None)
    assert got[(7, 1)][1] == 9
    assert got[(8, 2)] == ("7", None)
    assert json.loads(got[(9, 1)][0]) == {"ind": 6, "first_name": "Zoë"}


def test_parse_user_records_partial_fields(spark):
    df = lines(spark, [
        ("user", '[{"ind": 1, "first_name": "a", "age": "8", "date_joined": "2015-10-24T11:23:51", "extra": 1}]'),
        ("user", '[{"ind": 2, "age": "bad", "date_joined": "2015-13-24"}]'),
        ("user", '[{"ind": 3, "age": 41, "date_joined": "0000-00-00"}]'),
        ("user", "[{}]"),
    ])
    parsed = parse_records(explode_records(df), USER_STREAM_SCHEMA).orderBy("line_no").collect()
    assert [(r.ind, r.first_name, r.age, r.date_joined) for r in parsed] == [
        (1, "a", None, date(2015, 10, 24)), (2, None, None, None), (3, None, 41, None), (None, None, None, None),
    ]


def test_split_malformed_reasons_partition_lines(spark):
    items = [
        ("geo", '[{"ind": 1}]'), ("geo", '[{"ind": "x"}]'), ("geo", None), ("geo", '[{"ind": 1, "tim'),
        ("geo", '{"ind": 1}'), ("geo", "[]"), ("geo", "[{}]"), ("geo", '[{"index": 1}]'), ("pin", '[{"index": 1}]'),
        ("geo", '[7, {"country": "A"}]'), ("geo", "null"), ("user", '[{"zzz": 1}, {}]'),
    ]
    df = lines(spark, items)
    passed, quarantined = split_malformed(df)
    reasons = {r.line_no: r.reason for r in quarantined.collect()}
    assert reasons == {3: "null", 4: "not_json", 5: "not_array", 6: "empty_array", 7: "empty_record",
                       8: "empty_record", 11: "not_array", 12: "empty_record"}
    kept = sorted(r.line_no for r in passed.collect())
    assert kept == [1, 2, 9, 10]
    assert passed.columns == df.columns


def test_encode_payload_round_trip(spark):
    geo = spark.createDataFrame(
        [(1, "2020-01-02T03:04:05", 1.5, None, "Côte d’Ivoire 🌍"), (2, None, None, None, None), (2, None, None, None, None)],
        "ind bigint, timestamp string, latitude double, longitude double, country string",
    )
    cleaned = clean_geo(geo)
    enc = cleaned.select("ind", encode_payload(*cleaned.columns).alias("payload"))
    rows = sorted(enc.collect(), key=lambda r: r.payload)
    assert len(rows) == 2
    first = json.loads([r.payload for r in rows if r.ind == 1][0])
    assert first == [{"ind": 1, "country": "Côte d’Ivoire 🌍", "coordinates": [1.5, None], "timestamp": "2020-01-02T03:04:05"}]
    assert "Côte" in [r.payload for r in rows if r.ind == 1][0]
    null_row = json.loads([r.payload for r in rows if r.ind == 2][0])
    assert null_row == [{"ind": 2, "country": None, "coordinates": [None, None], "timestamp": None}]
    schema = "array<struct<ind:bigint,country:string,coordinates:array<double>,timestamp:timestamp>>"
    back = enc.select(F.explode(F.from_json("payload", schema)).alias("r")).select("r.*")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, cleaned.collect()), key=repr)


def test_envelopes(spark):
    user = spark.createDataFrame([(1, "a", None, 30, "2015-01-01")], "ind bigint, first_name string, last_name string, age int, date_joined string")
    body = user.select(topic_envelope(record_array(*user.columns)).alias("b")).first().b
    assert json.loads(body) == {"records": [{"value": [{"ind": 1, "first_name": "a", "last_name": None, "age": 30, "date_joined": "2015-01-01"}]}]}
    s = user.select(stream_envelope(F.lit("streaming-ns-user"), record_array(*user.columns), F.lit("k1")).alias("b")).first().b
    assert json.loads(s) == {"StreamName": "streaming-ns-user", "Data": [{"ind": 1, "first_name": "a", "last_name": None, "age": 30, "date_joined": "2015-01-01"}], "PartitionKey": "k1"}


def test_catalog_envelopes_default_keys_distinct(spark, sf0001):
    from feedsmith.plans import catalog

    env = catalog.stream_envelope(spark, sf0001)
    rows = env.collect()
    keys = [r.partition_key for r in rows]
    assert len(set(keys)) == len(keys)
    for r in rows[:50]:
        b = json.loads(r.body)
        assert b["StreamName"] == r.stream_name and b["PartitionKey"] == r.partition_key and len(b["Data"]) == 1
    fixed = catalog.stream_envelope(spark, sf0001, partition_key=F.lit("fixed")).select("partition_key").distinct().collect()
    assert [r[0] for r in fixed] == ["fixed"]


def test_record_times_read_as_utc_in_any_session_zone(spark):
    from feedsmith.schemas import GEO_STREAM_SCHEMA

    df = lines(spark, [("geo", '[{"ind": 1, "timestamp": "2020-01-01T02:00:00"}, {"ind": 2, "timestamp": "2020-01-01 02:00:00"}]')])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = parse_records(explode_records(df), GEO_STREAM_SCHEMA).select(F.unix_timestamp("timestamp")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[0] for r in got] == [1577844000, 1577844000]



@pytest.mark.parametrize("name", ["quarantine_malformed_lines", "parse_topic_records"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_line_queries_against_reference_sql(spark, data_root, name, folder):
    import os

    from feedsmith.plans import catalog
    from tests.conftest import as_bag, duck_over

    root = os.path.join(data_root, folder)
    got = getattr(catalog, name)(spark, root).collect()
    want = duck_over(root).execute(catalog.RAW_TABLE_SQL[name]).fetchall()
    assert as_bag(got) == as_bag(want)


def test_only_standard_json_of_the_declared_types_is_decoded(spark):
    # Made-up lines with the faults that senders produce.
    cases = {
        '[{"ind": 1}]': ["{\"ind\":1}"],
        '[{"ind": 1}][{"ind": 2}]': None,
        '[{"ind": 1}]]': None,
        "[{'ind': 1}]": None,
        "NaN": None,
        '["abc"]': ['"abc"'],
        '["{\\"ind\\": 5}"]': ['"{\\"ind\\": 5}"'],
        "[]": [],
    }
    lines = spark.createDataFrame([(k, "ns.geo") for k in cases], "line string, topic string")
    got = {r.line: r.e for r in lines.select("line", json_array_elements("line").alias("e")).collect()}
    assert got == cases
    reasons = {r.line: r.reason for r in line_problem(lines).collect()}
    assert reasons["[{'ind': 1}]"] == reasons["NaN"] == "not_json"
    assert reasons['["{\\"ind\\": 5}"]'] == "empty_record" and reasons['[{"ind": 1}]'] is None
    twice = spark.createDataFrame([('[{"ind":1,"ind":2}]', "ns.geo")], "line string, topic string")
    assert line_problem(twice).first().reason is None

    record = '{"ind": 3, "timestamp": "2020", "latitude": "NaN", "longitude": 2, "country": {"a": 1}}'
    row = spark.createDataFrame([(record,)], "e string").select(parse_record("e", STREAM_SCHEMAS["geo"]).alias("r")).first().r
    assert tuple(row) == (3, None, None, 2.0, None)
