"""Fields that records carry before the schema declares them."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from feedsmith.functions.payloads import declared_since, undeclared_fields
from feedsmith.streaming.decode import STREAM_RECORD_SCHEMA
from feedsmith.streaming.sinks import append_decoded, read_declared
from tests.conftest import as_bag

FIRST = StructType([StructField("index", LongType())])
LATER = StructType([*FIRST.fields, StructField("board_id", LongType()), StructField("an \"odd\" name", StringType()), StructField("score", DoubleType())])


def test_undeclared_fields_survive_as_json(spark):
    rows = [('{"index": 1, "board_id": 7, "note": "é \\"x\\"", "deep": {"a": [1, null]}}',), ('{"index": 1}',), ("{}",), (None,), ('{"x": null}',)]
    found = [r[0] for r in spark.createDataFrame(rows, "e string").select(undeclared_fields("e", FIRST)).collect()]
    assert found == [{"board_id": "7", "note": '"é \\"x\\""', "deep": '{"a":[1,null]}'}, None, None, None, {"x": "null"}]


@pytest.mark.parametrize("cut", [0, 3, 6])
def test_late_declared_fields_are_filled_in(spark, tmp_path, cut):
    """Records made up for the test; wherever the first run ends, the table
    equals that of a single run with all fields declared."""
    odd = 'an "odd" name'
    records = [
        {"index": 1, "board_id": 7, odd: "a,b}", "score": 2}, {"index": 2, "board_id": "7", odd: 5, "score": 1.5}, {"index": 3},
        {"board_id": 2**63 - 1, "other": [1]}, {"index": 5, "board_id": 2**63, odd: None}, {"index": None, "board_id": 1.5, "score": "2"},
    ]
    at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [("streaming-ns-pin", "s", str(i), "k", at, bytearray(json.dumps([r]).encode())) for i, r in enumerate(records)]
    tables = []
    for k, parts in enumerate(([(rows[:cut], FIRST), (rows[cut:], LATER)], [(rows, LATER)])):
        feed, table, checkpoint = (str(tmp_path / f"{x}{k}") for x in ("feed", "table", "checkpoint"))
        for part, schema in parts:
            spark.createDataFrame(part, STREAM_RECORD_SCHEMA).write.mode("append").parquet(feed)
            stream = spark.readStream.schema(STREAM_RECORD_SCHEMA).parquet(feed)
            append_decoded(stream, "pin", schema, table, checkpoint, f"late_{cut}_{k}", undeclared="rest").awaitTermination()
        spark.sql(f"DROP TABLE late_{cut}_{k}")
        tables.append(read_declared(spark, table, LATER, "rest"))
    assert tables[0].columns == LATER.names
    assert as_bag(tables[0].collect()) == as_bag(tables[1].collect())
    assert {r.board_id for r in tables[0].collect()} == {7, None, 2**63 - 1}
