"""Delivery quality of streams: hand-built records and reference SQL."""

import os
from datetime import datetime, timezone

import pytest

from feedsmith.plans import catalog
from feedsmith.plans.delivery import STREAM_DELIVERY_QUALITY_SQL, stream_delivery_quality
from feedsmith.streaming.decode import STREAM_RECORD_SCHEMA
from tests.conftest import as_bag, duck_over

T = datetime(2024, 1, 1, tzinfo=timezone.utc)


def test_counts_on_built_records(spark):
    p1, p2 = bytearray(b'[{"ind": 1}]'), bytearray(b'[{"ind": 2}]')
    bad = bytearray(b'[{"ind": 3, "country": "\xff"}]')  # made up for the test: not valid UTF-8
    rows = [
        ("s-geo", "a", "1", "k1", T, p1), ("s-geo", "a", "1", "k1", T, p1),   # delivered twice
        ("s-geo", "a", "2", "k2", T, p1),                                       # resent under a new key
        ("s-geo", "b", "1", "k3", T, p2), ("s-geo", "b", "2", "k4", T, None),
        ("s-geo", "b", "3", "k5", T, bad),
        ("s-pin", "a", "1", "k6", T, None),
    ]
    df = spark.createDataFrame(rows, STREAM_RECORD_SCHEMA)
    got = {r.stream_name: tuple(r)[1:] for r in stream_delivery_quality(df).collect()}
    assert got == {"s-geo": (6, 1, 1, 1, 1), "s-pin": (1, 0, 0, 1, 0)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_reference_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    got = catalog.stream_delivery_quality(spark, root).collect()
    want = duck_over(root, tables=("stream_record",)).execute(STREAM_DELIVERY_QUALITY_SQL).fetchall()
    assert as_bag(got) == as_bag(want)
