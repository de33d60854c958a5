"""Post versions and the batch-stream comparison against plain Python."""

import os
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from feedsmith.functions.counts import follower_count_scaled
from feedsmith.operators.cleaning import clean_pin_rows
from feedsmith.plans.history import ARRIVAL, post_version_history
from feedsmith.plans.reconcile import reconcile_topics
from feedsmith.schemas import CLEAN_PIN_COLUMNS
from feedsmith.sources.tables import read_tenant_records
from feedsmith.streaming.decode import STREAM_RECORD_SCHEMA, decode_records


def versions_by_hand(records):
    decoded = decode_records(records, "pin").where("index IS NOT NULL").withColumn("scaled", follower_count_scaled("follower_count"))
    rows = clean_pin_rows(decoded, carry=(ARRIVAL, "sequence_number", "shard_id", "element_no", "scaled")).collect()
    posts = {}
    for r in sorted(rows, key=lambda r: (r[ARRIVAL], int(r.sequence_number), r.shard_id, r.element_no)):
        state = tuple(r.scaled if c == "follower_count" else r[c] for c in CLEAN_PIN_COLUMNS)
        posts.setdefault(r.ind, {})[r[ARRIVAL]] = state
    out = set()
    for states in posts.values():
        changes = []
        for at, state in states.items():
            if not changes or changes[-1][1] != state:
                changes.append((at, state))
        ends = [at for at, _ in changes[1:]] + [None]
        out |= {(*state, n, at, end) for n, ((at, state), end) in enumerate(zip(changes, ends), 1)}
    return out


def test_versions_match_plain_python(spark, data_root):
    records = read_tenant_records(spark, os.path.join(data_root, "sf0.01"))
    got = post_version_history(records).collect()
    assert {tuple(r) for r in got} == versions_by_hand(records) and len(got) == len({(r.ind, r.version) for r in got})
    assert max(r.version for r in got) > 1


def test_a_return_to_old_values_is_a_version(spark):
    # Made-up records: three days, one instant with two records, one redelivered.
    def record(day, hour, number, followers):
        at = datetime(2024, 1, day, hour, tzinfo=timezone.utc)
        return ("streaming-x-pin", "a", number, "k", at, bytearray(f'[{{"index": 1, "follower_count": "{followers}"}}]'.encode()))

    rows = [record(1, 1, "8", "1k"), record(1, 2, "9", "2k"), record(1, 2, "10", "1.5k"), record(2, 1, "11", "1.5k"), record(4, 1, "12", "1k")]
    got = post_version_history(spark.createDataFrame(rows + rows[:1], STREAM_RECORD_SCHEMA)).orderBy("version").collect()
    assert [(r.version, r.follower_count, r.valid_from.day, r.valid_to and r.valid_to.day) for r in got] == [
        (1, 1000, 1, 1), (2, 1500, 1, 4), (3, 1000, 4, None)
    ]


def test_both_paths_are_compared_by_distinct_rows(spark):
    pin = spark.createDataFrame([], ", ".join(f"{c} string" for c in CLEAN_PIN_COLUMNS))
    geo = spark.createDataFrame([], "ind int, country string, coordinates array<double>, timestamp timestamp")
    users = "ind int, user_name string, age int, date_joined timestamp"
    noon, night = (datetime(2020, 5, 1, h, tzinfo=timezone.utc) for h in (12, 0))
    batch = spark.createDataFrame([(1, "a", 5, noon), (1, "a", 5, noon), (2, None, None, None), (3, "c", 1, None), (None, "x", 1, None)], users)
    stream = spark.createDataFrame([(1, "a", 5, night), (2, None, None, None), (2, "b", 1, None), (4, "d", 1, None)], users)
    one, other = ({"pin": pin, "geo": geo, "user": df} for df in (batch, stream))
    got = {tuple(r) for r in reconcile_topics(one, other).collect()}
    assert got == {
        ("user", 1, 1, 1, 1, "same"), ("user", 2, 1, 2, 1, "different"), ("user", 3, 1, 0, 0, "batch_only"), ("user", 4, 0, 1, 0, "stream_only"),
    }
    swapped = {"batch_only": "stream_only", "stream_only": "batch_only"}
    assert {tuple(r) for r in reconcile_topics(other, one).collect()} == {(t, i, s, b, c, swapped.get(x, x)) for t, i, b, s, c, x in got}
