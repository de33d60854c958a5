"""Streaming jobs over small file streams built by the tests.

Each micro-batch is one Parquet file of stream records; files get rising
modification times so the file source replays them in order."""

import itertools
import json
import os
import time
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.types import LongType, StructField, StructType

from feedsmith.schemas import PIN_STREAM_SCHEMA
from feedsmith.streaming import sinks
from feedsmith.streaming.decode import STREAM_RECORD_SCHEMA, decode_records
from feedsmith.streaming.dedup import exact_dedup, start_bounded_dedup

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
GEO = ["ind", "timestamp", "latitude", "longitude", "country"]


class Feed:
    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.seq = itertools.count(1)
        self.tick = time.time() - 1000
        os.makedirs(folder, exist_ok=True)

    def record(self, topic, payload, minutes=0, data=None):
        body = data if data is not None else (None if payload is None else payload.encode("utf-8"))
        n = next(self.seq)
        return (f"streaming-ns-{topic}", "shard-0", f"{n:020d}", f"key{n}", T0 + timedelta(minutes=minutes), body)

    def add(self, records):
        df = self.spark.createDataFrame(records, STREAM_RECORD_SCHEMA).coalesce(1)
        staging = self.folder + f"-staging-{next(self.seq)}"
        df.write.parquet(staging)
        for name in sorted(os.listdir(staging)):
            if name.endswith(".parquet"):
                target = os.path.join(self.folder, f"{next(self.seq):08d}.parquet")
                os.rename(os.path.join(staging, name), target)
                self.tick += 1
                os.utime(target, (self.tick, self.tick))

    def stream(self):
        return self.spark.readStream.schema(STREAM_RECORD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(self.folder)


def geo_payload(ind, country="X", ts="2020-01-01T00:00:00"):
    return json.dumps([{"ind": ind, "timestamp": ts, "latitude": 1.0, "longitude": 2.0, "country": country}])


def run(df, path, ckpt):
    df.writeStream.format("parquet").option("path", path).option("checkpointLocation", ckpt).trigger(
        availableNow=True
    ).start().awaitTermination()
    return sinks.read_sink(df.sparkSession, path)


def test_decode_edge_cases(spark, tmp_path):
    feed = Feed(spark, str(tmp_path / "in"))
    recs = [
        feed.record("geo", geo_payload(1)),
        feed.record("geo", None),
        feed.record("geo", "junk"),
        feed.record("geo", '{"ind": 2}'),
        feed.record("geo", "[]"),
        feed.record("geo", "[{}]"),
        feed.record("geo", '[{"ind": 3, "latitude": "n/a", "timestamp": "2020-02-30T00:00:00"}, {"ind": 4}]'),
        feed.record("geo", None, data=b'[{"ind": 5, "country": "A\xff"}]'),
        feed.record("pin", '[{"index": 9}]'),
    ]
    feed.add(recs)
    out = run(decode_records(feed.stream(), "geo", keep=("shard_id", "sequence_number")), str(tmp_path / "o"), str(tmp_path / "c"))
    rows = {(r.sequence_number, r.element_no): r for r in out.collect()}
    assert len(rows) == 5
    assert sum(1 for r in rows.values() if r.ind is None) == 1
    three = [r for r in rows.values() if r.ind == 3][0]
    assert three.latitude is None and three.timestamp is None
    five = [r for r in rows.values() if r.ind == 5][0]
    assert five.country == "A�"


def test_exact_dedup_across_batches_and_batch_parity(spark, tmp_path):
    feed = Feed(spark, str(tmp_path / "in"))
    feed.add([feed.record("geo", geo_payload(1)), feed.record("geo", geo_payload(1)), feed.record("geo", geo_payload(2))])
    feed.add([feed.record("geo", geo_payload(2)), feed.record("geo", geo_payload(3)), feed.record("geo", geo_payload(3, "X "))])
    stream = decode_records(feed.stream(), "geo", keep=()).select(*GEO)
    out = run(exact_dedup(stream, GEO), str(tmp_path / "o"), str(tmp_path / "c"))
    got = sorted((r.ind, r.country) for r in out.collect())
    assert got == [(1, "X"), (2, "X"), (3, "X"), (3, "X ")]
    batch = decode_records(spark.read.parquet(feed.folder), "geo", keep=()).select(*GEO).distinct()
    assert out.exceptAll(batch).count() == 0 and batch.exceptAll(out).count() == 0


def test_bounded_dedup_window(spark, tmp_path):
    feed = Feed(spark, str(tmp_path / "in"))
    feed.add([feed.record("geo", geo_payload(1), 0), feed.record("geo", geo_payload(2), 0)])
    feed.add([feed.record("geo", geo_payload(1), 5)])          # within 10 minutes: dropped
    feed.add([feed.record("geo", geo_payload(9), 60)])         # moves the watermark on
    feed.add([feed.record("geo", geo_payload(2), 120)])        # far apart: passes
    feed.add([feed.record("geo", geo_payload(5), 1)])          # hours late, never seen: kept
    feed.add([feed.record("geo", geo_payload(1), -3)])         # late copy: dropped
    stream = decode_records(feed.stream(), "geo", keep=("approximate_arrival_timestamp",))
    start_bounded_dedup(stream, GEO, str(tmp_path / "o"), str(tmp_path / "c")).awaitTermination()
    got = sorted(r.ind for r in spark.read.parquet(str(tmp_path / "o")).collect())
    assert got == [1, 2, 2, 5, 9]


def topic_records(feed, topic, items, minutes=0):
    key = "index" if topic == "pin" else "ind"
    return [feed.record(topic, json.dumps([{key: i, **extra}]), minutes) for i, extra in items]


def test_topics_to_own_tables_restart_and_replay(spark, tmp_path):
    feed = Feed(spark, str(tmp_path / "in"))
    tables, ckpts = str(tmp_path / "tables"), str(tmp_path / "ckpt")
    feed.add(topic_records(feed, "geo", [(1, {}), (1, {}), (2, {})]) + topic_records(feed, "pin", [(7, {"follower_count": "1k"})])
             + topic_records(feed, "user", [(1, {"first_name": "A", "last_name": "B", "date_joined": "2015-10-24T11:23:51"})]))
    handles = sinks.start_topic_tables(feed.stream(), "ns", tables, ckpts, available_now=True)
    assert set(handles) == {"pin", "geo", "user"}
    for h in handles.values():
        h.awaitTermination()
    feed.add(topic_records(feed, "geo", [(2, {}), (3, {})]))
    for h in sinks.start_topic_tables(feed.stream(), "ns", tables, ckpts, available_now=True).values():
        h.awaitTermination()
    geo = sorted(r.ind for r in sinks.read_sink(spark, f"{tables}/geo").collect())
    assert geo == [1, 2, 3]
    assert [r.ind for r in sinks.read_sink(spark, f"{tables}/pin").collect()] == [7]
    user = sinks.read_sink(spark, f"{tables}/user").collect()
    assert user[0].user_name == "A B" and user[0].date_joined == datetime(2015, 10, 24)
    per_key = {(r.topic, r.ind): r.sink_rows for r in sinks.rows_per_key(spark, tables).collect()}
    assert per_key == {("geo", 1): 1, ("geo", 2): 1, ("geo", 3): 1, ("pin", 7): 1, ("user", 1): 1}
    assert spark.catalog.tableExists("ns_geo_table")

    feed.add(topic_records(feed, "geo", [(4, {})]))
    new_path, new_ckpt = str(tmp_path / "replay"), str(tmp_path / "replay-ckpt")
    sinks.replay_topic(feed.stream(), "geo", new_path, new_ckpt, "ns_geo_table_rebuilt").awaitTermination()
    assert sorted(r.ind for r in sinks.read_sink(spark, new_path).collect()) == [1, 2, 3, 4]
    assert sorted(r.ind for r in sinks.read_sink(spark, f"{tables}/geo").collect()) == [1, 2, 3]
    with pytest.raises(ValueError):
        sinks.replay_topic(feed.stream(), "geo", f"{tables}/geo", str(tmp_path / "other"), "x_geo")


def test_sink_gains_a_column(spark, tmp_path):
    feed = Feed(spark, str(tmp_path / "in"))
    path, ckpt = str(tmp_path / "pins"), str(tmp_path / "ck")
    feed.add(topic_records(feed, "pin", [(1, {"board_id": 5}), (2, {})]))
    sinks.append_decoded(feed.stream(), "pin", PIN_STREAM_SCHEMA, path, ckpt, "ns_pin_growth").awaitTermination()
    feed.add(topic_records(feed, "pin", [(3, {"board_id": 6}), (4, {})]))
    grown = StructType(PIN_STREAM_SCHEMA.fields + [StructField("board_id", LongType(), True)])
    sinks.append_decoded(feed.stream(), "pin", grown, path, ckpt, "ns_pin_growth").awaitTermination()
    got = {r["index"]: r["board_id"] for r in sinks.read_sink(spark, path).collect()}
    assert got == {1: None, 2: None, 3: 6, 4: None}


def test_fingerprint_dedup_equals_exact(spark, tmp_path):
    feed = Feed(spark, str(tmp_path / "in"))
    feed.add([feed.record("geo", geo_payload(1)), feed.record("geo", geo_payload(1)), feed.record("geo", "[{}]"),
              feed.record("geo", "[{}]"), feed.record("geo", geo_payload(2, None))])
    feed.add([feed.record("geo", geo_payload(2, None)), feed.record("geo", geo_payload(2, "")), feed.record("geo", geo_payload(3))])
    stream = decode_records(feed.stream(), "geo", keep=()).select(*GEO)
    out = run(exact_dedup(stream, GEO, fingerprint=True), str(tmp_path / "o"), str(tmp_path / "c"))
    batch = decode_records(spark.read.parquet(feed.folder), "geo", keep=()).select(*GEO).distinct()
    assert out.count() == 5
    assert out.exceptAll(batch).count() == 0 and batch.exceptAll(out).count() == 0


def test_state_partitions_fixed_in_checkpoint_and_session_restored(spark, tmp_path):
    feed = Feed(spark, str(tmp_path / "in"))
    feed.add(topic_records(feed, "geo", [(1, {}), (2, {})]))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    tables, ckpts = str(tmp_path / "t"), str(tmp_path / "c")
    for h in sinks.start_topic_tables(feed.stream(), "nsp", tables, ckpts, available_now=True, partitions=3).values():
        h.awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert sorted(os.listdir(os.path.join(ckpts, "geo", "state", "0"))) == ["0", "1", "2"] or \
        len([d for d in os.listdir(os.path.join(ckpts, "geo", "state", "0")) if d.isdigit()]) == 3


def test_one_stream_per_topic(spark, tmp_path):
    feeds = {t: Feed(spark, str(tmp_path / f"in-{t}")) for t in ("pin", "geo", "user")}
    for t, feed in feeds.items():
        feed.add(topic_records(feed, t, [(1, {}), (1, {}), (2, {})]))
    tables, ckpts = str(tmp_path / "t"), str(tmp_path / "c")
    streams = {t: f.stream() for t, f in feeds.items()}
    for h in sinks.start_topic_tables(streams, "nsd", tables, ckpts, available_now=True, partitions=2).values():
        h.awaitTermination()
    per_key = {(r.topic, r.ind): r.sink_rows for r in sinks.rows_per_key(spark, tables).collect()}
    assert per_key == {(t, k): 1 for t in ("pin", "geo", "user") for k in (1, 2)}
