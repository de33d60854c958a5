"""Snapshots that outlive failed writes, their daily update from new files,
and the live table of current posts."""

import json
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from feedsmith.plans.incremental import read_updated_snapshot, update_snapshot


def breaking_off(df, key):
    """``df``, failing at one row after others have been written."""
    return df.coalesce(1).sortWithinPartitions(key).withColumn(
        key, F.when(F.col(key) < 9_000, F.col(key)).otherwise(F.raise_error(F.lit("broken off")).cast("long"))
    )


def made_up_record(rng, topic, ind):
    """A record of the feeds, made up for the test."""
    if topic == "pin":
        return {"index": ind, "title": rng.choice("ab"), "follower_count": rng.choice(["1k", "2"]), "category": "art"}
    if topic == "geo":
        return {"ind": ind, "timestamp": "2020-01-01T00:00:00", "latitude": rng.choice([0.0, -0.0, 2.5]), "longitude": 1.0, "country": "Peru"}
    return {"ind": ind, "first_name": rng.choice("xy"), "last_name": "z", "age": rng.choice([30, None]), "date_joined": "2016-01-01T00:00:00"}


def land(root, name, topic, records, partition=0):
    folder = root / "topics" / f"ns.{topic}" / f"partition={partition}"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / f"{name}.json").write_text("".join(json.dumps([r]) + "\n" for r in records))


def test_failed_update_is_repeated_with_its_files(spark, tmp_path, monkeypatch):
    rng, root, store = random.Random(2), tmp_path / "landed", str(tmp_path / "store")
    for topic in ("pin", "geo", "user"):
        land(root, "day1", topic, [made_up_record(rng, topic, i) for i in range(5)])
    monkeypatch.setattr("feedsmith.plans.incremental.join_posts", None)
    with pytest.raises(Exception):
        update_snapshot(spark, str(root), store)
    monkeypatch.undo()
    for topic in ("pin", "geo", "user"):
        land(root, "day2", topic, [made_up_record(rng, topic, i) for i in range(5, 8)])
    update_snapshot(spark, str(root), store)
    update_snapshot(spark, str(root), store)
    found = read_updated_snapshot(spark, store)
    assert sorted(r.ind for r in found.collect()) == list(range(8))


def stream_rows(seed=3):
    rng, start = random.Random(seed), datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = []
    for n in range(300):
        topic = rng.choice(["pin", "geo", "user"])
        payload = json.dumps([made_up_record(rng, topic, rng.choice([None, *range(20)])) for _ in range(rng.choice([1, 1, 2]))])
        arrival = start + timedelta(minutes=rng.randint(0, 60))
        rows.append((f"streaming-ns-{topic}", f"shard-{n % 3}", str(n), "k", arrival, bytearray(payload.encode())))
    return rows + rows[:20] + [("streaming-ns-pin", "shard-0", "999", "k", start, bytearray(b"[{"))]


def current_by_hand(rows):
    latest = {}
    for name, shard, number, _, arrival, data in rows:
        topic = name.split("-")[-1]
        try:
            elements = json.loads(bytes(data))
        except ValueError:
            continue
        for i, e in enumerate(elements):
            key = (topic, e["index" if topic == "pin" else "ind"])
            latest[key] = max(latest.get(key, ((),)), ((arrival, int(number), shard, i), json.dumps(e)), key=lambda x: x[0])
    get = lambda t, i: json.loads(latest[t, i][1])
    inds = {i for t, i in latest if i is not None and all((x, i) in latest for x in ("pin", "geo", "user"))}
    return {i: (get("pin", i)["title"], get("geo", i)["latitude"], get("user", i)["age"], f"{get('user', i)['first_name']} z") for i in inds}
