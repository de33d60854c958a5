"""The command line: publish the source tables, run the batch job from the
landed folder, store the reports, and compare with the library's own."""

import os

from feedsmith.__main__ import main
from feedsmith.plans import catalog, reports


def test_publish_then_batch(spark, sf0001, tmp_path):
    landed, snapshot, out = (str(tmp_path / n) for n in ("landed", "snapshot", "reports"))
    main(["publish", "--tables-root", sf0001, "--landed", landed, "--namespace", "ns"])
    assert sorted(os.listdir(os.path.join(landed, "topics"))) == ["ns.geo", "ns.pin", "ns.user"]
    main(["batch", "--landed", landed, "--snapshot", snapshot, "--reports", out, "--colocate"])
    assert sorted(os.listdir(out)) == sorted(reports.DAILY_REPORTS)
    stored = spark.read.parquet(os.path.join(out, "median_follower_per_age_group"))
    direct = reports.median_followers_by_age_group(catalog.joined_posts(spark, sf0001))
    assert stored.exceptAll(direct).count() == 0 and direct.exceptAll(stored).count() == 0


def test_stream_command_with_one_source_per_topic(spark, tmp_path):
    import json
    from datetime import datetime, timezone

    from feedsmith.streaming.decode import STREAM_RECORD_SCHEMA
    from feedsmith.streaming.sinks import rows_per_key

    arrival = datetime(2024, 1, 1, tzinfo=timezone.utc)
    for topic, key in (("pin", "index"), ("geo", "ind"), ("user", "ind")):
        rows = [(f"streaming-ns-{topic}", "s", str(i), "k", arrival, bytearray(json.dumps([{key: i % 2}]).encode()))
                for i in range(4)]
        spark.createDataFrame(rows, STREAM_RECORD_SCHEMA).write.parquet(str(tmp_path / "src" / topic))
    tables = str(tmp_path / "tables")
    main(["stream", "--source-format", "parquet", "--source", str(tmp_path / "src" / "{topic}"), "--namespace", "nscli",
          "--tables", tables, "--checkpoints", str(tmp_path / "ckpt"), "--once", "--state-partitions", "2"])
    per_key = {(r.topic, r.ind): r.sink_rows for r in rows_per_key(spark, tables).collect()}
    assert per_key == {(t, k): 1 for t in ("pin", "geo", "user") for k in (0, 1)}
