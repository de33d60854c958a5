"""Command line for scheduled runs.

    python -m feedsmith batch   --landed ROOT --snapshot PATH [--reports OUT]
    python -m feedsmith update  --landed ROOT --store DIR
    python -m feedsmith stages  --landed ROOT --stages DIR --snapshot PATH [--only STAGE]
    python -m feedsmith stream  --source-format FMT --source PATH --namespace NS --tables DIR --checkpoints DIR [--once]
    python -m feedsmith publish --tables-root DIR --landed ROOT --namespace NS

Spark settings (master, memory, ``spark.checkpoint.dir``) come from
``spark-submit`` or ``--conf key=value``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def _session(confs: list[str]) -> SparkSession:
    builder = SparkSession.builder.appName("feedsmith")
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    for item in confs:
        key, _, value = item.partition("=")
        defaults[key] = value
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feedsmith")
    parser.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    sub = parser.add_subparsers(dest="command", required=True)

    batch = sub.add_parser("batch", help="landed files to snapshot and daily reports")
    batch.add_argument("--landed", required=True)
    batch.add_argument("--snapshot", required=True)
    batch.add_argument("--format", default="parquet")
    batch.add_argument("--reports", help="folder to store each report under its name")
    batch.add_argument("--colocate", action="store_true", help="one shuffle per table, by post key")

    update = sub.add_parser("update", help="add newly landed files to the joined table")
    update.add_argument("--landed", required=True)
    update.add_argument("--store", required=True)

    stages = sub.add_parser("stages", help="the batch job as load, clean and query stages")
    stages.add_argument("--landed", required=True)
    stages.add_argument("--stages", required=True)
    stages.add_argument("--snapshot", required=True)
    stages.add_argument("--only", help="run this stage alone: load, clean_pin, clean_geo, clean_user or query")

    stream = sub.add_parser("stream", help="topic streams to cleaned tables")
    stream.add_argument("--source-format", required=True)
    stream.add_argument("--source", help="path for file sources; {topic} in it gives one source per topic")
    stream.add_argument("--option", action="append", default=[], help="source option key=value")
    stream.add_argument("--namespace", required=True)
    stream.add_argument("--tables", required=True)
    stream.add_argument("--checkpoints", required=True)
    stream.add_argument("--once", action="store_true", help="process what is available, then stop")
    stream.add_argument("--fingerprint", action="store_true", help="SHA-256 dedup state keys")
    stream.add_argument("--state-partitions", type=int, help="dedup state partitions, fixed at the first run")

    publish = sub.add_parser("publish", help="export source tables as landed payload lines")
    publish.add_argument("--tables-root", required=True)
    publish.add_argument("--landed", required=True)
    publish.add_argument("--namespace", required=True)

    args = parser.parse_args(argv)
    spark = _session(args.conf)

    if args.command == "batch":
        from feedsmith.plans.batch import run_batch_job

        out = run_batch_job(spark, args.landed, args.snapshot, args.format, colocate=args.colocate)
        for name, df in out.items():
            if name == "snapshot":
                continue
            if args.reports:
                df.write.mode("overwrite").parquet(f"{args.reports.rstrip('/')}/{name}")
            else:
                df.show(truncate=False)
    elif args.command == "update":
        from feedsmith.plans.incremental import update_snapshot

        update_snapshot(spark, args.landed, args.store)
    elif args.command == "stages":
        from feedsmith.plans.staged import run_stage, run_stages

        if args.only:
            print(f"{args.only}: {run_stage(spark, args.only, args.landed, args.stages, args.snapshot)} rows")
            return
        for name, df in run_stages(spark, args.landed, args.stages, args.snapshot).items():
            if name != "snapshot":
                df.show(truncate=False)
    elif args.command == "stream":
        from feedsmith.streaming.sinks import start_topic_tables
        from feedsmith.streaming.source import open_stream

        from feedsmith.schemas import TOPICS

        options = dict(item.partition("=")[::2] for item in args.option)
        if args.source and "{topic}" in args.source:
            records = {t: open_stream(spark, args.source_format, args.source.format(topic=t), options) for t in TOPICS}
        else:
            records = open_stream(spark, args.source_format, args.source, options)
        handles = start_topic_tables(records, args.namespace, args.tables, args.checkpoints,
                                     available_now=args.once, fingerprint=args.fingerprint,
                                     partitions=args.state_partitions)
        for handle in handles.values():
            handle.awaitTermination()
    elif args.command == "publish":
        from feedsmith.plans.publish import publish_to_topics
        from feedsmith.sources.tables import read_sources

        pin, geo, user = read_sources(spark, args.tables_root)
        publish_to_topics({"pin": pin, "geo": geo, "user": user}, args.landed, args.namespace)


if __name__ == "__main__":
    main()
