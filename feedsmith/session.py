"""Session settings and working folders.

:func:`build_session` gives a session with the settings the jobs assume:
UTC session time, adaptive query execution with skew-join handling, and the
RocksDB state store for streaming dedup state that outgrows memory.

:func:`work_dir` hands out fresh folders under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), used for lineage cuts, landed
test folders, snapshots and stream checkpoints.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", app_name: str = "feedsmith", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session with the library's defaults; extra ``conf`` overrides."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    )
    for key, value in conf.items():
        builder = builder.config(key, str(value))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the setting is unset and Spark runs in local mode (tests, a laptop),
    a fresh temporary folder is made and set as the checkpoint folder.  On a
    cluster an unset setting is an error: machine-local folders are not
    visible to other executors and do not survive their loss."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return _local_form(configured).rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="feedsmith-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def _local_form(path: str) -> str:
    """``file:/x`` and ``file:///x`` as the plain local path ``/x``; other
    URIs unchanged."""
    if path.startswith("file:///"):
        return path[len("file://"):]
    if path.startswith("file:/") and not path.startswith("file://"):
        return path[len("file:"):]
    return path


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path ``<checkpoint root>/<name>-<id>``."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(os.path.dirname(path.replace("file:", "", 1)), exist_ok=True)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, in whatever file system Spark finds it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job has made itself."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def found_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a glob ``pattern``, in whatever file system Spark
    finds it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return [str(s.getPath()) for s in place.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(place) or []]


def found_files(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Like :func:`found_paths`, with the size of each in bytes."""
    place = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(place) or []
    return {str(s.getPath()): s.getLen() for s in found}
