"""Spark session settings and the shared working folder.

Jobs that cut lineage or write tables use the folder the cluster names in
``spark.checkpoint.dir``. It is read from the session; only a local session
without the setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution for runtime re-planning
# (partition coalescing, skew splits, broadcast switch), UTC for timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.showConsoleProgress": "false",
}


# Shuffle partitions planned on a cluster when neither the caller nor the
# cluster sets a count. Adaptive execution coalesces small partitions after
# each shuffle, but never splits one further (skewed joins aside), so the
# planned count must suit the largest stage: sales lines of a full history.
CLUSTER_SHUFFLE_PARTITIONS = 4000
SPARK_DEFAULT_SHUFFLE_PARTITIONS = "200"


def build_session(master: str = "local[*]", app_name: str = "weekcast",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings.

    ``shuffle_partitions`` defaults to 8 in local mode. On a cluster the
    cluster's own setting is kept; when it has none (Spark's default of 200),
    ``CLUSTER_SHUFFLE_PARTITIONS`` is used.
    """
    local = master.startswith("local")
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None or local:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions or 8)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if not local and shuffle_partitions is None and \
            spark.conf.get("spark.sql.shuffle.partitions") == SPARK_DEFAULT_SHUFFLE_PARTITIONS:
        spark.conf.set("spark.sql.shuffle.partitions", str(CLUSTER_SHUFFLE_PARTITIONS))
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A session running in local mode without the setting gets a new private
    folder; on a cluster the setting is required, since a machine-local
    folder would not be visible to the executors.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="weekcast-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


_temporary: list[list[str]] = []


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared checkpoint folder for one run's outputs."""
    base = checkpoint_dir(spark).rstrip("/")
    folder = f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"
    for folders in _temporary[-1:]:
        folders.append(folder)
    return folder


@contextmanager
def temporary_folders(spark: SparkSession) -> Iterator[None]:
    """Delete, at the end, every folder that ``run_dir`` has named inside.

    Results that are still to be read have to be written elsewhere by then.
    """
    _temporary.append([])
    try:
        yield
    finally:
        for folder in _temporary.pop():
            remove_folder(spark, folder)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this run has made, through its own file system, which may be one that only Spark reaches."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
