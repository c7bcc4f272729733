"""Session helpers and the shared output location for written tables.

Jobs that write tables put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so that every executor and a restarted driver see
the same files.  When that setting is absent (a laptop, a unit test) the
session's warehouse folder is used instead and registered as the checkpoint
folder, so ``DataFrame.checkpoint()`` works too.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "cartwheel", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs are tuned for.

    Adaptive execution stays on: it coalesces small shuffle partitions,
    converts joins to broadcast when a side turns out small at run time, and
    splits skewed join partitions.  The session time zone is pinned to UTC so
    that date and hour boundaries do not depend on the machine.  Streaming
    state lives in RocksDB, so per-visit or per-customer state can exceed
    executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The folder under which jobs write their tables and stream checkpoints."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not re.match(r"local(\[|$)", master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines of {master} share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_cartwheel"
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    return root.rstrip("/")


def _source_tag(source_dir: str) -> str:
    return hashlib.sha1(os.path.normpath(str(source_dir)).encode()).hexdigest()[:10]


def output_location(spark: SparkSession, source_dir: str, name: str) -> str:
    """Where a job reading ``source_dir`` writes its table ``name``.

    Outputs are grouped by a short digest of the source folder, so that two
    data sets processed by the same cluster never overwrite each other and a
    stream's checkpoint is never shared between different inputs.
    """
    return f"{shared_root(spark)}/tables/{_source_tag(source_dir)}/{name}"


def checkpoint_location(spark: SparkSession, source_dir: str, name: str) -> str:
    """Where the stream ``name`` reading ``source_dir`` keeps its progress and state."""
    return f"{shared_root(spark)}/streams/{_source_tag(source_dir)}/{name}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path in its terms."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system (local, HDFS or object store)."""
    fs, hadoop_path = file_system(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the cluster's file system."""
    fs, hadoop_path = file_system(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()
