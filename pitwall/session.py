"""Session defaults and the shared working folder.

Jobs that must write (processed tables, marts, history, stream checkpoints)
do so under one shared folder. On a cluster that folder is the one named by
``spark.checkpoint.dir``. In local runs and tests it may be unset;
:func:`work_root` then creates a folder of its own and registers it.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings every job relies on: UTC clock, adaptive execution with skew
# splitting, and no web UI. The small minimum coalesced partition size keeps
# partitioned writes parallel when a table has many small partitions (one
# folder per race): each writer task then opens fewer files.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Largest size in bytes that a computed side may have and still be broadcast.
BROADCAST_MAX_BYTES_CONF = "pitwall.broadcast.maxBytes"
DEFAULT_BROADCAST_MAX_BYTES = 64 << 20


def is_local(master: str) -> bool:
    """Whether all executors run in the process of the driver."""
    return master == "local" or master.startswith("local[")


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "pitwall", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions is None and is_local(master):
        shuffle_partitions = 8
    if shuffle_partitions is not None:  # else the cluster's own settings hold
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
        # Tables stored by race have many partition folders; list them with a
        # bounded number of tasks, each listing many folders, not one task per folder.
        conf["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = str(max(8, shuffle_partitions))
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Uses the cluster's ``spark.checkpoint.dir``; when unset, creates a local
    folder and registers it as the checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not is_local(sc.master):
        raise RuntimeError("Set spark.checkpoint.dir to a folder that all machines share")
    local = tempfile.mkdtemp(prefix="pitwall-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared working folder."""
    root = work_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def run_together(spark: SparkSession, tasks: list[Callable]) -> list:
    """Run independent tasks at the same time and return their results in order.

    Loads of small tables are mostly waiting; side by side they leave no core idle.
    """
    with ThreadPoolExecutor(max(1, len(tasks))) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(task)) for task in tasks]]


def broadcast_max_bytes(spark: SparkSession) -> int:
    value = spark.conf.get(BROADCAST_MAX_BYTES_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_MAX_BYTES


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used with os calls."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
