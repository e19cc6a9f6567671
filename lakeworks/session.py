"""Session helpers: time zone pinning and a shared work folder.

Jobs that write intermediate tables, stream checkpoints or versioned tables
put them under the folder the cluster names in ``spark.checkpoint.dir``.
Only when that setting is absent (local runs and tests) is a fresh local
folder created and registered as the checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def builder(master: str = "local[*]", shuffle_partitions: int = 8) -> SparkSession.Builder:
    """A builder with the settings the jobs assume: UTC, AQE with skew
    handling and partition coalescing, Arrow for pandas transfers, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName("lakeworks")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )


def cluster_settings(input_bytes: int, target_partition_bytes: int = 256 * 1024 * 1024,
                     broadcast_limit_bytes: int = 64 * 1024 * 1024) -> dict[str, str]:
    """Settings sized for a large input: enough shuffle partitions that each
    holds about ``target_partition_bytes`` before AQE coalesces small ones,
    scan splits of the same size, skew-join splitting for hot keys, and a
    broadcast limit that caps what a join may ship to every executor."""
    partitions = max(200, -(-int(input_bytes) // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_limit_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_limit_bytes),
        "spark.sql.session.timeZone": "UTC",
    }


def task_count(rows: DataFrame, each: int) -> int:
    """How many tasks to deal work on ``rows`` to, so that none gets more than about
    ``each`` of them however many there are, and every core has one."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // each))


def ensure_utc(spark: SparkSession) -> None:
    """All times in the data are UTC; date parts and formats must be too."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir). If
    neither is set, a local master gets a new local folder; elsewhere
    executors would write to their own disks, so that raises.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="lakeworks-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set(CHECKPOINT_CONF, root)
    return root.removeprefix("file:")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; any other trouble raises."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job under the checkpoint root."""
    path = os.path.join(checkpoint_root(spark), "lakeworks", f"{name}-{uuid.uuid4().hex[:12]}")
    return path
