"""Session helpers shared by the jobs.

Every job reads and writes event time in UTC, and every job that writes files
puts them under a work folder derived from ``spark.checkpoint.dir``: on a
cluster that setting names a shared, fault-tolerant folder, so checkpoints,
streaming state and written tables survive the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, the zone of all event times."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from ``spark.checkpoint.dir`` (or the folder already set on the
    context). Only a local-mode session without one gets a fresh temporary
    folder; a cluster session without one is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; jobs keep checkpoints, "
            "streaming state and written tables there"
        )
    folder = tempfile.mkdtemp(prefix="murmur-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/murmur-runs/{job}/{uuid.uuid4().hex}"


def table_path(root: str, name: str) -> str:
    """Location of a landed table ``name`` in the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system and path object for ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    fs, hpath = hadoop_path(spark, path)
    return fs.exists(hpath)


MIB = 1 << 20


def cluster_settings(input_bytes: int, total_cores: int, partition_bytes: int = 256 * MIB) -> dict[str, str]:
    """Session settings for running the jobs over ``input_bytes`` on ``total_cores`` cores.

    * Scan splits and shuffle partitions target ``partition_bytes`` each, so a
      task's input fits in executor memory with room for aggregation buffers;
      the shuffle partition count is at least two waves of the cluster.
    * Adaptive execution coalesces small shuffle partitions and splits skewed
      join partitions at run time.
    * Streaming state lives in RocksDB, off the JVM heap, so large state
      stores do not pressure garbage collection.
    * Event times are UTC.

    Pass the result to ``SparkSession.builder.config(map=...)`` before the
    first streaming query starts: a checkpoint fixes its state partitioning.
    """
    partitions = max(2 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
