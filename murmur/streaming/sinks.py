"""Idempotent ``foreachBatch`` sinks.

* ``BatchFolders`` writes each trigger's rows to ``<path>/batch_id=<n>``,
  replacing that folder if the trigger is replayed. In complete mode the
  newest folder is the whole result; in append mode all folders together are.
* ``UpsertTable`` merges each trigger's changed rows into a table keyed by one
  column and partitioned by UTC day, rewriting only the days the trigger
  touched.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.timecols import utc_day
from murmur.session import hadoop_path


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to the folder ``path`` has finished."""
    fs, hpath = hadoop_path(spark, f"{path}/_SUCCESS")
    return fs.exists(hpath)


def list_batches(spark: SparkSession, path: str) -> list[int]:
    """Batch ids with a completed folder under ``path``."""
    fs, hpath = hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(done):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


# Folders kept of a result that every trigger replaces: the newest, and those a replay may need.
RECENT = 3


class BatchFolders:
    """One Parquet folder per trigger, replaced when the trigger is replayed.

    With ``keep``, only the newest ``keep`` folders that this object created stay;
    folders that were there before are left alone.
    """

    def __init__(self, path: str, keep: int | None = None):
        self.path = path.rstrip("/")
        self.keep = keep
        self._created: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        folder = f"{self.path}/batch_id={batch_id}"
        fs, hpath = hadoop_path(batch.sparkSession, folder)
        created = not fs.exists(hpath)
        batch.write.mode("overwrite").parquet(folder)
        if self.keep and created:
            self._created.append(folder)
            while len(self._created) > self.keep:
                fs.delete(hadoop_path(batch.sparkSession, self._created.pop(0))[1], True)

    def latest(self, spark: SparkSession, schema=None) -> DataFrame:
        """The rows of the newest trigger (the whole result in complete mode)."""
        batches = list_batches(spark, self.path)
        if not batches:
            if schema is None:
                raise ValueError(f"no completed trigger under {self.path}")
            return spark.createDataFrame([], schema)
        return spark.read.parquet(f"{self.path}/batch_id={batches[-1]}")

    def union(self, spark: SparkSession, schema=None) -> DataFrame:
        """The rows of all triggers (the whole result in append mode)."""
        batches = list_batches(spark, self.path)
        if not batches:
            if schema is None:
                raise ValueError(f"no completed trigger under {self.path}")
            return spark.createDataFrame([], schema)
        return spark.read.parquet(*[f"{self.path}/batch_id={b}" for b in batches])


class UpsertTable:
    """A Parquet table keyed by ``key`` (a timestamp), partitioned by its UTC day.

    Each trigger's rows replace the rows with the same key and add new ones.
    Only the days present in the trigger are rewritten (dynamic partition
    overwrite), and the merged days are checkpointed first so the rewrite never
    reads the files it replaces. Replaying a trigger rewrites the same values.
    """

    def __init__(self, path: str, key: str = "start"):
        self.path = path.rstrip("/")
        self.key = key

    def _exists(self, spark: SparkSession) -> bool:
        fs, hpath = hadoop_path(spark, self.path)
        return fs.exists(hpath)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.withColumn("day", utc_day(F.col(self.key))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # One row per UTC day touched by this trigger.
            days = [r["day"] for r in changed.select("day").distinct().collect()]
            if not days:
                return
            merged = changed
            if self._exists(spark):
                current = spark.read.parquet(self.path).where(F.col("day").isin(days))
                kept = current.join(changed.select(self.key), self.key, "left_anti")
                merged = kept.unionByName(changed)
                merged = merged.checkpoint(eager=True)
            (
                merged.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("day")
                .parquet(self.path)
            )
        finally:
            changed.unpersist()

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        """The table's rows; with ``schema``, no rows if no trigger has written any yet."""
        if schema is not None and not self._exists(spark):
            return spark.createDataFrame([], schema)
        return spark.read.parquet(self.path).drop("day")
