"""Dropping producer retries from a record stream, with bounded state.

A record is a retry when its value is non-null and an earlier record (in
arrival order: record timestamp, then partition, then offset), retry or not,
carried identical bytes and arrived at most ``horizon`` before it. Records of
earlier triggers are earlier whatever their arrival time, since what was
emitted is never taken back: a copy among them that arrived at most
``horizon`` before or after a record makes it a retry.

Cut arrival time into buckets as wide as the horizon. Two records in the same
bucket are less than a horizon apart, so every record but the first of its
(value, bucket) group is a retry. The first is a retry when an earlier trigger
had a copy in the same bucket, or when the nearest copy of a neighbouring
bucket is within the horizon; copies two buckets away never are. The rule
needs only the first and last arrival per (value, bucket), which Spark combines
map-side, so a payload repeated in a third of all records costs no more than
any other; the surviving first copies are joined back to their records by
(partition, offset).

``RetryFilter`` is a ``foreachBatch`` sink. The state it carries between
triggers is the first and last arrival per (value, bucket), kept only while a
later record could still fall within the horizon (the newest arrival seen,
minus the horizon and the tolerated disorder). Outputs and state are written
per batch id, so a replayed trigger recomputes exactly the same files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.streaming.sinks import RECENT, BatchFolders

HORIZON_SECONDS = 600
DISORDER_SECONDS = 600


STATE = "value binary, bucket bigint, first_arrival timestamp, last_arrival timestamp"


def _bucket(horizon_seconds: int) -> Column:
    return F.floor(F.unix_micros("timestamp") / (horizon_seconds * 1_000_000)).alias("bucket")


def arrivals(records: DataFrame, horizon_seconds: int = HORIZON_SECONDS) -> DataFrame:
    """First and last arrival per (value, bucket) of the valued records."""
    return records.where(F.col("value").isNotNull()).groupBy("value", _bucket(horizon_seconds)).agg(
        F.min("timestamp").alias("first_arrival"), F.max("timestamp").alias("last_arrival")
    )


def first_copies(records: DataFrame, state: DataFrame | None, horizon_seconds: int = HORIZON_SECONDS) -> DataFrame:
    """``(partition, offset)`` of the valued records that are not retries.

    ``state`` holds the ``arrivals`` of earlier triggers.
    """
    groups = records.where(F.col("value").isNotNull()).groupBy("value", _bucket(horizon_seconds)).agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("first"), F.max("timestamp").alias("last")
    )
    # The copies that could make a group's first record a retry, filed under that group's bucket.
    near = groups.select("value", (F.col("bucket") + 1).alias("bucket"), F.col("last").alias("copy"))
    if state is not None:
        for step, arrival in ((0, "first_arrival"), (1, "last_arrival"), (-1, "first_arrival")):
            near = near.unionByName(
                state.select("value", (F.col("bucket") + step).alias("bucket"), F.col(arrival).alias("copy"))
            )
    near = near.groupBy("value", "bucket").agg(F.collect_set("copy").alias("copies"))
    arrived = F.unix_micros("first.timestamp")
    retry = F.exists("copies", lambda c: F.abs(arrived - F.unix_micros(c)) <= horizon_seconds * 1_000_000)
    return (
        groups.join(near, ["value", "bucket"], "left")
        .where(~F.coalesce(retry, F.lit(False)))
        .select(F.col("first.partition").alias("partition"), F.col("first.offset").alias("offset"))
    )


class RetryFilter:
    """``foreachBatch`` sink keeping the records of each trigger that are not retries."""

    def __init__(
        self,
        out: str,
        state: str,
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
        horizon_seconds: int = HORIZON_SECONDS,
        disorder_seconds: int = DISORDER_SECONDS,
    ):
        self.out = BatchFolders(out)
        self.state = BatchFolders(state, keep=RECENT)
        self.prepare = prepare
        self.horizon_seconds = horizon_seconds
        self.disorder_seconds = disorder_seconds

    def _previous_state(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        if batch_id == 0:
            return None
        return batch.sparkSession.read.schema(STATE).parquet(f"{self.state.path}/batch_id={batch_id - 1}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The trigger's records are read three times; a lost block is recomputed
        # from the source offsets of this batch, which replay the same records.
        records = batch.select("partition", "offset", "timestamp", "value").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._process(records, batch, batch_id)
        finally:
            records.unpersist()

    def _process(self, records: DataFrame, batch: DataFrame, batch_id: int) -> None:
        previous = self._previous_state(batch, batch_id)
        keep = first_copies(records, previous, self.horizon_seconds)
        kept = records.join(keep, ["partition", "offset"], "left_semi").unionByName(
            records.where(F.col("value").isNull())
        )
        self.out(self.prepare(kept), batch_id)
        seen = arrivals(records, self.horizon_seconds)
        if previous is not None:
            seen = seen.unionByName(previous).groupBy("value", "bucket").agg(
                F.min("first_arrival").alias("first_arrival"), F.max("last_arrival").alias("last_arrival")
            )
        latest = seen.agg(F.max("last_arrival")).first()[0]
        if latest is not None:
            reach = self.horizon_seconds + self.disorder_seconds
            seen = seen.where(F.col("last_arrival") >= F.lit(latest) - F.expr(f"INTERVAL {reach} SECONDS"))
        self.state(seen, batch_id)
