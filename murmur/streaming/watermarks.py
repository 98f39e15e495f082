"""Reporting records that a windowed aggregation drops as late.

Spark keeps a global event-time watermark: after each trigger it becomes the
greatest event time seen so far minus the delay, and in the next trigger a
record whose window ends at or before it is dropped by the aggregation (its
window's state is already closed). ``LateDrops`` is a ``foreachBatch`` sink
that applies the same rule to each trigger's decoded records and writes the
records it drops, with the watermark they met. The running maximum event time
is kept per batch id, so a replayed trigger reproduces its report exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.streaming.sinks import RECENT, BatchFolders, list_batches


class LateDrops:
    def __init__(self, out: str, state: str, window_seconds: int = 30, delay_seconds: int = 10):
        self.out = BatchFolders(out)
        self.state = BatchFolders(state, keep=RECENT)
        self.window_seconds = window_seconds
        self.delay_seconds = delay_seconds

    def _max_seen(self, batch: DataFrame, batch_id: int):
        spark = batch.sparkSession
        earlier = [b for b in list_batches(spark, self.state.path) if b < batch_id]
        if not earlier:
            return None
        return spark.read.parquet(f"{self.state.path}/batch_id={earlier[-1]}").first()["max_event_time"]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        posts = batch.where(F.col("timestamp").isNotNull())
        before = self._max_seen(batch, batch_id)
        window_start = F.window("timestamp", f"{self.window_seconds} seconds").start
        window_end = window_start + F.expr(f"INTERVAL {self.window_seconds} SECONDS")
        if before is None:
            dropped = posts.where(F.lit(False))
            watermark = F.lit(None).cast("timestamp")
        else:
            watermark = F.lit(before) - F.expr(f"INTERVAL {self.delay_seconds} SECONDS")
            dropped = posts.where(window_end <= watermark)
        report = dropped.select(
            "partition",
            "offset",
            F.col("timestamp").alias("event_time"),
            "arrival",
            window_start.alias("window_start"),
            watermark.alias("watermark"),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        self.out(report, batch_id)
        seen = posts.agg(F.max("timestamp").alias("m")).first()["m"]
        latest = max([t for t in (before, seen) if t is not None], default=None)
        self.state(
            spark.createDataFrame([(latest,)], "max_event_time timestamp"), batch_id
        )
