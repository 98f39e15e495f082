"""Counting the records that a live job missed during an outage.

What was missed is a range of offsets per partition. ``Recovery`` reads just
those ranges, writes their window sums beside those of the live job
(``murmur.streaming.sums``) and remembers the ranges, so a record is counted once
however often a recovery is stopped, repeated or asked for an overlapping time.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.functions.bands import BANDS
from murmur.operators import windows as win
from murmur.sources.messages import decoded_posts
from murmur.streaming.sinks import BatchFolders, list_batches
from murmur.streaming.sums import COUNTS, SUMS, added, series, stored_sums, window_sums

RANGES = "partition int, first bigint, end bigint"
BUCKET = 100_000

Range = tuple[int, int, int]


def offsets_between(records: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Per partition the offsets ``first`` up to, not including, ``end`` that were published in a time.

    They begin at the lowest offset with a record time of at least ``since`` and
    end before the lowest one of at least ``until``, or with the partition.
    Partitions without such offsets have no row.
    """
    published = F.col("timestamp")
    bounds = records.groupBy("partition").agg(
        F.min(F.when(published >= F.lit(since), F.col("offset"))).alias("first"),
        F.coalesce(F.min(F.when(published >= F.lit(until), F.col("offset"))), F.max("offset") + 1).alias("end"),
    )
    return bounds.where("first < end")


def within_range() -> Column:
    """Whether a record is in a range, whose partition is named ``_partition``."""
    offset = F.col("offset")
    return (F.col("partition") == F.col("_partition")) & (offset >= F.col("first")) & (offset < F.col("end"))


def in_ranges(records: DataFrame, ranges: DataFrame, inside: bool = True) -> DataFrame:
    """The records whose offset is inside the ranges, or those outside all of them."""
    # One small row per partition and outage.
    asked = F.broadcast(ranges.select(F.col("partition").alias("_partition"), "first", "end"))
    return records.join(asked, within_range(), "left_semi" if inside else "left_anti")


def without(wanted: Iterable[Range], counted: Iterable[Range]) -> list[Range]:
    """The parts of the ranges ``wanted`` that lie in none of ``counted``."""
    taken = defaultdict(list)
    for partition, first, end in counted:
        taken[partition].append((first, end))
    rest = []
    for partition, first, end in wanted:
        for low, high in sorted(taken[partition]):
            if first < min(low, end):
                rest.append((partition, first, min(low, end)))
            first = max(first, high)
        if first < end:
            rest.append((partition, first, end))
    return rest


def absent_offsets(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """The offsets of ``ranges`` that ``records`` don't hold, as ranges ``partition, first, end``.

    Neighbours are compared within stretches of ``BUCKET`` offsets, then between
    the ends of these stretches, so no task sorts a whole partition.
    """
    asked = ranges.select(F.col("partition").alias("_partition"), "first", "end")
    held = records.join(F.broadcast(asked), within_range()).select("partition", "first", "offset")
    edges = ranges.select("partition", "first", F.explode(F.array(F.col("first") - 1, F.col("end"))).alias("offset"))
    marks = held.unionByName(edges).withColumn("bucket", F.floor(F.col("offset") / BUCKET))

    def gaps(rows: DataFrame, low: str, high: str, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(low)
        found = rows.select("partition", (F.lag(high).over(order) + 1).alias("gap"), F.col(low).alias("end"))
        return found.where("gap < end").withColumnRenamed("gap", "first")

    stretches = marks.groupBy("partition", "first", "bucket").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
    inside = gaps(marks, "offset", "offset", "partition", "first", "bucket")
    return inside.unionByName(gaps(stretches, "low", "high", "partition", "first"))


class Recovery:
    """The windows of live jobs, with what they missed.

    The jobs keep their window sums in folders of ``<path>/live``. ``read``
    returns the records of a table of offset ranges; it may return more.
    """

    def __init__(self, path: str, read: Callable[[DataFrame], DataFrame], duration: str = win.WINDOW):
        self.live = f"{path.rstrip('/')}/live"
        self.read = read
        self.duration = duration
        self.ranges = BatchFolders(f"{path.rstrip('/')}/recovered/ranges")
        self.missed = BatchFolders(f"{path.rstrip('/')}/recovered/sums")
        self.absent = BatchFolders(f"{path.rstrip('/')}/recovered/absent")

    def recover(self, missed: DataFrame) -> None:
        """Count the records in the offset ranges ``missed``, except those of earlier recoveries.

        The ranges are written first. A recovery that stopped after that is
        finished by the next one, over the same ranges.
        """
        spark = missed.sparkSession
        # One row per partition and outage.
        wanted = [tuple(r) for r in missed.select("partition", "first", "end").collect()]
        rest = without(wanted, [tuple(r) for r in self.ranges.union(spark, RANGES).collect()])
        planned = list_batches(spark, self.ranges.path)
        if rest:
            planned.append(planned[-1] + 1 if planned else 0)
            self.ranges(spark.createDataFrame(rest, RANGES).coalesce(1), planned[-1])
        for number in sorted(set(planned) - set(list_batches(spark, self.missed.path))):
            ranges = spark.read.schema(RANGES).parquet(f"{self.ranges.path}/batch_id={number}")
            records = self.read(ranges)
            self.absent(absent_offsets(records, ranges), number)
            self.missed(window_sums(decoded_posts(in_ranges(records, ranges)), self.duration), number)

    def windows(self, spark: SparkSession) -> DataFrame:
        """The window series of the live jobs together with all recovered records."""
        return series(stored_sums(spark, self.live).unionByName(self.missed.union(spark, SUMS)))

    def corrected(self, spark: SparkSession) -> DataFrame:
        """The windows that hold recovered posts: how many, the right values, and the counts reported before."""
        found = added(self.missed.union(spark, SUMS)).select("start", F.col("posts").alias("missed_posts"))
        before = series(stored_sums(spark, self.live)).select("start", *[F.col(f"{b}_count").alias(f"{b}_before") for b in BANDS])
        return found.join(self.windows(spark), "start").join(before, "start", "left").select(
            "start",
            "missed_posts",
            *win.STATS,
            *COUNTS,
            *[F.coalesce(f"{b}_before", F.lit(0)).alias(f"{b}_before") for b in BANDS],
        )

    def lost(self, spark: SparkSession) -> DataFrame:
        """The missed offsets that the topic no longer held: ``partition, first, end``."""
        return self.absent.union(spark, RANGES)
