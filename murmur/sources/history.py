"""The history folder: JSON lines of scored posts, one object per line.

Landed line tables ``(path, line_no, line)`` and raw folders of JSON-lines
files decode the same way (see ``murmur.sources.json_lines``).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.schemas import POST
from murmur.sources.json_lines import JSON_OPTIONS, decoded, encode_post, is_blank
from murmur.functions.bands import clean_score
from murmur.functions.timecols import utc_day

REASONS = ("malformed", "bad_timestamp", "bad_sentiment")


def parse_lines(lines: DataFrame) -> DataFrame:
    """One post per non-blank line: ``path, line_no, timestamp, text, sentiment``."""
    return decoded(lines.where(~is_blank(F.col("line"))), F.col("line"), "path", "line_no")


def posts(lines: DataFrame) -> DataFrame:
    """The posts of a line table: ``timestamp, text, sentiment``."""
    return decoded(lines.where(~is_blank(F.col("line"))), F.col("line"))


def reason(is_object: Column, timestamp: Column, sentiment: Column) -> Column:
    """First defect of a decoded non-blank line, or null for a usable post."""
    return (
        F.when(~is_object, F.lit("malformed"))
        .when(timestamp.isNull(), F.lit("bad_timestamp"))
        .when(sentiment.isNull(), F.lit("bad_sentiment"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with their parsed post and first defect (null when usable)."""
    nonblank = lines.where(~is_blank(F.col("line")))
    parsed = decoded(nonblank, F.col("line"), "path", "line_no", "line", object_flag="is_object")
    return parsed.select(
        "path",
        "line_no",
        "line",
        reason(F.col("is_object"), F.col("timestamp"), F.col("sentiment")).alias("reason"),
        "timestamp",
        "text",
        "sentiment",
    )


def read_history_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of JSON-lines posts with the fixed schema, permissively.

    Blank lines are skipped and unparsable lines become null rows, as Spark's
    JSON reader does; NaN scores become null.
    """
    df = spark.read.schema(POST).options(**JSON_OPTIONS).json(path)
    return df.withColumn("sentiment", clean_score(F.col("sentiment")))


def read_history_lines(spark: SparkSession, path: str, days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Read a folder of JSON-lines files as raw lines ``(path, line)``.

    ``days`` limits a folder written by ``append_lines`` to the UTC days from the
    first to the last given; the files of other days are not read.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    if days:
        first, last = (day.isoformat() for day in days)
        lines = lines.where(F.col("dt").cast("string").between(first, last))
    return lines.select(F.input_file_name().alias("path"), F.col("value").alias("line"))


def append_lines(lines: DataFrame, path: str, write: str | None = None) -> None:
    """Append JSON lines (columns ``timestamp`` and ``line``) to the history folder ``path``.

    Every writer uses the same layout, ``dt=<UTC day>/write=<name>``, so batch
    jobs and streams can share a folder. A write replaces only what was written
    under its own ``write`` name: a replayed stream trigger passes the name it had
    before, and any other write gets a new one. Rows are gathered by day first, so
    a day gets few files however many tasks there are, and a large day is split.
    """
    days = lines.select(
        F.coalesce(utc_day(F.col("timestamp")).cast("string"), F.lit("undated")).alias("dt"),
        F.lit(write or uuid.uuid4().hex).alias("write"),
        F.col("line").alias("value"),
    )
    (
        days.hint("rebalance", "dt")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt", "write")
        .text(path)
    )


def import_lines(lines: DataFrame, path: str) -> None:
    """Copy the non-blank lines of a line table, malformed ones too, into the history folder ``path``."""
    append_lines(decoded(lines.where(~is_blank(F.col("line"))), F.col("line"), "line"), path)


def write_history(posts_df: DataFrame, path: str, write: str | None = None) -> None:
    """Append the dated posts to the history folder ``path`` (see ``append_lines``).

    Each line is one object with ``timestamp`` (UTC, ``YYYY-MM-DD HH:MM:SS``
    plus a fraction only when there is one), ``text`` and ``sentiment``.
    """
    line = encode_post(F.col("timestamp"), F.col("text"), F.col("sentiment"))
    append_lines(posts_df.where(F.col("timestamp").isNotNull()).select("timestamp", line.alias("line")), path, write)
