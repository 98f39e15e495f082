"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.functions.sentiment import Scorer
from murmur.operators.phrases import TrackedPhrases
from murmur.session import use_utc
from murmur.sources import history
from murmur.sources.tables import read_table


def start(spark: SparkSession) -> SparkSession:
    use_utc(spark)
    return spark


def history_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(start(spark), root, "post_lines")


def history_posts(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    """Every non-blank history line as a post ``timestamp, text, sentiment``.

    The lines are those of the history folder ``history_path``, or of the landed
    ``post_lines`` table without one.
    """
    lines = history.read_history_lines(start(spark), history_path) if history_path else history_lines(spark, root)
    return history.posts(lines)


def statuses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(start(spark), root, "statuses")


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(start(spark), root, "messages")


def scorer(spark: SparkSession, root: str) -> Scorer:
    return Scorer(read_table(spark, root, "lexicon"), read_table(spark, root, "modifiers"))


def matcher(spark: SparkSession, root: str) -> TrackedPhrases:
    """The tracked phrases, indexed."""
    return TrackedPhrases(read_table(spark, root, "tracked_phrases"))
