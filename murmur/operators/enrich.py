"""Enrichment of raw statuses into scored posts.

Filters run before any text work: the retweet rule on the short text, the
language tag, then the tracked phrases on the full text. Copies of a status
(same id, identical rows) are dropped with the phrase matching, so that shuffle
carries only the survivors. URL stripping and scoring are projections.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions.sentiment import Scorer
from murmur.functions.text import full_text, is_retweet, strip_urls
from murmur.operators.phrases import TrackedPhrases

LANGUAGES = ("en",)


def unique_statuses(statuses: DataFrame) -> DataFrame:
    """One row per status id.

    Rows sharing an id are identical copies, so a plain ``distinct`` keeps one
    per id; it plans as a hash aggregate that drops copies map-side, where a
    keyed ``dropDuplicates`` would carry per-column buffers through a sort.
    """
    return statuses.distinct()


def drop_retweets(statuses: DataFrame) -> DataFrame:
    return statuses.where(~is_retweet(F.col("retweeted"), F.col("text")))


def in_languages(statuses: DataFrame, languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """Statuses whose tag equals a listed one exactly; a null tag never matches."""
    return statuses.where(F.col("lang").isin(list(languages)))


def with_full_text(statuses: DataFrame, name: str = "full_text") -> DataFrame:
    return statuses.withColumn(name, full_text(F.col("text"), F.col("extended_tweet")))


def enrich(
    statuses: DataFrame,
    phrases: TrackedPhrases,
    scorer: Scorer,
    languages: Sequence[str] = LANGUAGES,
    keep: Sequence[str] = (),
    hits: str | None = None,
) -> DataFrame:
    """Scored posts ``id, timestamp, text, sentiment`` (plus ``keep`` columns).

    Keeps non-retweets with a listed language whose full text matches a
    tracked phrase; the text is the full text with URLs stripped. ``hits``
    names an optional column of the lexicon keys each text hit.
    """
    candidates = with_full_text(in_languages(drop_retweets(statuses), languages))
    extra = [c for c in keep if c not in ("id", "created_at", "full_text", "timestamp", "text", "sentiment")]
    kept = phrases.matching(candidates.select("id", "created_at", "full_text", *extra), "full_text")
    carried = extra + (["full_text"] if "full_text" in keep else [])
    cleaned = kept.select(
        "id",
        F.col("created_at").alias("timestamp"),
        strip_urls(F.col("full_text")).alias("text"),
        *carried,
    )
    scored = scorer.score_column(cleaned, "text", "sentiment", hits_output=hits, key=["id"])
    return scored.select("id", "timestamp", "text", "sentiment", *carried, *([hits] if hits else []))
