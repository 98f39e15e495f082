"""Sentiment bands.

A score above the threshold is positive, below its negative is negative, and
anything in between, both edges included, is neutral. A null score has no band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

THRESHOLD = 0.1
BANDS = ("pos", "neutral", "neg")
BAND_LABELS = {"pos": "positive", "neutral": "neutral", "neg": "negative"}


def clean_score(score: Column) -> Column:
    """A score as DOUBLE with NaN turned into null."""
    s = score.cast("double")
    return F.when(~F.isnan(s), s)


def is_band(score: Column, band: str, threshold: float = THRESHOLD) -> Column:
    """Predicate of one band; null for a null score."""
    if band == "pos":
        return score > F.lit(threshold)
    if band == "neg":
        return score < F.lit(-threshold)
    if band == "neutral":
        return score.between(F.lit(-threshold), F.lit(threshold))
    raise ValueError(f"unknown band {band!r}")


def band_label(score: Column, threshold: float = THRESHOLD) -> Column:
    """'positive', 'neutral' or 'negative'; null for a null score."""
    return (
        F.when(is_band(score, "pos", threshold), F.lit("positive"))
        .when(is_band(score, "neg", threshold), F.lit("negative"))
        .when(is_band(score, "neutral", threshold), F.lit("neutral"))
    )


def band_counts(score: Column, threshold: float = THRESHOLD, suffix: str = "_count") -> list[Column]:
    """Aggregates counting the scores of each band, in pos, neutral, neg order."""
    return [F.count_if(is_band(score, b, threshold)).alias(f"{b}{suffix}") for b in BANDS]
