"""Exploding computed arrays without recomputing them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exploded(df: DataFrame, array: Column, name: str, *keep: str | Column) -> DataFrame:
    """One row per element of ``array`` (named ``name``), with the ``keep`` columns.

    A plain ``explode`` makes Spark infer ``size(array) > 0`` and push that
    filter below the projection that computes the array, so an expensive array
    (tokens, lexicon hits, phrase matches) would be computed twice.
    ``explode_outer`` infers nothing; the null row it emits for an empty array
    is dropped by a filter on the generated column, which cannot move below
    the generator.
    """
    out = df.select(*keep, F.explode_outer(array).alias(name))
    return out.where(F.col(name).isNotNull())
