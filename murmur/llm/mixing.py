"""Mixing sources to target weights by temperature.

The weight of a source is its share of all tokens raised to an exponent and
normalised. An exponent of 1 keeps the natural shares, 0 makes them equal. The
exponent is searched by bisection: the smallest one whose most repeated source
stays within a number of epochs, or the one that meets a target entropy.

Each source's documents are dealt into blocks by a hash, and the blocks of an
epoch stand in a random order. A source's budget is then whole epochs and a
first part of the next: whole blocks and one block cut at a hash value. That
takes four numbers per source, so every document is placed where it is read and
no source, however large, is sorted or gathered anywhere.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.llm.common import read_table, small, staged

SECTIONS = 32
HASH_RANGE = float(1 << 52)


@dataclass(frozen=True)
class Mix:
    """How to mix.

    ``max_epochs`` bounds how often any document is repeated. With
    ``entropy`` (in nats) the exponent meets that entropy of the weights
    instead. ``budget`` is the number of tokens of the mix; without it the mix
    is the smallest in which every document appears at least once.
    """

    max_epochs: float = 2.0
    entropy: float | None = None
    budget: int | None = None
    block_tokens: int = 1_000_000
    seed: int = 17


def token_count(text: Column) -> Column:
    """Words separated by white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit("\\S+")), F.lit(0)).cast("long")


def find_exponent(sources: DataFrame, mix: Mix) -> float:
    """The exponent in [0, 1] that meets the target, by repeated section of the interval.

    Each step evaluates ``SECTIONS`` exponents in one aggregate over the
    sources, which halves the interval five times.
    """
    low, high = 0.0, 1.0
    tokens = sources.agg(F.sum("tokens")).first()[0]
    for _ in range(6):
        steps = [low + (high - low) * i / SECTIONS for i in range(SECTIONS + 1)]
        tried = sources.where("share > 0").select(
            "share", F.explode(F.array(*map(F.lit, steps))).alias("exponent")
        )
        raised = F.pow("share", "exponent")
        figures = {
            row.exponent: row
            for row in tried.groupBy("exponent")
            .agg(
                F.sum(raised).alias("total"),
                F.sum(raised * F.log(raised)).alias("logs"),
                F.max(raised / F.col("share")).alias("most"),
                F.min(raised / F.col("share")).alias("least"),
            )
            .collect()
        }
        if not figures:
            return 1.0

        def too_flat(exponent: float) -> bool:
            row = figures[exponent]
            if mix.entropy is not None:
                return math.log(row.total) - row.logs / row.total > mix.entropy
            epochs = row.most / row.least if mix.budget is None else mix.budget * row.most / row.total / tokens
            return epochs > mix.max_epochs

        if not too_flat(low):
            return low
        if too_flat(high):
            return high
        last = max(i for i, step in enumerate(steps) if too_flat(step))
        low, high = steps[last], steps[last + 1]
    return high


def source_plan(sized: DataFrame, mix: Mix) -> DataFrame:
    """One row per source: its weight, epochs, number of blocks and where its last epoch stops.

    ``sized`` has the columns ``source, tokens, key``.
    """
    all_tokens = sized.agg(F.sum("tokens")).first()[0] or 1
    totals = staged(
        sized.groupBy("source")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("share", F.col("tokens") / F.lit(all_tokens)),
        "source-shares",
    )
    exponent = find_exponent(totals, mix)
    norm = totals.where("share > 0").agg(
        F.sum(F.pow("share", F.lit(exponent))).alias("total"),
        F.max(F.pow("share", F.lit(1 - exponent))).alias("least"),
    )
    total, least = norm.first()
    # tokens of a source's budget over its own tokens; without a budget, the largest source is read once
    scale = (least or 1.0) if mix.budget is None else mix.budget / (total or 1.0) / all_tokens
    epochs = F.when(F.col("share") > 0, F.pow("share", F.lit(exponent - 1)) * F.lit(scale)).otherwise(F.lit(1.0))
    planned = totals.select(
        "source",
        F.when(F.col("share") > 0, F.pow("share", F.lit(exponent)) / F.lit(total or 1.0)).otherwise(0.0).alias("weight"),
        F.round(epochs, 9).alias("epochs"),
        F.ceil(F.greatest(F.col("tokens"), F.lit(1)) / mix.block_tokens).alias("blocks"),
        "tokens",
    )
    last = last_blocks(sized, planned, mix)
    return planned.join(last, planned["source"].eqNullSafe(last["_source"]), "left").select(
        planned["source"], "weight", "epochs", "blocks", F.coalesce("stop_block", F.lit(0)).alias("stop_block"),
        F.coalesce("stop_at", F.lit(0.0)).alias("stop_at"),
    )


def unit_hash(key: Column, salt: Column | int) -> Column:
    """A hash of ``key`` in [0, 1)."""
    salt = F.lit(salt) if isinstance(salt, int) else salt
    return F.pmod(F.xxhash64(key, salt), F.lit(1 << 52)) / F.lit(HASH_RANGE)


def block_of(key: Column, epoch: Column, blocks: Column, seed: int) -> Column:
    """The place of a document's block in the order of blocks of ``epoch``.

    The blocks are dealt anew in each epoch, so the order differs too.
    """
    return F.floor(unit_hash(key, epoch + F.lit(seed)) * blocks)


def last_blocks(sized: DataFrame, planned: DataFrame, mix: Mix) -> DataFrame:
    """Where the last, partial epoch of each source stops: a block, and a hash value inside it."""
    partial = planned.where("epochs > floor(epochs)").select(
        F.col("source").alias("_source"), "epochs", "blocks", (F.col("tokens") * (F.col("epochs") % 1)).alias("budget")
    )
    dealt = sized.join(small(partial), sized["source"].eqNullSafe(F.col("_source"))).select(
        "_source",
        "budget",
        "tokens",
        block_of(F.col("key"), F.floor("epochs"), F.col("blocks"), mix.seed).alias("block"),
        unit_hash(F.col("key"), mix.seed - 1).alias("inside"),
    )
    in_order = Window.partitionBy("_source").orderBy("block")
    ends = (
        dealt.groupBy("_source", "block")
        .agg(F.first("budget").alias("budget"), F.sum("tokens").alias("tokens"))
        .select("_source", "block", "budget", "tokens", F.sum("tokens").over(in_order).alias("end"))
    )
    cut = ends.where("end >= budget and end - tokens < budget").select(
        F.col("_source").alias("_cut"), F.col("block").alias("stop_block"), (F.col("budget") - F.col("end") + F.col("tokens")).alias("left")
    )
    by_hash = Window.partitionBy("_source").orderBy("inside")
    inside = dealt.join(
        small(cut), F.col("_source").eqNullSafe(F.col("_cut")) & (F.col("block") == F.col("stop_block"))
    ).select("_source", "stop_block", "left", "inside", (F.sum("tokens").over(by_hash) - F.col("tokens")).alias("before"))
    return (
        inside.where("before < left")
        .groupBy("_source", "stop_block")
        .agg(F.max("inside").alias("stop_at"))
    )


def mixed(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them.

    Returns ``row`` (a struct of all columns of ``docs``), ``source``,
    ``weight``, ``epoch`` (from 0) and ``place`` in [0, 1): sorted by it, the
    sources interleave at their weights. Null is a source of its own. A source
    without any token is taken once. An empty table gives no rows.
    """
    sized = staged(
        docs.select("source", token_count(F.col("text")).alias("tokens"), F.xxhash64("doc_id").alias("key")),
        "document-sizes",
    )
    plan = staged(source_plan(sized, mix), "source-plan").withColumnRenamed("source", "_source")
    packed = docs.select(
        F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("row"),
        docs["source"].alias("source"),
        F.xxhash64(docs["doc_id"]).alias("_key"),
    )
    joined = packed.join(small(plan), F.col("source").eqNullSafe(F.col("_source")))
    whole = F.floor("epochs")
    block = block_of(F.col("_key"), whole, F.col("blocks"), mix.seed)
    inside = unit_hash(F.col("_key"), mix.seed - 1)
    in_last = (F.col("epochs") > whole) & (
        (block < F.col("stop_block")) | ((block == F.col("stop_block")) & (inside <= F.col("stop_at")))
    )
    copies = whole + in_last.cast("long")
    taken = joined.withColumn("_copies", copies).where("_copies > 0")
    each = taken.withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1)))
    spot = (block_of(F.col("_key"), F.col("epoch"), F.col("blocks"), mix.seed) + inside) / F.col("blocks")
    return each.select(
        "row", "source", "weight", "epoch", ((F.col("epoch") + spot) / F.greatest(F.col("epochs"), F.lit(1e-9))).alias("place")
    )


def mixed_documents(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The documents of the mix in training order, with the columns of ``docs``."""
    return mixed(docs, mix).select("row", "place").orderBy("place").select("row.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Which document the mix reads in which epoch, and where in the training order."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return mixed(docs).select("row.doc_id", "source", "weight", "epoch", "place")
