"""Exact deduplication of texts with a heavy-hitter split.

Texts are equal when they are identical after each run of white space is
replaced by one space. Every text is reduced to a SHA-256 digest. A
Misra-Gries sketch (Spark's frequent-items aggregate) finds the digests that
many rows share; their exact sizes and smallest ids, at most ``FREQUENT`` rows,
are broadcast, so those rows are settled where they are read. The other digests
go through an ordinary shuffle, in which no key can be large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.llm.common import read_table, staged

FREQUENT = 1000
SKETCH_ITEMS = 4096
SKETCH_GROUPS = 64


def text_digest(text: Column) -> Column:
    """Binary SHA-256 of a text with its white space unified; null counts as empty."""
    unified = F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\t-\\r]+", " ")
    return F.unhex(F.sha2(unified.cast("binary"), 256))


def frequent_groups(digests: DataFrame) -> DataFrame:
    """Digest, smallest id and size of the most frequent digests; at most ``FREQUENT`` rows.

    The sketches of the tasks are merged in two steps, so no task merges more
    than a share of them. The sketch only nominates digests: ids and sizes are
    computed from all rows.
    """
    sketches = digests.groupBy((F.spark_partition_id() % SKETCH_GROUPS).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(hex(digest), {SKETCH_ITEMS})").alias("sketch")
    )
    top = sketches.groupBy(F.lit(0).alias("all")).agg(  # grouped, since Spark can't merge no sketches at all
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {SKETCH_ITEMS}), {FREQUENT})").alias("top")
    )
    nominated = (
        top.select(F.explode("top").alias("t"))
        .where("t.count > 1")
        .select(F.unhex("t.item").alias("digest"))
        .limit(FREQUENT)
    )
    return (
        digests.join(F.broadcast(nominated), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the smallest ``doc_id`` among equal texts. Null and empty
    texts are equal. A repeated row counts as one more copy and shares the
    decision of its id; rows without an id form groups as others do, and stay
    only if no row with an id has their text. An empty table gives no rows.
    """
    digests = staged(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "text-digests")
    frequent = staged(frequent_groups(digests), "frequent-texts")
    settled = digests.join(F.broadcast(frequent), "digest")
    same = Window.partitionBy("digest")
    rest = digests.join(F.broadcast(frequent), "digest", "left_anti").select(
        "digest",
        "doc_id",
        F.min("doc_id").over(same).alias("keep_id"),
        F.count("*").over(same).alias("group_size"),
    )
    return settled.unionByName(rest).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents with one row of each group of equal texts, that with the smallest ``doc_id``.

    Copies of frequent texts are removed while the table is read; only the
    remaining rows are shuffled. All columns are kept, whatever their names.
    """
    digests = staged(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "text-digests")
    frequent = frequent_groups(digests).select(
        F.col("digest").alias("_frequent"), F.col("keep_id").alias("_keep_id")
    )
    packed = docs.select(
        F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("row"),
        docs["doc_id"].alias("_id"),
        text_digest(docs["text"]).alias("_digest"),
    )
    left = packed.join(F.broadcast(frequent), F.col("_digest") == F.col("_frequent"), "left").where(
        F.col("_frequent").isNull() | F.col("_id").eqNullSafe(F.col("_keep_id"))
    )
    first = Window.partitionBy("_digest").orderBy(F.col("_id").asc_nulls_last())
    return left.withColumn("_place", F.row_number().over(first)).where("_place = 1").select("row.*")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which document with the same text stays."""
    return copy_groups(read_table(spark, root, "documents"))
