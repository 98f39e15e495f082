"""The document pipeline: from raw documents to piece ids ready for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.llm import exact_dedup, mixing, near_dedup, sentencepieces, toxicity
from murmur.llm.common import in_file_order, read_table, staged


def harmless(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that are not toxic, judged by a model of the labelled ones."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, read_table(spark, root, "labels")))


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def source_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents in training order, those of small sources repeated to reach their weights."""
    return mixing.mixed_documents(docs)


def piece_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The piece ids of every document; sorted by ``file_part`` and ``file_row`` they are in training order."""
    placed = in_file_order(docs.select("doc_id", "text"))
    return sentencepieces.encoded(placed, sentencepieces.model_file(), keep=("file_part", "file_row"))


STAGES = [
    ("toxicity", harmless),
    ("exact copies", distinct_texts),
    ("near copies", dissimilar_texts),
    ("source weights", source_weights),
    ("piece ids", piece_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table of ``root``; each stage's result is written before the next reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
