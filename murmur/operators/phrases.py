"""Matching texts against tracked phrases.

A phrase matches a text when every one of its words is among the text's word
tokens, in any order (see ``murmur.functions.text.words``). Each phrase is filed
under its rarest word, the one that the fewest phrases hold. A text looks up its
distinct words in that index, and only for the phrases found there are the other
words sought among its tokens, so the work per text doesn't grow with the number
of phrases. The index is broadcast in blocks of a bounded size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions.arrays import exploded
from murmur.functions.text import words
from murmur.session import checkpoint_root

BLOCK_PHRASES = 500_000


def phrase_index(phrases: DataFrame) -> DataFrame:
    """``word, phrase_id, topic, others``: each phrase under its rarest word, with its other words.

    Of equally rare words the longest is taken. Phrases without a word are left out.
    """
    split = phrases.select("phrase_id", "topic", F.array_distinct(words(F.col("phrase"))).alias("words")).distinct()
    each = split.select("*", F.explode("words").alias("word"))
    uses = each.groupBy("word").agg(F.count("*").alias("uses"))
    rarity = F.struct("uses", -F.length("word"), "word")
    rarest = each.join(uses, "word").groupBy("phrase_id", "topic", "words").agg(F.min_by("word", rarity).alias("word"))
    return rarest.select("word", "phrase_id", "topic", F.array_remove("words", F.col("word")).alias("others"))


class TrackedPhrases:
    """The phrases ``phrase_id, phrase, topic``, ready to be sought in texts."""

    def __init__(self, table: DataFrame):
        self.table = table
        checkpoint_root(table.sparkSession)
        self.index = phrase_index(table).checkpoint()
        self.blocks = max(1, -(-self.index.count() // BLOCK_PHRASES))

    def matched_rows(self, docs: DataFrame, text_col: str, *keep: str) -> DataFrame:
        """``keep`` columns with ``phrase_id, topic``, one row per (document, matched phrase)."""
        tokens = docs.select(*keep, F.array_distinct(words(F.col(text_col))).alias("_tokens"))
        each = exploded(tokens, F.col("_tokens"), "_word", *keep, "_tokens")
        block = F.pmod(F.xxhash64("word"), F.lit(self.blocks))
        has_others = F.forall("others", lambda word: F.array_contains("_tokens", word))
        parts = [
            each.join(F.broadcast(self.index.where(block == number)), F.col("_word") == F.col("word"))
            .where(has_others)
            .select(*keep, "phrase_id", "topic")
            for number in range(self.blocks)
        ]
        return reduce(DataFrame.unionByName, parts)

    def matching(self, docs: DataFrame, text_col: str) -> DataFrame:
        """The distinct documents that match at least one phrase."""
        return self.matched_rows(docs, text_col, *docs.columns).select(docs.columns).distinct()

    def topic_rows(self, docs: DataFrame, text_col: str, key: str, *keep: str) -> DataFrame:
        """``keep`` columns with ``topic``, one row per (document, matched topic); ``key`` identifies documents."""
        matched = self.matched_rows(docs, text_col, *dict.fromkeys([key, *keep])).drop("phrase_id")
        return matched.distinct().select(*keep, "topic")
