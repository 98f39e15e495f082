"""Benchmark passages in training documents, found by winnowing.

Every window of ``WINDOW`` words is represented by its fingerprint, the smallest
hash of its word k-grams. Equal windows have equal fingerprints, so joining those
of the documents with those of the benchmark misses no shared passage as long as
a window. Only matching windows are then compared word by word, which extends
the hits to whole passages.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.functions.arrays import exploded
from murmur.llm.common import read_table, small, staged

WINDOW = 10
# What separates words in a lower-cased text: every ASCII character but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Letters beyond ASCII that ``lower`` would change too.
OTHER_CAPITALS = r"[[^\x00-\x7F]&&[\p{IsUppercase}\p{Lt}]]"


def words(text: Column) -> Column:
    """The words of a text, with A-Z (and nothing else) lower-cased; null has none."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.length(text)
    by_letter = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowered = F.when(~only_ascii & text.rlike(OTHER_CAPITALS), by_letter).otherwise(F.lower(text))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def fingerprint(size: int) -> Column:
    """The smallest k-gram hash of the ``size`` words of ``words`` from place ``start`` on, with k half of ``size``."""
    gram = (size + 1) // 2
    hashes = [F.xxhash64(F.get("words", F.col("start") + place)) for place in range(size)]
    grams = [F.xxhash64(*hashes[first : first + gram]) for first in range(size - gram + 1)]
    return F.least(*grams) if len(grams) > 1 else grams[0]


def windows(texts: DataFrame, sizes: Sequence[int], *keep: str) -> DataFrame:
    """``keep, size, start, print`` of every window of each of the ``sizes`` in ``texts``, with its fingerprint."""
    last = F.size("words") - min(sizes)
    starts = F.when(last >= 0, F.sequence(F.lit(0), last))
    placed = exploded(texts, starts, "start", *keep, "words")
    if len(sizes) == 1:
        return placed.select(*keep, "words", "start", F.lit(sizes[0]).alias("size"), fingerprint(sizes[0]).alias("print"))
    each = [
        F.when(F.col("start") + size <= F.size("words"), F.struct(F.lit(size).alias("size"), fingerprint(size).alias("print")))
        for size in sizes
    ]
    return exploded(placed, F.filter(F.array(*each), lambda w: w.isNotNull()), "w", *keep, "words", "start").select(
        *keep, "words", "start", "w.size", "w.print"
    )


def passage() -> Column:
    """The ``size`` words from place ``start`` on as one text."""
    return F.concat_ws(" ", *[F.when(F.col("size") > place, F.get("words", F.col("start") + place)) for place in range(WINDOW)])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, how much of it repeats benchmark items (``item_id, text``).

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``. A
    word is hit if it lies in a passage of ``WINDOW`` words that an item holds
    too; an item of fewer words counts as one passage. ``n_items`` counts the
    items with such a passage, and ``items_sha256`` is the digest of their ids,
    sorted as texts and joined by commas.

    Null and empty texts have no words and are never hit. Each row is judged by
    its own text, rows that repeat a ``doc_id`` too. Benchmark rows with one
    ``item_id`` count as one item; passages of rows without an id are hit but
    add no item. An empty benchmark hits nothing, and no documents give no rows.
    """
    items = staged(benchmark.select("item_id", words(F.col("text")).alias("words")), "benchmark-words")
    length = F.least(F.size("words"), F.lit(WINDOW))
    # One row per window length, at most ``WINDOW``.
    sizes = sorted(row[0] for row in items.select(length).distinct().collect() if row[0]) or [WINDOW]
    own = windows(items, sizes, "item_id").where(F.col("size") == length)
    owned = staged(own.select("print", "size", passage().alias("passage"), "item_id").distinct(), "benchmark-windows")
    passages = staged(owned.select("passage").distinct().withColumn("number", F.monotonically_increasing_id()), "passages")

    marked = docs.select("doc_id", F.xxhash64("text").alias("mark"), words(F.col("text")).alias("words"))
    prints = windows(marked, sizes, "doc_id", "mark").select("doc_id", "mark", "size", "start", "print")
    matching = prints.join(small(owned.select("print").distinct()), "print", "left_semi")
    # As many entries per document as it has words at most.
    places = staged(
        matching.groupBy(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark")).agg(
            F.collect_set(F.struct("start", "size")).alias("places")
        ),
        "matching-windows",
    )
    judged = staged(
        marked.join(small(places), same_text(), "left").select(
            "doc_id",
            "mark",
            F.size("words").cast("long").alias("n_words"),
            "places",
            F.when(F.col("places").isNotNull(), F.col("words")).alias("words"),
        ),
        "matching-documents",
    )
    near = exploded(judged, F.col("places"), "place", "doc_id", "mark", "words").select("doc_id", "mark", "words", "place.*")
    near = near.select("doc_id", "mark", "start", "size", passage().alias("passage"))
    found = staged(near.join(small(passages), "passage").select("doc_id", "mark", "start", "size", "number").distinct(), "hits")
    report = judged.drop("places", "words")
    for part in (covered(found), items_held(found, owned.join(passages, "passage"))):
        part = part.withColumnsRenamed({"doc_id": "_id", "mark": "_mark"})
        report = report.join(part, same_text(), "left").drop("_id", "_mark")
    n_hit = F.coalesce(F.col("n_hit"), F.lit(0)).cast("long")
    return report.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")).cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def same_text() -> Column:
    """Joins rows of one document text; rows that repeat a ``doc_id`` with other texts stay apart."""
    return F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("mark").eqNullSafe(F.col("_mark"))


def covered(found: DataFrame) -> DataFrame:
    """``doc_id, mark, n_hit``: how many words the found windows cover together."""
    ends = found.groupBy("doc_id", "mark", "start").agg(F.max(F.col("start") + F.col("size")).alias("end"))
    before = Window.partitionBy("doc_id", "mark").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    added = ends.select("doc_id", "mark", F.greatest(F.col("end") - reached, F.lit(0)).alias("added"))
    return added.groupBy("doc_id", "mark").agg(F.sum("added").alias("n_hit"))


def items_held(found: DataFrame, owners: DataFrame) -> DataFrame:
    """``doc_id, mark, items``: the sorted ids of the items (``number, item_id``) that own the found windows."""
    named = owners.where(F.col("item_id").isNotNull()).select("number", F.col("item_id").cast("string").alias("item"))
    held = found.select("doc_id", "mark", "number").distinct().join(small(named.distinct()), "number")
    return held.groupBy("doc_id", "mark").agg(F.array_sort(F.collect_set("item")).alias("items"))


def document_benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats items of the ``benchmark`` table."""
    return benchmark_hits(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
