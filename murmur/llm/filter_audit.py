"""How text filters interact: what each removes alone, after others, and on average over all orders.

Every filter gets its own table of failing rows. A filter's removals after some
others are its failing rows without those of the earlier filters, a left-anti
join; the rows that an earlier filter had removed already are its redundant
ones, a left-semi join. What a filter removes depends on the set of filters
before it and not on their order, so both joins run once over all such sets, and
the orders are put together from their counts.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.llm.common import read_table, staged

FILTERS = "ABCDE"
LOSSES = ("removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text fails the filters that look at it alone; null counts as empty.

    A: under 100 words; B: fewer than 80% distinct words; C: more than 10% of its
    characters are capitals A-Z; D: it holds one of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, "[ \\t-\\r]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals.cast("long") > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def label_flags(labels: DataFrame) -> DataFrame:
    """``doc_id, good, toxic``: one row per labelled document; of repeated labels any 1 counts."""
    flags = [F.max(F.coalesce(F.col(name) == 1, F.lit(False))) for name in ("quality", "toxic")]
    return labels.groupBy("doc_id").agg(flags[0].alias("good"), flags[1].alias("toxic"))


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``row, doc_id, part, digest, good, toxic`` and the filters A to D as booleans."""
    narrow = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest"),
        *[failed.alias(name) for name, failed in text_failures(F.col("text")).items()],
    )
    flagged = narrow.join(label_flags(labels), "doc_id", "left").fillna(False, ["good", "toxic"])
    return staged(flagged.withColumn("row", F.monotonically_increasing_id()), "judged-documents")


def later_copies(rows: DataFrame) -> DataFrame:
    """The rows whose text a smaller ``doc_id`` has too, anywhere in the table."""
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    repeated = staged(first.where("last > first").select("digest", "first"), "repeated-texts")  # written, so a join can split a common text
    return rows.join(repeated, "digest").where("doc_id > first")


def failing_rows(rows: DataFrame) -> DataFrame:
    """The failing rows of every filter, ``bit, row, part, good, toxic``; each filter has a stored table of its own."""
    tables = {name: rows.where(name) for name in FILTERS[:-1]} | {FILTERS[-1]: later_copies(rows)}
    stored = [
        staged(table.select(F.lit(1 << place).alias("bit"), "row", "part", "good", "toxic"), f"failing-{name}")
        for place, (name, table) in enumerate(tables.items())
    ]
    return reduce(DataFrame.unionByName, stored)


def losses(failing: DataFrame) -> DataFrame:
    """Per part, filter (``bit``) and set of ``earlier`` filters: what the filter removes after them.

    Returns ``removed, good_lost, toxic_lost``, and ``redundant``, its failing
    rows that the earlier filters had removed.
    """
    sets = F.filter(F.sequence(F.lit(0), F.lit((1 << len(FILTERS)) - 1)), lambda s: s.bitwiseAND(F.col("bit")) == 0)
    after = failing.select("*", F.explode(sets).alias("earlier"))
    gone = failing.select(F.col("row").alias("_row"), F.col("bit").alias("_bit"))
    removed_before = (F.col("row") == F.col("_row")) & (F.col("earlier").bitwiseAND(F.col("_bit")) != 0)
    key = ["part", "bit", "earlier"]
    left = after.join(gone, removed_before, "left_anti").groupBy(*key)
    repeated = after.join(gone, removed_before, "left_semi").groupBy(*key)
    removed = left.agg(
        F.count("*").alias("removed"), F.count_if("good").alias("good_lost"), F.count_if("toxic").alias("toxic_lost")
    )
    return removed.join(repeated.agg(F.count("*").alias("redundant")), key, "full")


def orders() -> Column:
    """Every step of every order of the filters: an array of ``filter_order, step, bit, earlier``."""
    steps = []
    for order in permutations(range(len(FILTERS))):
        name, earlier = "".join(FILTERS[place] for place in order), 0
        for step, place in enumerate(order, 1):
            steps.append(f"{name},{step},{1 << place},{earlier}")
            earlier |= 1 << place
    return F.transform(
        F.split(F.lit(";".join(steps)), ";"),
        lambda text: F.from_csv(text, F.lit("filter_order string, step int, bit int, earlier int")),
    )


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every step of every order, per language.

    Returns ``part, filter_order, step, kept, removed, redundant, unique_fails,
    good_lost, toxic_lost, shapley``: one row for each part, each of the 120
    orders of the filters A to E and each step, zeros included. ``part`` is the
    language, an empty text for null. Filter E fails texts that a smaller
    ``doc_id`` has too; ``text_failures`` states the others. ``shapley`` is what
    the step's filter removes, summed over all orders.

    Each row counts as a document of its own, rows that repeat a ``doc_id`` too;
    these share their labels and are no copies of each other. Rows without an id
    have no labels and are never copies. Null texts count as empty. An empty
    table gives no rows.
    """
    rows = judged(docs, labels)
    counts = staged(losses(failing_rows(rows)), "filter-losses")
    alone = counts.select("part", "bit", F.col("removed").alias("unique_fails")).where(
        F.col("earlier") == (1 << len(FILTERS)) - 1 - F.col("bit")
    )
    parts = rows.groupBy("part").agg(F.count("*").alias("documents"))
    steps = parts.select("part", "documents", F.explode(orders()).alias("s")).select("part", "documents", "s.*")
    known = steps.join(counts, ["part", "bit", "earlier"], "left").join(alone, ["part", "bit"], "left").fillna(0, list(LOSSES))
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    everywhere = Window.partitionBy("part", "bit")
    return known.select(
        "part",
        "filter_order",
        "step",
        (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"),
        *LOSSES,
        F.sum("removed").over(everywhere).alias("shapley"),
    )


def document_filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """How the five text filters interact on the ``documents`` table."""
    return filter_interactions(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
