"""Near-duplicate documents with HyperMinHash sketches.

A document is the set of its word shingles. Its sketch keeps, for each of
``BANDS * ROWS`` hash functions, the smallest hash of the set in 16 bits: the
count of leading zeros and the next ``MANTISSA`` bits. Documents whose sketches
agree on a whole band are candidates. Three steps follow, each on fewer
documents and with more detail:

1. candidates are gathered into clusters over the smallest document of each band value;
2. inside a cluster, sketches are compared and the estimate of the similarity,
   corrected for chance collisions of the short registers, splits off documents
   that can't be similar to any other;
3. what is left is verified on the full sets.

Equal sets are taken together at the start. No step lists all pairs of a group:
clusters pass through tasks in blocks of bounded size, each of which reports
only links that join its documents.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.common import map_batches, prepare_python, read_table, small, staged, to_arrow
from murmur.llm.components import components
from murmur.llm.memo import Memo, kept

BANDS, ROWS, MANTISSA = 32, 5, 11
SIMILAR_PERCENT = 80
SLACK = 5.0
BLOCK_DOCS = 1500
BLOCK_VALUES = 1_000_000
CACHE_VALUES = 1 << 15
COMMON = 12
SKETCH_SCHEMA = "doc_id long, n_shingles long, set_key binary, sketch binary"

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
FACTORS = (np.random.default_rng(7).integers(0, 1 << 31, BANDS * ROWS) * 2 + 1).astype(np.uint32)
OFFSETS = np.random.default_rng(8).integers(0, 1 << 32, BANDS * ROWS).astype(np.uint32)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(blake2b(word, digest_size=8).digest() for word in words), np.uint64)


def shingle_sets(texts: list[bytes | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text end to end, sorted within a text, and their numbers.

    Words are separated by ASCII white space, and only A-Z are lower-cased. A
    text of fewer than ``size`` words is one shingle, one without words none.
    """
    words = [(text or b"").lower().split() for text in texts]
    hashes = kept("words", lambda: Memo(word_hashes))([word for text in words for word in text])
    sets, at = [], 0
    for text in words:
        own, at = hashes[at : at + len(text)], at + len(text)
        width = min(size, len(text))
        value = np.full(len(text) - width + 1 if width else 0, np.uint64(width))
        for shift in range(width):
            value = mixed(value * MULTIPLIER + own[shift : len(own) - width + 1 + shift])
        sets.append(np.unique(value))
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), sizes


def sketches(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One row of registers per non-empty set."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    ends = np.cumsum(sizes)
    lowest = np.empty((len(sizes), len(FACTORS)), np.uint32)
    low = 0
    while low < len(sizes):  # sets that fit the processor's cache together
        high = max(low + 1, int(np.searchsorted(ends, ends[low] - sizes[low] + CACHE_VALUES, "right")))
        part = short[ends[low] - sizes[low] : ends[high - 1]]
        starts = ends[low:high] - sizes[low:high] - (ends[low] - sizes[low])
        for register, (factor, offset) in enumerate(zip(FACTORS, OFFSETS, strict=True)):
            hashed = part * factor + offset
            hashed ^= hashed >> np.uint32(15)
            hashed *= np.uint32(0x2C1B3C6D)
            lowest[low:high, register] = np.minimum.reduceat(hashed, starts)
        low = high
    return compressed(lowest)


def compressed(lowest: np.ndarray) -> np.ndarray:
    """32-bit minima as leading zeros and mantissa: a float's exponent and first bits, moved to 16 bits."""
    bits = (lowest.astype(np.float64) + 1).view(np.uint64) >> np.uint64(52 - MANTISSA)
    return (bits - np.uint64(1023 << MANTISSA)).astype(np.uint16)


def chance(sizes: np.ndarray) -> np.ndarray:
    """For each pair of set sizes, how likely a register of disjoint sets agrees by accident."""
    zeros = np.arange(32)
    sizes = sizes.astype(np.float64)[:, None]
    # the minimum of n hashes has at least z leading zeros unless all hashes are above 2**-z
    reached = 1 - np.exp(sizes * np.log1p(-(0.5 ** np.maximum(zeros, 1e-3))))
    exactly = reached - np.column_stack([reached[:, 1:], np.zeros(len(sizes))])
    return exactly @ exactly.T / (1 << MANTISSA)


def estimated(sketch: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Estimated similarity of all pairs of rows, corrected for accidental agreement."""
    agree = np.zeros((len(sketch), len(sketch)), np.float32)
    for column in sketch.T:
        agree += column[:, None] == column
    by_chance = chance(sizes)
    return (agree / sketch.shape[1] - by_chance) / (1 - by_chance)


def shared(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Size of the intersection of all pairs of sets."""
    count = len(sizes)
    owner = np.repeat(np.arange(count), sizes)
    order = np.argsort(values, kind="stable")
    owner, values = owner[order], values[order]
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, int)
    times = np.diff(np.append(starts, len(values)))
    out = np.zeros((count, count), np.float32)
    for number in range(2, COMMON + 1):  # values in few sets: count their pairs
        at = starts[times == number]
        for first in range(number if len(at) else 0):
            for second in range(first + 1, number):
                np.add.at(out, (owner[at + first], owner[at + second]), 1)
    out += out.T
    common = np.flatnonzero(times > COMMON)
    for low in range(0, len(common), 2048):  # values in many sets: multiply their columns
        chosen = common[low : low + 2048]
        columns = np.zeros((count, len(chosen)), np.float32)
        rows = np.concatenate([owner[starts[c] : starts[c] + times[c]] for c in chosen])
        columns[rows, np.repeat(np.arange(len(chosen)), times[chosen])] = 1
        out += columns @ columns.T
    return out


def joining_links(ids: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the components of ``linked``: each row with the smallest id of its component."""
    left, a, b = np.ones(len(ids), bool), [], []
    for start in np.argsort(ids):
        if left[start]:
            members = np.zeros(len(ids), bool)
            edge = members.copy()
            edge[start] = True
            while edge.any():
                members |= edge
                edge = linked[edge].any(axis=0) & ~members
            left &= ~members
            members[start] = False
            a.append(ids[members])
            b.append(np.full(int(members.sum()), ids[start]))
    return np.concatenate(a), np.concatenate(b)


def promising(rows: pa.Table) -> np.ndarray:
    """Pairs whose estimated similarity is not clearly too small."""
    sketch = np.frombuffer(b"".join(rows.column("detail").to_pylist()), np.uint16).reshape(rows.num_rows, -1)
    least = SIMILAR_PERCENT / 100
    return estimated(sketch, rows.column("size").to_numpy()) >= least - SLACK * np.sqrt(least * (1 - least) / sketch.shape[1])


def verified(rows: pa.Table) -> np.ndarray:
    """Pairs that are similar on their full sets."""
    sizes = rows.column("size").to_numpy()
    common = shared(np.frombuffer(b"".join(rows.column("detail").to_pylist()), np.uint64), sizes).astype(np.int64)
    return 100 * common >= SIMILAR_PERCENT * (sizes[:, None] + sizes - common)


def links_within(members: DataFrame, weight: Column, test: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Links ``a, b`` between the members of each cluster that ``test`` finds linked.

    ``members`` has ``node, component, size, detail``. A large cluster is cut
    into parts of bounded size and every two parts meet in one task.
    """
    spark = members.sparkSession
    prepare_python(spark)
    arrow = to_arrow(spark, "a long, b long")

    def compare(rows: pa.Table) -> pa.Table:
        ids = rows.column("node").to_numpy()
        return pa.Table.from_arrays([pa.array(v, pa.int64()) for v in joining_links(ids, test(rows))], schema=arrow)

    parts = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum(weight) / BLOCK_VALUES)).alias("parts")
    )
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    dealt = members.join(parts, "component").withColumn("part", part)
    meetings = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    grouped = meetings.select(
        "component", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), "node", "size", "detail"
    )
    return grouped.groupBy("component", "p", "q").applyInArrow(compare, "a long, b long")


def similar_groups(docs: DataFrame, shingle: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked if their sets of ``shingle``-word sequences are at
    least ``SIMILAR_PERCENT`` percent similar; ``component_id`` is the smallest
    ``doc_id`` reachable over links, and ``kept`` marks that document. Null texts
    and texts without a word are linked with nothing. Repeated rows share their
    decision. Rows without an id take part through their equals only and are
    not kept if there are any. An empty table gives no rows.
    """

    def sketch(batch: pa.RecordBatch) -> dict[str, object]:
        values, sizes = shingle_sets(batch.column("text").cast(pa.binary()).to_pylist(), shingle)
        full = np.flatnonzero(sizes)
        keys: list[bytes | None] = [None] * len(sizes)
        rows: list[bytes | None] = [None] * len(sizes)
        if len(full):
            starts = np.cumsum(sizes)[full] - sizes[full]
            sums = [np.add.reduceat(v, starts) for v in (values, mixed(values + MULTIPLIER))]
            registers = sketches(values, sizes[full])
            for at, place in enumerate(full):
                keys[place] = b"".join(s[at].tobytes() for s in (sizes[full], *sums))
                rows[place] = registers[at].tobytes()
        return {"doc_id": batch.column("doc_id"), "n_shingles": sizes, "set_key": keys, "sketch": rows}

    sketched = staged(map_batches(docs.select("doc_id", "text"), sketch, SKETCH_SCHEMA), "sketches")
    sets = staged(
        sketched.where("set_key is not null and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch")),
        "distinct-sets",
    )
    clusters = components(band_links(sets))
    detailed = clusters.join(sets, "node").select("node", "component", "size", F.col("sketch").alias("detail"))
    clusters = components(links_within(detailed, F.lit(1), promising))

    def full_set(batch: pa.RecordBatch) -> dict[str, object]:
        values, sizes = shingle_sets(batch.column("text").cast(pa.binary()).to_pylist(), shingle)
        ends = np.cumsum(sizes)
        parts = [values[end - size : end].tobytes() for end, size in zip(ends, sizes, strict=True)]
        return {"node": batch.column("node"), "component": batch.column("component"), "size": sizes, "detail": parts}

    wanted = docs.select("doc_id", "text").join(small(clusters), F.col("doc_id") == F.col("node")).select("node", "component", "text")
    full = staged(map_batches(wanted, full_set, "node long, component long, size long, detail binary"), "full-sets")
    joined = components(links_within(full.dropDuplicates(["node"]), F.col("size"), verified))

    named = sets.join(joined, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id"))
    result = sketched.join(named, "set_key", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return result.select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def band_links(sets: DataFrame) -> DataFrame:
    """Each set with the smallest node among those that share a band of its sketch."""
    bands = sets.select(
        "node",
        F.posexplode(F.array(*[F.xxhash64(F.substring("sketch", 1 + 2 * ROWS * b, 2 * ROWS)) for b in range(BANDS)])).alias("band", "value"),
    ).select("node", F.xxhash64("band", "value").alias("value"))
    leaders = bands.groupBy("value").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1").select("value", "b")
    return bands.join(leaders, "value").where("node != b").select(F.col("node").alias("a"), "b")


def drop_near_copies(docs: DataFrame, shingle: int = 5) -> DataFrame:
    """The documents with one of each group of similar ones, that with the smallest ``doc_id``; rows without an id stay."""
    groups = similar_groups(docs, shingle)
    dropped = staged(groups.where("not kept and doc_id is not null").select(F.col("doc_id").alias("_dropped")), "near-copies")
    return docs.join(small(dropped), docs["doc_id"] == F.col("_dropped"), "left_anti")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the group of documents that share most of its four-word shingles."""
    return similar_groups(read_table(spark, root, "documents"), shingle=4)
