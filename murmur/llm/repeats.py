"""Removal of long passages that appear more than once anywhere in a corpus.

A passage is repeated if ``LENGTH`` bytes in a row also start elsewhere. Every
window of that length is filed under its smallest ``GRAM``-byte hash. Equal
windows share it, so only windows filed together need comparing, and
consecutive windows under one hash travel as one *run*.

* Runs equal in all their text are repeated throughout; counting settles them.
* Runs that share only the hash, such as the edges of a quoted passage, are
  compared through a run-length index: the Burrows-Wheeler transform of their
  text has long stretches of equal letters where text repeats. Only at the start
  of such a stretch must the match with the neighbouring suffix be measured; from
  there the matching statistics of all other positions follow by counting down.
* A hash with more than ``INDEX_RUNS`` different runs would make one index too
  large. The windows of these runs are counted by their own hashes instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.common import map_batches, prepare_python, read_table, staged, to_arrow

LENGTH = 200
GRAM = 32
INDEX_BYTES = 2 << 20
INDEX_RUNS = INDEX_BYTES // (LENGTH + (LENGTH - GRAM) // 2)  # as many runs as fill one index
SEPARATOR = b"\xff" * 8  # never part of UTF-8

WEIGHTS = np.random.default_rng(5).integers(0, 1 << 62, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
PLACE_BITS = np.uint64(30)
RUNS = "gram long, content long, row long, start int, windows int, inner boolean"


def powers(base: int, count: int) -> np.ndarray:
    values = np.full(count, base % (1 << 64), np.uint64)
    values[:1] = 1
    return np.cumprod(values, dtype=np.uint64)


class Hashes:
    """Hashes of any stretch of ``data``, from running sums."""

    def __init__(self, data: bytes) -> None:
        letters = WEIGHTS[np.frombuffer(data, np.uint8)]
        self.up = powers(BASE, len(data) + 1)
        down = powers(pow(BASE, -1, 1 << 64), len(data) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * down[:-1], dtype=np.uint64)])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        values = (self.sums[end] - self.sums[start]) * self.up[start][: len(self.sums[end])]
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return values ^ (values >> np.uint64(32))


def text_runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """The runs of all texts, as ``RUNS`` with the number of the text for ``row``.

    ``inner`` says that the smallest hash occurs more than once in a run, without which no two of its windows are equal.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    data = b"".join(texts)
    if sizes.max(initial=0) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    hashes = Hashes(data)
    grams = hashes.of(slice(0, len(data) - GRAM + 1), slice(GRAM, len(data) + 1))
    width = LENGTH - GRAM + 1
    # minimum of each `width` hashes in a row: of the end of one block and the start of the next
    placed = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    blocks = np.concatenate([placed, np.full(-len(grams) % width, np.iinfo(np.uint64).max)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    place = np.minimum(behind[: len(grams) - width + 1], ahead[width - 1 : len(grams)]) & np.uint64((1 << int(PLACE_BITS)) - 1)
    lowest = grams[place.astype(np.int64)]
    firsts = np.cumsum(sizes) - sizes
    change = np.zeros(len(lowest) + 1, np.int8)  # whether a window lies inside one text
    long = sizes >= LENGTH
    np.add.at(change, firsts[long], 1)
    np.add.at(change, firsts[long] + sizes[long] - LENGTH + 1, -1)
    inside = np.cumsum(change[:-1], dtype=np.int8) > 0
    begins = np.append(True, (lowest[1:] != lowest[:-1]) | ~inside[:-1])
    begins[firsts[long]] = True
    starts = np.flatnonzero(begins & inside)
    counted = np.concatenate([[0], np.cumsum(inside)])
    windows = counted[np.append(starts[1:], len(lowest))] - counted[starts]
    moved = np.concatenate([[0, 0], np.cumsum(place[1:] != place[:-1])])  # changes of place up to each window
    inner = moved[starts + windows] > moved[starts + 1]
    owner = np.searchsorted(firsts + sizes, starts, "right")
    content = hashes.of(starts, starts + windows + LENGTH - 1)
    return lowest[starts].view(np.int64), content.view(np.int64), owner, starts - firsts[owner], windows, inner


def suffix_order(data: np.ndarray) -> np.ndarray:
    """The suffix array of ``data``, by doubling the length of the sorted prefixes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(len(data), np.uint64)
    for shift in range(8):
        key = (key << np.uint64(8)) | padded[shift : shift + len(data)]
    reach = 8
    while True:
        order = np.argsort(key)
        ordered = key[order]
        fresh = np.append(True, ordered[1:] != ordered[:-1])
        place = np.cumsum(fresh)
        if place[-1] == len(data) or reach >= len(data):
            return order
        rank = np.zeros(len(data) + reach, np.int64)
        rank[order] = place
        key = rank[: len(data)] * (len(data) + 1) + rank[reach:]
        reach *= 2


def repeated_windows(pieces: list[bytes]) -> np.ndarray:
    """For each byte of the pieces, joined by ``SEPARATOR``, whether the ``LENGTH`` bytes from it appear elsewhere in them."""
    data = np.frombuffer(SEPARATOR.join(pieces) + SEPARATOR, np.uint8)
    order = suffix_order(data)
    transform = data[order - 1]
    # a stretch ends where the letter changes; one of separators has no letter to count down from
    heads = np.flatnonzero((transform[1:] != transform[:-1]) | (transform[1:] == SEPARATOR[0])) + 1
    lengths = np.array([len(piece) for piece in pieces])
    ends = np.cumsum(lengths + len(SEPARATOR)) - len(SEPARATOR)
    left = np.repeat(ends, lengths + len(SEPARATOR)) - np.arange(len(data))  # bytes to the end of the piece
    here, other = order[heads], order[heads - 1]
    limit = np.minimum(left[here], left[other])
    match = np.zeros(len(heads), np.int64)
    words = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(8, np.uint8)]), 8)
    packed = np.ascontiguousarray(words).view(np.uint64).ravel()
    going = np.flatnonzero(limit > 0)
    while len(going):  # eight bytes at a time while they agree, then the bytes of the last eight
        at, to = here[going] + match[going], other[going] + match[going]
        same = packed[at] == packed[to]
        last = going[~same]
        agree = np.ones(len(last), bool)
        for shift in range(8):
            agree &= data[np.minimum(at[~same] + shift, len(data) - 1)] == data[np.minimum(to[~same] + shift, len(data) - 1)]
            match[last] += agree
        going = going[same]
        match[going] += 8
        going = going[match[going] < limit[going]]
    match = np.minimum(match, limit)
    reached = np.zeros(len(data), np.int64)
    reached[here] = here + match
    before = np.maximum.accumulate(reached) - np.arange(len(data)) >= LENGTH  # with the suffix sorted before
    in_order = before[order]
    found = before.copy()
    found[order[:-1]] |= in_order[1:]  # with the suffix sorted after
    return found


def ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of true values."""
    steps = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(steps > 0), np.flatnonzero(steps < 0)


def indexed_repeats(pieces: DataFrame) -> DataFrame:
    """Repeated windows ``row, low, high`` of ``pieces``, of which equal ``part`` values share an index."""
    spark = pieces.sparkSession
    prepare_python(spark)
    arrow = to_arrow(spark, "row long, low int, high int")

    def compare(rows: pa.Table) -> pa.Table:
        texts, single = rows.column("piece").to_pylist(), rows.column("times").to_numpy() == 1
        found = repeated_windows(texts)
        names, starts = rows.column("row").to_numpy(), rows.column("start").to_numpy()
        firsts = np.cumsum([0, *(len(text) + len(SEPARATOR) for text in texts)])
        low, high = ranges(found)
        owner = np.searchsorted(firsts, low, "right") - 1
        wanted = single[owner]
        low, high, owner = low[wanted], high[wanted], owner[wanted]
        shift = starts[owner] - firsts[owner]
        return pa.Table.from_arrays(
            [pa.array(v).cast(f.type) for v, f in zip((names[owner], low + shift, high + shift), arrow, strict=True)], schema=arrow
        )

    return pieces.groupBy("part").applyInArrow(compare, "row long, low int, high int")


def counted_repeats(pieces: DataFrame) -> DataFrame:
    """As ``indexed_repeats``, by counting the hash of every window."""

    def windows(batch: pa.RecordBatch) -> dict[str, object] | None:
        texts = batch.column("piece").to_pylist()
        counts = np.array([len(text) - LENGTH + 1 for text in texts])
        hashes = Hashes(b"".join(texts))
        firsts = np.cumsum([0, *map(len, texts)])[:-1]
        inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.repeat(firsts, counts) + inside
        return {
            "row": np.repeat(batch.column("row").to_numpy(), counts),
            "low": np.repeat(batch.column("start").to_numpy(), counts) + inside,
            "window": hashes.of(at, at + LENGTH).view(np.int64),
        }

    hashed = map_batches(pieces, windows, "row long, low int, window long")
    often = hashed.groupBy("window").count().where("count > 1").select("window")
    return hashed.join(often, "window").select("row", "low", (F.col("low") + 1).alias("high"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``row, spans``: the repeated windows of each row of ``docs`` (``row, text``) that has any.

    A span ``low, high`` says that the ``LENGTH`` bytes from each of ``low`` to ``high - 1`` appear elsewhere.
    """

    def find(batch: pa.RecordBatch) -> dict[str, object]:
        texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
        columns = dict(zip(("gram", "content", "row", "start", "windows", "inner"), text_runs(texts), strict=True))
        return columns | {"row": batch.column("row").take(pa.array(columns["row"]))}

    runs = staged(map_batches(docs, find, RUNS), "text-runs")
    often = runs.groupBy("gram").agg(F.count("*").alias("n"), F.max("inner").alias("inner")).where("n > 1 or inner").select("gram")
    runs = staged(runs.join(often, "gram"), "shared-runs")
    kinds = staged(
        runs.groupBy("gram", "content").agg(
            F.count("*").alias("times"), F.max("inner").alias("inner"), F.min(F.struct("row", "start", "windows")).alias("first")
        ),
        "distinct-runs",
    )
    whole = runs.join(kinds.where("times > 1").select("gram", "content"), ["gram", "content"]).select(
        "row", F.col("start").alias("low"), (F.col("start") + F.col("windows")).alias("high")
    )
    mixed = kinds.groupBy("gram").agg(F.count("*").alias("runs"), F.max("inner").alias("any_inner")).where("runs > 1 or any_inner")
    unclear = kinds.join(mixed, "gram").select("gram", "times", "runs", "first.*")
    listed = unclear.groupBy("row").agg(F.collect_list(F.struct("gram", "times", "runs", "start", "windows")).alias("wanted"))

    def cut(batch: pa.RecordBatch) -> dict[str, object]:
        texts, wanted = batch.column("text").cast(pa.binary()).to_pylist(), batch.column("wanted")
        flat = wanted.flatten()
        counts = wanted.value_lengths().to_numpy()
        out = {name: flat.field(name) for name in ("gram", "times", "runs", "start")}
        starts, ends = flat.field("start").to_pylist(), pa.compute.add(flat.field("start"), flat.field("windows")).to_pylist()
        owners = np.repeat(np.arange(len(texts)), counts).tolist()
        pieces = [texts[o][a : b + LENGTH - 1] for o, a, b in zip(owners, starts, ends, strict=True)]
        return out | {"row": batch.column("row").take(pa.array(owners, pa.int64())), "piece": pieces}

    pieces = staged(
        map_batches(docs.join(listed, "row"), cut, "gram long, times long, runs long, start int, row long, piece binary"), "pieces"
    )
    total = pieces.agg(F.sum(F.length("piece"))).first()[0] or 0
    parts = max(1, -(-total // INDEX_BYTES))
    few = pieces.where(F.col("runs") <= INDEX_RUNS).withColumn("part", F.pmod(F.xxhash64("gram"), F.lit(parts)))
    found = whole.unionByName(indexed_repeats(few)).unionByName(counted_repeats(pieces.where(F.col("runs") > INDEX_RUNS)))
    return found.groupBy("row").agg(F.collect_list(F.struct("low", "high")).alias("spans"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, removed, rest`` for every row of ``docs``.

    ``removed`` lists the stretches (``start``, ``end`` in bytes of UTF-8) covered by passages of ``LENGTH`` bytes that
    also start elsewhere, in the same or another document; ``rest`` is what remains, as bytes. Every copy is removed,
    the first too. Null texts count as empty and shorter texts keep everything. Repeated rows are copies of each
    other. An empty table gives no rows.
    """
    named = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    spans = staged(repeated_spans(named.select("row", "text")), "repeated-spans")

    def remove(batch: pa.RecordBatch) -> dict[str, object]:
        texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
        removed, rest = [], []
        for text, found in zip(texts, batch.column("spans"), strict=True):
            gone: list[tuple[int, int]] = []
            if found.is_valid:
                low = found.values.field("low").to_numpy()
                order = np.argsort(low)
                low, high = low[order], found.values.field("high").to_numpy()[order] + LENGTH - 1
                reach = np.maximum.accumulate(high)
                first = np.append(True, low[1:] > reach[:-1])
                gone = list(zip(low[first].tolist(), reach[np.append(first[1:], True)].tolist(), strict=True))
            edges = [0, *(edge for pair in gone for edge in pair), len(text)]
            rest.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            removed.append([{"start": a, "end": b} for a, b in gone])
        return {"doc_id": batch.column("doc_id"), "n_bytes": [len(t) for t in texts], "removed": removed, "rest": rest}

    return map_batches(
        named.join(spans, "row", "left").select("doc_id", "text", "spans"),
        remove,
        "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, rest binary",
    )


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what remains without it."""
    cut = without_repeats(read_table(spark, root, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("rest", 256).alias("kept_sha256"),
    )
