"""Nearest vectors by inner product, with a vantage-point tree per shard.

A vector gets one more component that brings all vectors to the same length.
Between a query (with 0 there) and the vectors, the smallest Euclidean distance
is then the largest inner product, so the triangle inequality can rule out whole
branches of a tree. ``factor`` relaxes it: 1 prunes only what can't hold a
result, which makes the search exact; smaller factors prune more.

Rows are dealt to shards of bounded size by a hash. Each shard is built once and
stored as one row; blocks of queries visit every shard, and the best of all
shards are merged per query.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.llm.common import map_batches, prepare_python, read_table, staged, to_arrow

SHARD_ROWS = 4096
BLOCK_ROWS = 1024
LEAF_ROWS = 64
NEAREST = 20
INDEX_SCHEMA = "dims int, shard long, ids binary, vectors binary, tree binary"
BLOCK_SCHEMA = "dims int, block long, ids binary, vectors binary"
NODE = np.dtype([("vantage", "i4"), ("radius", "f8"), ("low", "i4"), ("high", "i4"), ("inner", "i4"), ("outer", "i4")])


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, all components finite, at least one of them not 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


@dataclass
class Tree:
    """A vantage-point tree over the rows of ``vectors``, which stand in leaf order."""

    ids: np.ndarray
    vectors: np.ndarray
    nodes: np.ndarray
    length: float

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, length: float) -> Tree:
        """``length`` is at least that of the longest vector."""
        order, nodes = np.argsort(ids, kind="stable"), []
        lifted = lift(vectors, length)

        def split(low: int, high: int) -> int:
            node = len(nodes)
            nodes.append((-1, 0.0, low, high, -1, -1))
            if high - low > LEAF_ROWS:
                rows = order[low:high]
                vantage = rows[len(rows) // 2]
                away = np.linalg.norm(lifted[rows] - lifted[vantage], axis=1)
                radius = np.median(away)
                inside = away <= radius
                middle = low + int(inside.sum())
                if low < middle < high:
                    order[low:high] = np.concatenate([rows[inside], rows[~inside]])
                    nodes[node] = (vantage, radius, low, high, split(low, middle), split(middle, high))
            return node

        split(0, len(ids))
        tree = np.array(nodes, NODE)
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        branches = tree["vantage"] >= 0
        tree["vantage"][branches] = place[tree["vantage"][branches]]
        return cls(ids[order], vectors[order], tree, length)

    def search(self, ids: np.ndarray, queries: np.ndarray, count: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``count`` best rows per query; missing ones have the score minus infinity."""
        found = np.full((len(queries), count), np.iinfo(np.int64).max)
        scores = np.full((len(queries), count), -np.inf)
        squares = np.einsum("ij,ij->i", queries, queries) + self.length**2
        slack = 1e-9 * squares
        lifted = lift(self.vectors, self.length)
        vectors = self.vectors.astype(np.float64)

        def visit(node: np.void, at: np.ndarray) -> None:
            if not len(at):
                return
            if node["vantage"] < 0:
                take(at, node["low"], node["high"])
                return
            products = queries[at] @ lifted[node["vantage"], :-1]
            away = np.sqrt(np.maximum(squares[at] - 2 * products, 0))
            inner = away <= node["radius"]
            for first, near, far in ((inner, "inner", "outer"), (~inner, "outer", "inner")):
                visit(self.nodes[node[near]], at[first])
                rest, gap = at[first], np.abs(away[first] - node["radius"])
                reach = np.sqrt(np.maximum(squares[rest] - 2 * scores[rest, -1], 0) + slack[rest])
                visit(self.nodes[node[far]], rest[gap <= factor * reach + 1e-6 * np.sqrt(squares[rest])])

        def take(at: np.ndarray, low: int, high: int) -> None:
            rough = queries[at] @ vectors[low:high].T
            rough[ids[at][:, None] == self.ids[low:high]] = -np.inf
            rows, columns = np.nonzero((rough >= (scores[at, -1] - slack[at])[:, None]) & (rough > -np.inf))
            if not len(rows):
                return
            # summed pair by pair, so equal vectors get equal scores
            exact = np.einsum("ij,ij->i", queries[at[rows]], vectors[low + columns])
            touched, new = np.unique(rows, return_inverse=True)
            owner = np.concatenate([np.repeat(np.arange(len(touched)), count), new])
            score = np.concatenate([scores[at[touched]].ravel(), exact])
            name = np.concatenate([found[at[touched]].ravel(), self.ids[low + columns]])
            order = np.lexsort((name, -score, owner))
            starts = np.searchsorted(owner[order], np.arange(len(touched)))
            best = order[starts[:, None] + np.arange(count)]
            scores[at[touched]], found[at[touched]] = score[best], name[best]

        visit(self.nodes[0], np.arange(len(queries)))
        return found, scores


def lift(vectors: np.ndarray, length: float) -> np.ndarray:
    """The vectors with one more component, which brings each to ``length``."""
    vectors = vectors.astype(np.float64)
    return np.column_stack([vectors, np.sqrt(np.maximum(length**2 - np.einsum("ij,ij->i", vectors, vectors), 0))])


def packed(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a group of rows."""
    ids = rows.column("vec_id").to_numpy()
    flat = rows.column("vector").combine_chunks()
    flat = flat if isinstance(flat, pa.Array) else pa.concat_arrays(flat.chunks)
    return ids, flat.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard with its tree. ``vectors`` has ``vec_id`` and ``vector`` (doubles), all usable."""
    total, longest = vectors.agg(
        F.count("*"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))
    ).first()
    shards, length = max(1, -(-total // shard_rows)), (longest or 0.0) * (1 + 1e-9)
    prepare_python(vectors.sparkSession)
    arrow = to_arrow(vectors.sparkSession, INDEX_SCHEMA)

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        tree = Tree.build(*packed(rows), length)
        row = [key[0].as_py(), key[1].as_py(), tree.ids.tobytes(), tree.vectors.tobytes(), np.float64(length).tobytes() + tree.nodes.tobytes()]
        return pa.Table.from_arrays([pa.array([v], f.type) for v, f in zip(row, arrow, strict=True)], schema=arrow)

    dealt = vectors.select(
        F.size("vector").alias("dims"), F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), "vec_id", "vector"
    )
    return staged(dealt.groupBy("dims", "shard").applyInArrow(build, INDEX_SCHEMA), "vector-index")


def nearest(vectors: DataFrame, queries: Column, count: int = NEAREST, factor: float = 1.0) -> DataFrame:
    """For each row that fulfils ``queries``, its ``count`` nearest other rows: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``. Vectors that are null, zero or
    hold null or non-finite components take no part, nor do rows without an id.
    Vectors are compared with those of equal length only. Equal scores are
    ranked by ``vec_id``. Of rows that repeat a ``vec_id`` one asks and each is
    found, but none by its own id. An empty table gives no rows.
    """
    valid = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")
    )
    index = build_index(valid)
    asked = valid.where(queries).dropDuplicates(["vec_id"])
    blocks = max(1, -(-asked.count() // BLOCK_ROWS))
    arrow = to_arrow(vectors.sparkSession, BLOCK_SCHEMA)

    def block(key: tuple, rows: pa.Table) -> pa.Table:
        ids, values = packed(rows)
        row = [key[0].as_py(), key[1].as_py(), ids.tobytes(), values.tobytes()]
        return pa.Table.from_arrays([pa.array([v], f.type) for v, f in zip(row, arrow, strict=True)], schema=arrow)

    dealt = asked.select(
        F.size("vector").alias("dims"), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).alias("block"), "vec_id", "vector"
    )
    asking = dealt.groupBy("dims", "block").applyInArrow(block, BLOCK_SCHEMA)
    visits = asking.join(index.select("dims", "shard"), "dims").select(
        "dims", "shard", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")
    )

    def search(batch: pa.RecordBatch) -> dict[str, object]:
        parts = []
        for row in batch.to_pylist():
            shape = (-1, row["dims"])
            length, nodes = np.frombuffer(row["tree"][:8])[0], np.frombuffer(row["tree"][8:], NODE)
            tree = Tree(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"]).reshape(shape), nodes, length)
            ids = np.frombuffer(row["query_ids"], np.int64)
            found, scores = tree.search(ids, np.frombuffer(row["queries"]).reshape(shape), count, factor)
            real = scores > -np.inf
            parts.append((np.repeat(ids, real.sum(axis=1)), found[real], scores[real]))
        query, found, scores = (np.concatenate(values) for values in zip(*parts, strict=True))
        return {"query_id": query, "vec_id": found, "score": scores}

    pairs = visits.join(index, ["dims", "shard"])
    candidates = map_batches(pairs, search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
