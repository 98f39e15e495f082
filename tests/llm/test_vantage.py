import numpy as np
import pytest
from pyspark.sql import functions as F

from murmur.llm import vantage


def brute_force(rows, every, count):
    valid = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    out = set()
    for query, vector in valid:
        if query % every == 0:
            near = sorted((-float(vector @ other), i) for i, other in valid if i != query and len(other) == len(vector))
            out |= {(query, rank, i, round(-score, 9)) for rank, (score, i) in enumerate(near[:count], 1)}
    return out


@pytest.fixture()
def small_shards(monkeypatch):
    monkeypatch.setattr(vantage, "BLOCK_ROWS", 20)
    monkeypatch.setattr(vantage, "LEAF_ROWS", 8)
    monkeypatch.setattr(vantage.build_index, "__defaults__", (150,))


def test_exact_search_matches_brute_force(spark, small_shards):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in np.round(rng.normal(size=6), 3)]) for i in range(600)]
    rows += [(1000 + i, rows[5][1]) for i in range(60)]  # equal vectors, so equal scores
    rows += [(2000, None), (2010, [0.0] * 6), (2020, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2030, [float("nan")] * 6), (2040, [float("inf")] * 6)]
    rows += [(3000, [1.0, 2.0]), (3001, [2.0, 1.0]), (3010, [5.0]), (None, rows[0][1])]
    frame = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, rank int")
    made = vantage.nearest(frame, F.col("vec_id") % 10 == 0, count=7).collect()
    assert {(r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in made} == brute_force(rows, 10, 7)
    assert vantage.nearest(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_relaxed_search_keeps_most(small_shards):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 8)) * 3
    vectors = centres[rng.integers(0, 20, 3000)] + rng.normal(size=(3000, 8))
    tree = vantage.Tree.build(np.arange(3000), vectors, np.linalg.norm(vectors, axis=1).max())
    exact, _ = tree.search(np.full(100, -1), vectors[:100], 10, 1.0)
    relaxed, _ = tree.search(np.full(100, -1), vectors[:100], 10, 0.8)
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(exact, relaxed, strict=True)]) > 0.6
