import random
import re

import numpy as np
import pytest

from murmur.llm import near_dedup
from murmur.llm.components import components


def shingles(text, size):
    words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size):
    sets = {doc_id: shingles(text, size) for doc_id, text in rows}
    root = {doc_id: doc_id for doc_id in sets}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {doc_id: (len(own), top(doc_id), top(doc_id) == doc_id) for doc_id, own in sets.items()}


def texts(seed):
    """Random texts, each with copies in which a few words differ, so similarities lie on both sides of the limit."""
    rng = random.Random(seed)
    rows = [(1, "one two"), (2, "One\ttwo"), (3, None), (4, ""), (5, "one two three"), (6, "É x y z"), (7, "é x y z")]
    for group in range(12):
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([5, 12, 60, 200]))]
        for _ in range(rng.choice([1, 3, 40])):
            copy = [w if rng.random() > 0.02 else f"w{rng.randrange(4000)}" for w in words]
            rows.append((100 + len(rows), " ".join(copy)))
    return rows


@pytest.mark.parametrize("block", [1500, 7])
def test_groups_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", block)
    rows = texts(block)
    docs = spark.createDataFrame([(*row, b"") for row in rows], "doc_id long, text string, sketch binary")
    made = near_dedup.similar_groups(docs, 4).collect()
    assert {row.doc_id: tuple(row[1:]) for row in made} == brute_force(rows, 4)


def test_dropping_near_copies(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(3, text), (2, text + " more"), (2, text + " more"), (9, "other"), (None, text), (None, "lone"), (8, "long " * 50_000)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, node int")
    left = near_dedup.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted((row.doc_id or 0) for row in left.collect()) == [0, 0, 2, 2, 8, 9]
    assert near_dedup.similar_groups(docs.limit(0)).count() == 0


def test_estimate_is_corrected_for_chance():
    rng = np.random.default_rng(4)
    pool = rng.integers(0, 1 << 63, 3000).astype(np.uint64) * np.uint64(2)
    sets = [np.unique(pool[:1000]), np.unique(pool[100:1100]), np.unique(pool[2000:3000])]
    sizes = np.array(list(map(len, sets)))
    made = near_dedup.estimated(near_dedup.sketches(np.concatenate(sets), sizes), sizes)
    assert made[0, 1] == pytest.approx(900 / 1100, abs=0.12) and abs(made[0, 2]) < 0.01


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, n) for n in range(101, 150)] + [(200, 200), (300, None)]
    made = {row.node: row.component for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert made == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
