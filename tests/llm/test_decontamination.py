import hashlib
import random
import re
import string

import pytest

from murmur.llm import decontamination

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected(docs, items):
    owners = {}
    for item_id, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            owners.setdefault(tuple(w[i : i + 10]), set()).add(item_id)
    rows = []
    for doc_id, text in docs:
        w, hit, held = words(text), set(), set()
        for window, ids in owners.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    held |= ids - {None}
        digest = hashlib.sha256(",".join(sorted(map(str, held))).encode()).hexdigest()
        rows.append((doc_id, len(w), len(hit), len(held), digest, bool(hit)))
    return sorted(rows, key=str)


def found(spark, docs, items):
    docs = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, words string")
    items = spark.createDataFrame([(*row, 1) for row in items], "item_id int, text string, start int")
    return sorted(map(tuple, decontamination.benchmark_hits(docs, items).collect()), key=str)


@pytest.mark.parametrize("shortest", [3, 10])
def test_hits_match_brute_force(spark, shortest):
    rng = random.Random(shortest)
    text = lambda n: " ".join(rng.choice(["a", "b", "É", "é", "Cd", "7"]) for _ in range(n))
    items = [(i, text(rng.randint(shortest, 25))) for i in range(12)]
    docs = [(i, text(rng.randint(0, 60))) for i in range(40)]
    docs += [(50 + i, f"{text(20)}, {item.upper()} -- {text(5)}") for i, item in items]
    assert found(spark, docs, items) == expected(docs, items)


def test_odd_rows(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    items = [(1, passage), (1, passage), (2, None), (3, ""), (4, "..."), (None, "left right left right left right left right left right")]
    docs = [(1, None), (2, ""), (3, passage), (3, passage), (3, "other"), (None, passage), (4, "left right " * 8), (5, "word " * 30_000 + passage)]
    assert found(spark, docs, items) == expected(docs, items)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a b c")]) == []
    assert found(spark, [(1, "a b c")], []) == expected([(1, "a b c")], [])


def test_common_passage_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr("murmur.llm.common.BROADCAST_ROWS", 0)
    passage = " ".join(f"w{i}" for i in range(14))
    docs = [(i, f"{i} {passage}" if i % 3 else f"clean {i}") for i in range(90)]
    items = [(i, f"item {passage} {i}") for i in range(9)]
    assert found(spark, docs, items) == expected(docs, items)
