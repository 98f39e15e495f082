import random
from collections import Counter

import numpy as np
import pytest

from murmur.llm import repeats


def brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    seen = Counter(text[i : i + length] for text in texts for i in range(len(text) - length + 1))
    out = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(a != b and b for a, b in zip(b"\0" + gone, gone, strict=False))
        out.append((doc_id, len(text), sum(gone), spans, bytes(c for c, g in zip(text, gone, strict=True) if not g)))
    return sorted(out, key=str)


def sample_rows():
    rng = random.Random(3)
    noise = lambda n: "".join(rng.choices("abcdé \n", k=n))
    passages = [noise(n) for n in (199, 200, 230, 900)]
    rows = [(i, noise(rng.randrange(400)) + rng.choice(passages) + noise(rng.randrange(300))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "short"), (103, "a" * 3000), (104, "ab" * 700), (105, passages[3]), (105, passages[3])]
    rows += [(None, noise(500)), (106, passages[2] + "x" + passages[2]), (107, passages[3][:450]), (108, passages[3][300:])]
    return rows


@pytest.mark.parametrize("index_runs", [2000, 3])
def test_removed_bytes_match_brute_force(spark, monkeypatch, index_runs):
    monkeypatch.setattr(repeats, "INDEX_RUNS", index_runs)
    rows = sample_rows()
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, row int")
    made = [
        (r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.rest))
        for r in repeats.without_repeats(docs).collect()
    ]
    assert sorted(made, key=str) == brute_force(rows, repeats.LENGTH)


def test_empty_table(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffix_order():
    data = np.frombuffer(b"mississippi" * 3 + b"abc", np.uint8)
    text = data.tobytes()
    assert repeats.suffix_order(data).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
