import math
from collections import Counter, defaultdict

import pytest

from murmur.llm import mixing
from murmur.llm.mixing import Mix

SIZES = {"large": 800, "middle": 150, "small": 50, None: 20}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1000 * k + i, "w " * (1 + i % 7), s, i) for k, (s, n) in enumerate(SIZES.items()) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, epoch int")


def tokens_by_source(rows):
    tokens = defaultdict(int)
    for row in rows:
        tokens[row.source] += len(row.row.text.split())
    return tokens


def test_each_document_appears_and_none_beyond_the_limit(docs):
    rows = mixing.mixed(docs, Mix(max_epochs=3, block_tokens=50)).collect()
    times = Counter(row.row.doc_id for row in rows)
    assert len(times) == sum(SIZES.values()) and max(times.values()) == 3
    tokens, weight = tokens_by_source(rows), {row.source: row.weight for row in rows}
    assert sum(weight.values()) == pytest.approx(1)
    for source, share in weight.items():
        assert tokens[source] / sum(tokens.values()) == pytest.approx(share, abs=0.01)


def test_places_interleave_the_sources(docs):
    rows = sorted(mixing.mixed(docs, Mix(max_epochs=3, block_tokens=50)).collect(), key=lambda row: row.place)
    assert 0 <= rows[0].place and rows[-1].place < 1.1
    half = Counter(row.source for row in rows[: len(rows) // 2])
    whole = Counter(row.source for row in rows)
    assert half["large"] / whole["large"] == pytest.approx(0.5, abs=0.1)


def test_entropy_and_budget(docs):
    rows = mixing.mixed(docs, Mix(entropy=1.0, budget=1500, block_tokens=50)).collect()
    weights = {row.source: row.weight for row in rows}
    assert -sum(w * math.log(w) for w in weights.values()) == pytest.approx(1.0, abs=1e-4)
    assert sum(tokens_by_source(rows).values()) == pytest.approx(1500, abs=4 * 7)


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string"
    rows = [(1, None, "a"), (2, "", "a"), (None, "w w", None), (3, "w", "b"), (3, "w", "b")]
    left = mixing.mixed_documents(spark.createDataFrame(rows, schema), Mix(max_epochs=1))
    assert left.columns == ["doc_id", "text", "source"] and left.count() == 5
    assert mixing.mixed_documents(spark.createDataFrame([], schema)).count() == 0
