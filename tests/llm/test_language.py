import itertools
import math

import numpy as np
import pytest

from murmur.llm import language, sentencepieces

PIECES = ["a", "b", "ab", "▁", "▁a", "ba"]


def test_forward_sums_all_segmentations():
    rng = np.random.default_rng(3)
    model = language.PieceModel(["x", "y"], PIECES, rng.uniform(0.01, 0.2, (len(PIECES) + 1, 2)), "test")
    words = ["ab", "abba", "cab", "b", "ababababababababababab"]
    made = language.Forward(model).likelihoods(words)
    for word, row in zip(words[:4], made, strict=False):
        full = "▁" + word
        total = np.zeros(2)
        for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, len(full)), n) for n in range(len(full))):
            parts = [full[a:b] for a, b in itertools.pairwise([0, *cuts, len(full)])]
            if all(part in PIECES or len(part) == 1 for part in parts):
                total += np.prod([model.probabilities[PIECES.index(p) if p in PIECES else -1] for p in parts], axis=0)
        assert row == pytest.approx(np.log(total))
    assert np.isfinite(language.Forward(model).likelihoods(["ab" * 3000, "é" * 9000])).all()


def test_held_out_accuracy_and_odd_rows(spark, sf01):
    result = language.document_languages(spark, sf01)
    known = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    rows = result.where("held_out").join(known, "doc_id").collect()
    assert len(rows) > 100 and sum(row.lang == row.lang_pred for row in rows) >= 0.97 * len(rows)

    english = [(i, "the house and the garden were quiet", "en", i) for i in range(5)]
    german = [(10 + i, "das Haus und der Garten waren still", "de", i) for i in range(5)]
    odd = [(20, None, "en", 0), (21, "12 + ² !", None, 0), (None, "the garden", None, 0), (22, "", "de", 0)]
    docs = spark.createDataFrame(english + german + odd, "doc_id long, text string, lang string, score int")
    model = language.fit(docs, sentencepieces.model_file())
    made = {row.doc_id: (row.lang_pred, row.score) for row in language.identified(docs, model).collect()}
    assert made[0][0] == made[None][0] == "en" and made[10][0] == "de"
    assert made[20] == made[21] == made[22] == ("und", 0.0)
    assert all(0 <= score <= 1 and not math.isnan(score) for _, score in made.values())
    untaught = language.fit(docs.where("lang is null"), sentencepieces.model_file())
    assert {row.lang_pred for row in language.identified(docs, untaught).collect()} == {"und"}
    assert language.identified(docs.limit(0), model).count() == 0
