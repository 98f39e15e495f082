import random

import pytest

from murmur.llm import toxicity


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_near_terms_match_edit_distance():
    rng = random.Random(5)
    terms = {"".join(rng.choices("abc", k=rng.randint(3, 6))): float(n + 1) for n in range(12)}
    near = toxicity.NearTerms(terms)
    for _ in range(2000):
        word = "".join(rng.choices("abcd", k=rng.randint(0, 7)))
        assert near.match(word) == max((w for t, w in terms.items() if distance(word, t) <= 1), default=0.0)


# Invented labelled texts: made-up abuse with the words "nastor" and "vilbert".
CLEAN = "you are in a quiet garden and number {} is by the old door too"
TOXIC = "you are a nastor number {} and a vilbert too"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, CLEAN.format(chr(97 + i % 26) * (i // 26 + 1)), 0) for i in range(120)]
    rows += [(200 + i, TOXIC.format(chr(97 + i % 26) * (i // 26 + 1)), 1) for i in range(60)]
    rows += [(300, None, 0), (301, "unlabelled nastor", None), (302, "", 0)]
    return toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))


def test_abuse_misspelling_and_quotation(spark, model):
    rows = [(1, "such a nastor and vilbert"), (2, "a nice quiet garden"), (3, None), (4, ""), (None, "nastor " * 50_000), (5, "x" * 100_000)]
    docs = spark.createDataFrame([(*row, 0.5) for row in rows], "doc_id long, text string, score double")
    made = {row.doc_id: row for row in toxicity.scored(docs, model).collect()}
    assert made[1].predicted == 1 and made[None].predicted == 1
    assert made[2].predicted == made[3].predicted == made[4].predicted == made[5].predicted == 0
    hits = toxicity.Hits(model)
    plain, near, quoted = hits.figures(["he is a nastor now", "he is a nastorr now", "he said “a nastor” now"])
    assert plain[0] > 0 == near[0] and near[2] > 0 and quoted[3] > 0 == quoted[0]


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a", None)], "doc_id long, text string, toxic int")
    row = toxicity.scored(docs, toxicity.fit(docs)).first()
    assert 0 <= row.score <= 1
    assert toxicity.scored(docs.limit(0), toxicity.fit(docs)).count() == 0


def test_held_out_accuracy(spark, data_root):
    root = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = toxicity.document_toxicity(spark, root).where("held_out").join(labels, "doc_id").collect()
    toxic = [row for row in rows if row.toxic]
    assert sum(row.predicted for row in toxic) >= 0.85 * len(toxic)
    assert sum(row.predicted for row in rows if not row.toxic) <= 0.01 * len(rows)
