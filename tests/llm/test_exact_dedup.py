import hashlib
import re

from murmur.llm import exact_dedup

TEXTS = [(5, "a  b"), (2, "a b"), (9, "a\n\tb"), (7, None), (3, ""), (4, " a b"), (8, "x" * 200_000), (1, "x" * 200_000), (6, "a b")]


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub("[ \t-\r]+", " ", text or ""), []).append(doc_id)
    return {
        doc_id: (min(ids), len(ids), doc_id == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for doc_id in ids
    }


def found(docs):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.copy_groups(docs).collect()}


def test_groups_match_brute_force(spark):
    rows = TEXTS + [(100 + i, f"often {i % 3}") for i in range(300)]
    assert found(spark.createDataFrame(rows, "doc_id long, text string")) == expected(rows)


def test_groups_beyond_the_frequent_ones(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FREQUENT", 1)
    rows = TEXTS + [(100 + i, f"often {i % 3}") for i in range(300)]
    assert found(spark.createDataFrame(rows, "doc_id long, text string")) == expected(rows)


def test_dropping_copies_keeps_other_columns_and_one_of_repeated_rows(spark):
    rows = [(i, text, i) for i, text in TEXTS] + [(2, "a b", 2), (None, "a b", 0), (None, "alone", 0)]
    left = exact_dedup.drop_copies(spark.createDataFrame(rows, "doc_id long, text string, digest int"))
    assert left.columns == ["doc_id", "text", "digest"]
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 1, 2, 3, 4, 6]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.copy_groups(empty).count() == 0
    assert exact_dedup.drop_copies(empty).count() == 0
