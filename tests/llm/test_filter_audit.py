import random
import re
from collections import Counter
from itertools import permutations

from murmur.llm import filter_audit

COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def fails(row, rows):
    doc_id, text, _ = row
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": doc_id is not None and any(o is not None and o < doc_id and (t or "") == text for o, t, _ in rows),
    }


def expected(rows, labels):
    failed = [fails(row, rows) for row in rows]
    good = {doc_id for doc_id, quality, _ in labels if quality == 1} - {None}
    toxic = {doc_id for doc_id, _, label in labels if label == 1} - {None}
    out, shapley = [], Counter()
    for part in {row[2] or "" for row in rows}:
        own = [(row[0], f) for row, f in zip(rows, failed) if (row[2] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d, f in left if f[name]]
                all_failing = sum(f[name] for _, f in own)
                unique = sum(f[name] and sum(f.values()) == 1 for _, f in own)
                left = [(d, f) for d, f in left if not f[name]]
                shapley[part, name] += len(gone)
                lost = [sum(d in ids for d in gone) for ids in (good, toxic)]
                out.append([part, "".join(order), step, len(left), len(gone), all_failing - len(gone), unique, *lost])
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in out)


def found(spark, rows, labels):
    docs = spark.createDataFrame([(*row, 7) for row in rows], "doc_id long, text string, lang string, row int")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    result = filter_audit.filter_interactions(docs, labels)
    assert result.columns == COLUMNS
    return sorted(map(tuple, result.collect()))


def test_all_orders_match_brute_force(spark):
    rng = random.Random(5)
    make = lambda: " ".join(
        rng.choice(["ONE", "#", "zwei", "é"] if rng.random() < 0.1 else [f"w{rng.randint(0, 900)}"]) for _ in range(rng.choice([5, 120, 130]))
    )
    rows = [(i, make(), rng.choice(["en", "de"])) for i in range(60)]
    rows += [(100 + i, rows[rng.randrange(20)][1], "en") for i in range(30)]
    # odd rows: null and empty texts, no language, repeated and missing ids, a very long text
    rows += [(200, None, None), (201, "", ""), (202, "", "fr"), (3, rows[3][1], "en"), (3, "B", "en"), (None, rows[0][1], "en")]
    rows += [(203, "a B# " * 40_000, "de")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 130, 2)] + [(0, 1, 1), (None, 1, 1)]
    assert found(spark, rows, labels) == expected(rows, labels)


def test_empty_tables(spark):
    assert found(spark, [], []) == []
    rows = [(1, "short", "en")]
    assert found(spark, rows, []) == expected(rows, [])
