import hashlib
import random
import re

import pytest

from murmur.llm import personal

# The addresses and numbers below are made up for these tests.
TEXT = "Write to ann.lee@mail.example.com or 10.0.0.255, not 10.0.0.256. Pay 4111 1111 1111 1111, call +1 (017) 555-7713."


def test_patterns():
    kinds = [(TEXT[a:b], kind) for a, b, kind in personal.pattern_spans(TEXT)]
    assert kinds == [
        ("ann.lee@mail.example.com", "email"),
        ("10.0.0.255", "ip"),
        ("4111 1111 1111 1111", "card"),
        ("+1 (017) 555-7713", "phone"),
    ]
    assert personal.pattern_spans("4111 1111 1111 1112 +12 345 1.2.3 a@b") == []


def test_addresses_match_the_plain_pattern():
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices("ab@@.._- é", k=20))
        assert [s[:2] for s in personal.pattern_spans(text)] == [m.span() for m in plain.finditer(text)]


def test_other_forms_of_the_same_number_are_linked():
    text = TEXT + " Later he said 017 555 7713 again. Order 9988776655 is unrelated."
    added = personal.linked_spans(text, personal.pattern_spans(text), personal.Field())
    assert [(text[a:b], kind) for a, b, kind in added] == [("017 555 7713", "like_phone")]


@pytest.mark.parametrize(
    ("full", "local", "kind"),
    [
        ("+33 1 23 45 67 89", "01 23 45 67 89", "phone"),
        ("+33 (0)1 23 45 67 89", "0033 1 23 45 67 89", "phone"),
        ("+34 612 345 678", "612 345 678", "phone"),
        ("+49 30 1234567", "030 1234567", "phone"),
        ("+49 (0)4321 1234", "0049 4321 1234", "phone"),
        ("+49 1512 3456789", "01512 3456789", "phone"),
        ("+1 212 555 0123", "212-555-0123", "phone"),
        ("bob@corp.example", "bob@corp", "email"),
    ],
)
def test_local_and_short_forms_are_linked(full, local, kind):
    for text in (f"{full} is the same as {local} here", f"{local}, {local} and {local} are short for {full}"):
        added = personal.linked_spans(text, personal.pattern_spans(text), personal.Field())
        assert [(text[a:b].rstrip(","), name) for a, b, name in added] == [(local, "like_" + kind)] * text.replace(full, "").count(local)


def test_numbers_with_other_endings_are_not_linked():
    text = "+34 612 345 678 is not 612 345 679, 5 612 345 or 0000000000"
    assert personal.linked_spans(text, personal.pattern_spans(text), personal.Field()) == []


def test_tokens_are_labelled_without_any_match_in_the_text():
    token = "300.12.33.144"
    model = personal.Field({personal.shape_of(token): [-5.0, 4.0, -5.0, -5.0]})
    for text in (f"Ask {token} first", f"Ask {token} first, then write to ann.lee@mail.example.com"):
        assert personal.linked_spans(text, personal.pattern_spans(text), model) == [(4, 17, "like_ip")]


def test_words_with_an_at_sign_match_the_plain_pattern():
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices("ab@@. \n", k=20))
        assert [m.span() for m in personal.ADDRESS.finditer(text)] == [m.span() for m in re.finditer(r"[^\s@]*@[^\s@]*", text)]


def test_query_columns_and_odd_rows(spark, scratch_dir):
    rows = [(1, TEXT), (2, None), (3, ""), (1, TEXT), (None, "a@b.cd"), (4, "7" * 100_000), (5, "é a@b.cd")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, spans string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    made = {row.doc_id: row for row in personal.document_personal_data(spark, scratch_dir).collect()}
    assert (made[1].n_email, made[1].n_ip, made[1].n_card, made[1].n_phone) == (1, 1, 1, 1)
    assert made[5].spans == "email:2:8" and made[5].base_sha256 == hashlib.sha256(b"email:2:8").hexdigest()
    assert made[2].spans == "" and made[2].base_sha256 == hashlib.sha256(b"").hexdigest() and made[4].n_card == 0
    assert personal.found(docs.limit(0), personal.Field()).count() == 0
