import pytest
import sentencepiece

from murmur.llm import sentencepieces

TEXTS = ["Hello world", "  two  spaces ", "one ", "line\n\nbreak \t", "café 日本 \U0001f600", "", None, "a" * 5000, " ", "<s> </s> <unk>"]


@pytest.fixture(scope="module")
def data():
    return sentencepieces.model_file()


def test_ids_and_texts_match_the_official_library(spark, data):
    rows = [(i, text, [0]) for i, text in enumerate(TEXTS)] + [(0, TEXTS[0], [0])]
    made = sentencepieces.encoded(spark.createDataFrame(rows, "doc_id long, text string, ids array<int>"), data).collect()
    official = sentencepiece.SentencePieceProcessor(model_proto=data)
    assert len(made) == len(rows)
    for row in made:
        text = TEXTS[row.doc_id] or ""
        assert row.ids == official.encode(text) and row.n_tokens == len(row.ids)
        assert row.round_trip and row.parity
        assert sentencepieces.codec(data).decode(row.ids) == official.decode(row.ids) == text


def test_ids_come_from_the_rebuilt_tokenizer(data):
    class Other:
        def encode(self, texts, **options):
            return [[0] for _ in texts]

    codec = sentencepieces.Codec(data)
    expected = codec.official.encode("Hello world")
    codec.official = Other()
    ids, sizes, agreed = codec.encode(["Hello world"])
    assert ids.tolist() == expected and sizes.tolist() == [len(expected)] and not agreed.any()


def test_bytes_that_form_no_character(data):
    codec = sentencepieces.codec(data)
    ids = [codec.model.pieces.index("<0xE6>")]
    assert codec.decode(ids) == "�"


def test_unigram_model():
    """A small unigram model, written here field by field: pieces with scores, then its settings."""
    import struct

    def piece(text, score, kind=1):
        body = b"\x0a" + bytes([len(text.encode())]) + text.encode() + b"\x15" + struct.pack("<f", score) + b"\x18" + bytes([kind])
        return b"\x0a" + bytes([len(body)]) + body

    pieces = [("<unk>", 0, 2), ("▁", -3), ("a", -2), ("b", -2), ("ab", -2.5), ("▁ab", -3.5)]
    data = b"".join(piece(*p) for p in pieces) + b"\x12\x02\x18\x01" + b"\x1a\x04\x18\x01\x20\x00"
    codec = sentencepieces.Codec(data)
    official = sentencepiece.SentencePieceProcessor(model_proto=data)
    ids, sizes, agreed = codec.encode(["ab ba", "aab"])
    assert ids.tolist() == official.encode("ab ba") + official.encode("aab") and agreed.all()
