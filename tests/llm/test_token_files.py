import zlib

import numpy as np
import pytest

from murmur.llm import token_files

ROWS = [(7, "Hello  World\n again"), (3, None), (None, "no id"), (5, ""), (5, ""), (11, "mark \x01 and x\x01"), (9, "x\x1cy café 日本 " * 3000), (1, "it's 42!")]


@pytest.fixture(scope="module")
def description():
    return token_files.tokenizer_description()


def test_files_hold_the_tokenizer_ids_in_order(spark, scratch_dir, description):
    from tokenizers import Tokenizer

    docs = spark.createDataFrame([(*row, 0) for row in ROWS], "doc_id long, text string, tokens int")
    manifest = token_files.write_tokens(docs.repartition(3), f"file://{scratch_dir}", description)
    read = token_files.read_tokens(manifest, f"file://{scratch_dir}", token_files.ids_checksum, "crc long").collect()
    tokenizer, start, expected = Tokenizer.from_str(description), 0, []
    for doc_id, text in sorted(ROWS, key=lambda row: (row[0] is not None, row[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read), key=lambda row: row[1]) == expected


def test_empty_table(spark, scratch_dir, description):
    docs = spark.createDataFrame([], "doc_id long, text string")
    manifest = token_files.write_tokens(docs, f"file://{scratch_dir}", description)
    assert token_files.read_tokens(manifest, f"file://{scratch_dir}", len, "size long").count() == 0


def test_tokenizer_that_keeps_white_space(description):
    import os

    whole = token_files.Encoder(token_files.tokenizer_description(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    assert not whole.by_word
    ids, sizes = whole.encode(["a  b", ""], None)
    assert whole.tokenizer.decode(ids.tolist()) == "a  b" and sizes.tolist() == [len(ids), 0]


def test_addresses_of_object_stores():
    files, path = token_files.store("dbfs:/tokens/part")
    assert path == "/dbfs/tokens/part" and files.type_name == "local"
