"""Token ids as flat binary files, to be memory-mapped by training jobs.

A folder of token files holds, for each partition of the corpus,

* ``<name>.tokens``: the ids of all its documents end to end, as little-endian
  unsigned integers of 2 bytes if the vocabulary fits, else of 4;
* ``<name>.offsets``: unsigned 64-bit integers, where each document starts in
  the file, and the file's length in ids at the end;
* ``<name>.docs``: the signed 64-bit document ids.

Partitions are ranges of ``doc_id`` in ascending order. The manifest, a table
with a row per file, gives each file's base: the ids in all files before it.
Every attempt of a task writes files of its own and the manifest names those of
the attempt that counts, so a lost or repeated task leaves no half-written file
in use.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.llm.common import prepare_python, read_table, staged, to_arrow
from murmur.llm.memo import RunMemo, joined_runs, kept
from murmur.session import run_folder

END_ID = 1
NO_DOC_ID = np.iinfo(np.int64).min
FILE_SCHEMA = "part int, name string, width int, docs long, tokens long"
READ_DOCS = 4096
# Schemes that Spark and Arrow write differently.
ADDRESSES = {"s3a://": "s3://", "s3n://": "s3://", "dbfs:/": "file:///dbfs/"}
MARK, TOGETHER = "\x01", 256


class Encoder:
    """Encodes whole texts with a tokenizer given as its JSON description.

    If the tokenizer drops white space and so treats words apart, each distinct
    word is encoded once; otherwise every text is encoded as it is. The ids are
    the same.
    """

    def __init__(self, description: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(description)
        first, second, both = (self.ids([text])[0] for text in ("ab", "cd", " ab \n\t cd "))
        self.by_word = both == first + second
        self.mark = self.ids([MARK])[0]
        normalizer = self.tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        self.memo = RunMemo(self.word_ids)

    def word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of single words end to end, and the number of ids of each.

        Many words go through the tokenizer as one text, with a control
        character between them whose id tells them apart again.
        """
        if len(self.mark) != 1 or any(MARK in word for word in words):
            return joined_runs(self.ids(words))
        texts = [f" {MARK} ".join([*words[at : at + TOGETHER], ""]) for at in range(0, len(words), TOGETHER)]
        values, _ = joined_runs(self.ids(texts))
        marks = np.flatnonzero(values == self.mark[0])
        return np.delete(values, marks), np.diff(marks, prepend=-1) - 1

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str] | pa.Array, end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the number of ids of each text."""
        end = [] if end_id is None else [end_id]
        texts = pa.array(texts, pa.large_string())
        if not self.by_word:
            runs = [ids + end for ids in self.ids(texts.to_pylist())]
            return np.array([i for run in runs for i in run], np.int32), np.array([len(run) for run in runs], np.int64)
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts) if self.lowers else texts)
        counts = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        known = words.flatten().dictionary_encode()
        values, lengths = self.memo(known.dictionary.to_pylist(), known.indices.to_numpy())
        sizes = np.add.reduceat(np.append(lengths, 0), np.cumsum(counts) - counts) * (counts > 0)
        if end_id is not None:
            values = np.insert(values, np.cumsum(sizes), end_id)
            sizes = sizes + 1
        return values, sizes


def encoder(description: str) -> Encoder:
    return kept(("tokenizer", description), lambda: Encoder(description))


def store(address: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of an address written as Spark writes it."""
    for scheme, same in ADDRESSES.items():
        if address.startswith(scheme):
            address = same + address.removeprefix(scheme)
    return fs.FileSystem.from_uri(address)


def write_tokens(docs: DataFrame, folder: str, description: str, end_id: int | None = END_ID) -> DataFrame:
    """Encode ``doc_id, text`` into token files in ``folder``; returns the manifest.

    Null texts count as empty and give the end id alone. Rows without an id
    come first. Rows that repeat an id are kept, each as a document. An empty
    table gives no files. ``folder`` is on a file system that all tasks share.
    """
    from tokenizers import Tokenizer

    width = 2 if max(Tokenizer.from_str(description).get_vocab_size(), end_id or 0) <= 1 << 16 else 4
    spark = docs.sparkSession
    prepare_python(spark)
    arrow = to_arrow(spark, FILE_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        part, name = task.partitionId(), f"part-{task.partitionId():06d}-{task.taskAttemptId()}"
        files, path = store(folder)
        files.create_dir(path, recursive=True)
        coder, sizes, ids = encoder(description), [], []
        out = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                out = files.open_output_stream(f"{path}/{name}.tokens")
            values, lengths = coder.encode(batch.column("text").fill_null(""), end_id)
            out.write(values.astype(f"<u{width}").tobytes())
            sizes.append(lengths)
            ids.append(batch.column("doc_id").cast(pa.int64()).fill_null(int(NO_DOC_ID)).to_numpy(zero_copy_only=False))
        if out is None:
            return
        out.close()
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        for kind, values in (("offsets", offsets.astype("<u8")), ("docs", np.concatenate(ids).astype("<i8"))):
            with files.open_output_stream(f"{path}/{name}.{kind}") as side:
                side.write(values.tobytes())
        row = [part, name, width, len(offsets) - 1, int(offsets[-1])]
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, arrow, strict=True)], schema=arrow)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = staged(ordered.mapInArrow(run, FILE_SCHEMA), "token-files")
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    return written.withColumn("base", before)


def mapped(folder: str, name: str, dtype: str) -> np.ndarray:
    """A file of the folder as an array: memory-mapped if it is local, else read."""
    files, path = store(f"{folder}/{name}")
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.zeros(0, dtype)
    with files.open_input_file(path) as source:
        return np.frombuffer(source.read(), dtype)


def read_tokens(
    manifest: DataFrame, folder: str, convert: Callable[[np.ndarray], object], column: str
) -> DataFrame:
    """Read token files back: ``doc_id, start, n_tokens`` and ``column``.

    ``start`` counts the ids of all documents before. ``column`` (a name and a
    type) holds what ``convert`` makes of each document's ids.
    """
    spark = manifest.sparkSession
    prepare_python(spark)
    schema = f"doc_id long, start long, n_tokens long, {column}"
    arrow = to_arrow(spark, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            tokens = mapped(folder, f"{row['name']}.tokens", f"<u{row['width']}")
            offsets = mapped(folder, f"{row['name']}.offsets", "<u8").astype(np.int64)
            docs = mapped(folder, f"{row['name']}.docs", "<i8")
            for low in range(0, len(docs), READ_DOCS):
                starts = offsets[low : low + READ_DOCS + 1]
                made = [convert(tokens[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]
                ids = docs[low : low + READ_DOCS]
                columns = [pa.array(ids, mask=ids == NO_DOC_ID), starts[:-1] + row["base"], np.diff(starts), made]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, f.type) if not isinstance(v, pa.Array) else v for v, f in zip(columns, arrow, strict=True)],
                    schema=arrow,
                )

    return manifest.repartition(max(1, manifest.count())).mapInArrow(run, schema)


def ids_checksum(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def tokenizer_description(path: str | None = None) -> str:
    """The JSON description at ``path``; by default the word tokenizer in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as source:
        return source.read()


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files, read them back, and report where each document lies."""
    folder = run_folder(spark, "corpus-tokens")
    docs = read_table(spark, root, "documents")
    manifest = write_tokens(docs, folder, tokenizer_description())
    return read_tokens(manifest, folder, ids_checksum, "ids_crc32 long")
