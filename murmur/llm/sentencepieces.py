"""SentencePiece encoding and decoding with the tokenizers library.

The model file is a protocol buffer. Its pieces, scores, types and normaliser
settings are read here and rebuilt as a tokenizer of the tokenizers library,
which encodes batches on several threads and gives the ids. The sentencepiece
library encodes the same strings as a check.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from murmur.llm.common import map_batches, read_table, texts_of
from murmur.llm.memo import RunMemo, joined_runs, kept

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


def fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield number, data[at : at + size]
            at += size


@dataclass
class Model:
    """What a model file says: pieces with scores and types, and how text is normalised."""

    pieces: list[str] = field(default_factory=list)
    scores: list[float] = field(default_factory=list)
    types: list[int] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    char_map: bytes = b""
    dummy_prefix: bool = True
    squeeze_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> Model:
        model = cls()
        for number, value in fields(data):
            if number == 1:
                piece = dict(fields(value))
                model.pieces.append(piece.get(1, b"").decode("utf-8"))
                model.scores.append(struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0)
                model.types.append(piece.get(3, NORMAL))
            elif number == 2:
                trainer = dict(fields(value))
                model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
            elif number == 3:
                rules = dict(fields(value))
                model.char_map = rules.get(2, b"")
                model.dummy_prefix, model.squeeze_spaces = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        return model

    def merges(self) -> list[tuple[str, str]]:
        """Pairs of pieces that join to a piece, best score first."""
        score = {p: s for p, s, t in zip(self.pieces, self.scores, self.types, strict=True) if t in (NORMAL, USER_DEFINED)}
        pairs = [
            (-score[piece], piece[:cut], piece[cut:])
            for piece in score
            for cut in range(1, len(piece))
            if piece[:cut] in score and piece[cut:] in score
        ]
        return [(left, right) for _, left, right in sorted(pairs, key=lambda pair: pair[0])]


class Codec:
    """Encodes and decodes with a model given as the bytes of its file.

    If no piece reaches across the start of a run of spaces, and the normaliser
    changes nothing else, a text is the sum of its space-led words: each
    distinct one is then encoded once. Otherwise whole texts are encoded.
    """

    def __init__(self, data: bytes) -> None:
        import sentencepiece
        from tokenizers import Regex, Tokenizer, models, normalizers

        self.model = model = Model.parse(data)
        unknown = model.types.index(UNKNOWN)
        if model.kind == BPE:
            core = models.BPE(
                {piece: i for i, piece in enumerate(model.pieces)},
                model.merges(),
                unk_token=model.pieces[unknown],
                fuse_unk=True,
                byte_fallback=model.byte_fallback,
            )
        elif model.kind == UNIGRAM:
            core = models.Unigram(list(zip(model.pieces, model.scores, strict=True)), unknown, model.byte_fallback)
        else:
            raise ValueError(f"model type {model.kind} is neither unigram nor BPE")
        self.tokenizer = Tokenizer(core)
        steps = [normalizers.Precompiled(model.char_map)] if model.char_map else []
        if model.squeeze_spaces:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        if model.dummy_prefix:
            steps.append(normalizers.Prepend(SPACE))
        self.tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
        self.by_word = (
            model.dummy_prefix
            and not model.squeeze_spaces
            and not model.char_map
            and not any(SPACE in piece.lstrip(SPACE) for piece in model.pieces)
        )
        self.official = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.memo = RunMemo(self.flagged)
        # each piece as bytes; a control or unknown piece decodes as sentencepiece decodes it
        self.bytes = [
            bytes([int(piece[1:-1], 16)]) if kind == BYTE
            else b"" if kind == CONTROL
            else " ⁇ ".encode() if kind == UNKNOWN
            else piece.replace(SPACE, " ").encode()
            for piece, kind in zip(model.pieces, model.types, strict=True)
        ]

    def flagged(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each text, 1 if both libraries agree on it, else 0, and then its ids from the tokenizers library."""
        made = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        checked = self.official.encode(texts, num_threads=1)
        runs = [[int(ours.ids == theirs), *ours.ids] for ours, theirs in zip(made, checked, strict=True)]
        if self.by_word and "" in texts:  # what is left of a single space at the end of a text
            runs[texts.index("")] = [1, self.model.pieces.index(SPACE)]
        return joined_runs(runs)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all texts end to end, the number of ids of each, and whether both libraries agree on it."""
        if self.by_word:
            # the space before each unit is the one that the normaliser puts before a text
            units = [[unit[1:] for unit in re.findall(" +[^ ]*", " " + text)] if text else [] for text in texts]
        else:
            units = [[text] for text in texts]
        counts = np.fromiter(map(len, units), np.int64, len(units))
        values, lengths = self.memo([unit for text in units for unit in text])
        first = np.cumsum(lengths) - lengths
        bounds = np.cumsum(counts) - counts
        agreed = np.add.reduceat(np.append(values[first], 0), bounds) * (counts > 0) == counts
        sizes = np.add.reduceat(np.append(lengths - 1, 0), bounds) * (counts > 0)
        return np.delete(values, first), sizes, agreed

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that form no character become the replacement character."""
        text = b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.model.dummy_prefix and text.startswith(" ") else text


def codec(data: bytes) -> Codec:
    return kept(("sentence pieces", data), lambda: Codec(data))


def model_file(path: str | None = None) -> bytes:
    """The model file at ``path``; by default the 32,000-piece model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as source:
        return source.read()


def encoded(docs: DataFrame, data: bytes, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id, n_tokens, ids, round_trip, parity`` for every row of ``docs``.

    ``round_trip`` says whether decoding the ids gives the text again, and
    ``parity`` whether the sentencepiece library gives the same ids for every
    part of it. The ids are those of the tokenizers library. Null and empty
    texts have no ids. Repeated rows are encoded each. The columns ``keep`` of
    ``docs`` follow unchanged.
    """

    def convert(batch: pa.RecordBatch) -> dict[str, object]:
        coder, texts = codec(data), texts_of(batch)
        ids, sizes, agreed = coder.encode(texts)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        listed = ids.tolist()
        same = [coder.decode(listed[a:b]) == text for text, a, b in zip(texts, ends[:-1], ends[1:], strict=True)]
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
        made = {"doc_id": batch.column("doc_id"), "n_tokens": sizes, "ids": lists, "round_trip": same, "parity": agreed}
        return made | {name: batch.column(name) for name in keep}

    kept = "".join(f", `{name}` {docs.schema[name].dataType.simpleString()}" for name in keep)
    return map_batches(
        docs.select("doc_id", "text", *keep),
        convert,
        f"doc_id long, n_tokens long, ids array<int>, round_trip boolean, parity boolean{kept}",
    )


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document as piece ids, with the outcome of decoding them again."""
    return encoded(read_table(spark, root, "documents"), model_file())
