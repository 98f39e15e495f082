"""Language identification with segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary.
The likelihood of a word is the sum over all ways to cut it into pieces,
computed by a forward pass over its characters; no single segmentation is
preferred. A text's likelihood is the product over its words.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.common import held_out, map_batches, read_table, sampled, texts_of
from murmur.llm.memo import RUN_WORDS, Memo, kept, sums
from murmur.llm.sentencepieces import SPACE, Codec, model_file

SAMPLE_ROWS = 20_000
SMOOTHING = 0.1
UNKNOWN_LANGUAGE = "und"
LETTERS = re.compile(r"[^\W\d_]+")
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
CHUNK_CHARS = 1 << 18
RESCALE_EVERY = 16


def letter_words(text: str) -> list[str]:
    """Runs of letters in lower case; none if the text has no letter."""
    words = LETTERS.findall(text.lower())
    return words if any(char.isalpha() for word in words for char in word) else []


@dataclass
class PieceModel:
    """Piece probabilities by language: one row per piece, and a last row for unknown characters."""

    languages: list[str]
    pieces: list[str]
    probabilities: np.ndarray
    key: str


class Forward:
    """Log-likelihoods of words under every language of a model."""

    def __init__(self, model: PieceModel) -> None:
        self.probabilities = model.probabilities
        by_length: dict[int, list[tuple[int, int]]] = {}
        for place, piece in enumerate(model.pieces):
            by_length.setdefault(len(piece), []).append((self.hash_of(piece), place))
        self.tables = {
            length: (np.array([h for h, _ in rows], np.uint64), np.array([p for _, p in rows]))
            for length, pairs in by_length.items()
            if (rows := sorted(pairs)) and length
        }
        self.memo = Memo(self.likelihoods, RUN_WORDS)

    @staticmethod
    def hash_of(piece: str) -> int:
        value = 0
        for char in piece:
            value = (value * int(HASH_BASE) + ord(char)) % (1 << 64)
        return value

    def likelihoods(self, words: list[str]) -> np.ndarray:
        """One row per word. Words are taken in chunks of similar length, so little is padded."""
        out = np.zeros((len(words), self.probabilities.shape[1]))
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        low = 0
        while low < len(order):
            high = low + 1
            while high < len(order) and (high - low + 1) * (len(words[order[high]]) + 1) <= CHUNK_CHARS:
                high += 1
            chunk = order[low:high]
            out[chunk] = self.forward([SPACE + words[i] for i in chunk])
            low = high
        return out

    def forward(self, words: list[str]) -> np.ndarray:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        longest = int(sizes.max())
        codes = np.array(words, f"<U{longest}").view("<u4").reshape(len(words), longest).astype(np.uint64)
        hashes = np.zeros((len(words), longest + 1), np.uint64)
        for at in range(longest):
            hashes[:, at + 1] = hashes[:, at] * HASH_BASE + codes[:, at]
        unknown = len(self.probabilities) - 1
        pieces = {}  # by length: the piece that ends at each character, or -1
        for length, (known, places) in self.tables.items():
            if length <= longest:
                spans = hashes[:, length:] - hashes[:, :-length] * np.uint64(pow(int(HASH_BASE), length, 1 << 64))
                found = np.minimum(np.searchsorted(known, spans), len(known) - 1)
                pieces[length] = np.where(known[found] == spans, places[found], unknown if length == 1 else -1)
        if 1 not in pieces:
            pieces[1] = np.full(codes.shape, unknown)
        logs = np.zeros((len(words), self.probabilities.shape[1]))
        out, before = logs.copy(), [np.ones_like(logs)]
        for end in range(1, longest + 1):
            total = np.zeros_like(logs)
            for length, ends in pieces.items():
                if length <= len(before):
                    piece = ends[:, end - length]
                    rows = np.flatnonzero(piece >= 0)
                    total[rows] += before[-length][rows] * self.probabilities[piece[rows]]
            before = [*before[-max(pieces) + 1 :], total] if max(pieces) > 1 else [total]
            done = sizes == end
            out[done] = logs[done] + np.log(total[done])
            if end % RESCALE_EVERY == 0:
                before = [values / total for values in before]
                logs += np.log(total)
        return out


def fit(docs: DataFrame, model_bytes: bytes, rows: int = SAMPLE_ROWS) -> PieceModel:
    """Learn piece probabilities from about ``rows`` documents with a language.

    ``docs`` has ``doc_id, text, lang``; rows without a language are left out.
    Pieces are counted in the vocabulary's own segmentation. A character that
    is no piece has the same small probability in every language.
    """
    labelled = sampled(docs.where("lang is not null").select("doc_id", "text", "lang"), "doc_id", rows)

    def count(batch: pa.RecordBatch) -> dict[str, object]:
        codec = kept("pieces", lambda: Codec(model_bytes))
        counts: Counter = Counter()
        for text, language in zip(texts_of(batch), batch.column("lang").to_pylist(), strict=True):
            ids, _, _ = codec.encode([" ".join(letter_words(text))])
            counts.update(zip([language] * len(ids), ids.tolist(), strict=True))
        return {"lang": [k[0] for k in counts], "piece": [k[1] for k in counts], "n": list(counts.values())}

    counted = map_batches(labelled, count, "lang string, piece int, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
    found = counted.toPandas()
    languages = sorted(found["lang"].unique())
    pieces = Codec(model_bytes).model.pieces
    counts = np.zeros((len(pieces) + 1, len(languages)))
    counts[found["piece"], [languages.index(name) for name in found["lang"]]] = found["n"]
    smoothed = counts + SMOOTHING
    return PieceModel(languages, pieces, smoothed / smoothed.sum(axis=0), uuid.uuid4().hex)


def identified(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``.

    ``score`` is the language's share of the likelihood under all languages.
    Null texts and texts without a letter give ``und`` and 0, as does a model
    that has learned no language. Between equal languages the first in
    alphabetical order wins.
    """

    def convert(batch: pa.RecordBatch) -> dict[str, object]:
        words = [letter_words(text) for text in texts_of(batch)] if model.languages else [[]] * batch.num_rows
        counts = np.fromiter(map(len, words), np.int64, len(words))
        names, scores = [UNKNOWN_LANGUAGE] * len(words), np.zeros(len(words))
        if counts.any():
            forward = kept(model.key, lambda: Forward(model))
            likelihood = sums(forward.memo([word for text in words for word in text]), counts)
            share = np.exp(likelihood - likelihood.max(axis=1, keepdims=True))
            best = likelihood.argmax(axis=1)
            scores = np.where(counts > 0, share.max(axis=1) / share.sum(axis=1), 0.0)
            names = [model.languages[b] if n else UNKNOWN_LANGUAGE for b, n in zip(best, counts, strict=True)]
        return {"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "lang_pred": names, "score": scores}

    return map_batches(
        docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out")),
        convert,
        "doc_id long, held_out boolean, lang_pred string, score double",
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out ones."""
    docs = read_table(spark, root, "documents")
    return identified(docs, fit(docs.where(~held_out(F.col("doc_id"))), model_file()))
