"""Toxicity scores from a learned lexicon, tolerant of misspellings and aware of quotation.

Words that mark toxic documents in a labelled sample form a lexicon. A trie of
its longer terms is intersected with a Levenshtein automaton, so a word one
edit away from a term is found in one pass over its letters. Each hit is
weighed in a window of words around it: other hits nearby speak for abuse,
quotation marks around it for a quotation. A logistic regression turns these
figures into a score.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.common import held_out, map_batches, prepare_python, read_table, sampled, staged, texts_of
from murmur.llm.memo import Memo, kept

SAMPLE_ROWS = 20_000
EVIDENCE = 20.0
TERMS = 5_000
FUZZY_LETTERS = 5
WINDOW = 12
QUOTE_WORDS = 40
TOKENS = re.compile(r"[^\W\d_]+|[\"“”„«»]")
QUOTES = frozenset("\"“”„«»")
FEATURES = "terms, weights, near_terms, quoted, crowd, share, length"


class NearTerms:
    """A trie of terms intersected with the automaton that allows ``edits`` insertions, deletions or substitutions.

    A state is a set of trie nodes with the edits spent to reach them. States
    and steps between them are worked out when first met and then remembered.
    """

    def __init__(self, terms: dict[str, float], edits: int = 1) -> None:
        self.edits = edits
        self.children: list[dict[str, int]] = [{}]
        self.weight: list[float] = [0.0]
        for term, weight in terms.items():
            node = 0
            for char in term:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                    self.weight.append(0.0)
                node = self.children[node][char]
            self.weight[node] = weight
        self.states: list[dict[int, int]] = []
        self.number: dict[frozenset, int] = {}
        self.steps: dict[tuple[int, str], int] = {}
        self.start = self.state({0: 0})

    def state(self, nodes: dict[int, int]) -> int:
        """The number of the state with these nodes and all that letters missing from the word lead to."""
        open_nodes = list(nodes)
        while open_nodes:
            node = open_nodes.pop()
            for child in self.children[node].values():
                if nodes[node] < self.edits and nodes[node] + 1 < nodes.get(child, self.edits + 1):
                    nodes[child] = nodes[node] + 1
                    open_nodes.append(child)
        key = frozenset(nodes.items())
        if key not in self.number:
            self.number[key] = len(self.states)
            self.states.append(nodes)
        return self.number[key]

    def step(self, state: int, char: str) -> int:
        nodes: dict[int, int] = {}
        for node, spent in self.states[state].items():
            for letter, child in self.children[node].items():
                cost = spent + (letter != char)
                if cost <= self.edits and cost < nodes.get(child, self.edits + 1):
                    nodes[child] = cost
            if spent < self.edits and spent + 1 < nodes.get(node, self.edits + 1):
                nodes[node] = spent + 1
        return self.state(nodes)

    def match(self, word: str) -> float:
        """The largest weight among the terms within reach of ``word``; 0 if there is none."""
        state = self.start
        for char in word:
            following = self.steps.get((state, char))
            if following is None:
                following = self.steps[state, char] = self.step(state, char)
            state = following
            if not self.states[state]:
                return 0.0
        return max((self.weight[node] for node in self.states[state]), default=0.0)


@dataclass
class ToxicityModel:
    """Lexicon terms with weights, words known to be harmless, and the regression over the figures of a text."""

    terms: dict[str, float] = field(default_factory=dict)
    known: frozenset[str] = frozenset()
    coefficients: np.ndarray = field(default_factory=lambda: np.zeros(8))
    key: str = ""


class Hits:
    """Figures of texts under a lexicon."""

    def __init__(self, model: ToxicityModel) -> None:
        self.terms, self.known = model.terms, model.known
        self.near = NearTerms({t: w for t, w in self.terms.items() if len(t) >= FUZZY_LETTERS})
        self.memo = Memo(self.words)

    def words(self, words: list[str]) -> np.ndarray:
        """Per word: the weight of a term, the weight of a term one edit away, and whether it is a quotation mark."""
        out = np.zeros((len(words), 3))
        for row, word in zip(out, words, strict=True):
            if word in self.terms:
                row[0] = self.terms[word]
            elif word in QUOTES:
                row[2] = 1
            elif FUZZY_LETTERS <= len(word) + 1 and word not in self.known:
                row[1] = self.near.match(word)
        return out

    def figures(self, texts: list[str]) -> np.ndarray:
        """One row of ``FEATURES`` per text."""
        words = [TOKENS.findall(text.lower()) for text in texts]
        values = self.memo([word for text in words for word in text])
        ends = np.cumsum([0, *map(len, words)])
        out = np.zeros((len(texts), 7))
        hits = np.flatnonzero(values[:, 0] + values[:, 1])
        owners = np.searchsorted(ends, hits, "right") - 1
        for doc in np.unique(owners):
            at = hits[owners == doc]
            exact, near = values[at, 0], values[at, 1]
            marks = np.flatnonzero(values[ends[doc] : ends[doc + 1], 2]) + ends[doc]
            opened = np.searchsorted(marks, at)
            quoted = np.zeros(len(at), bool)
            inside = np.flatnonzero((opened % 2 == 1) & (opened < len(marks)))
            quoted[inside] = marks[opened[inside]] - marks[opened[inside] - 1] <= QUOTE_WORDS
            crowd = np.searchsorted(at, at + WINDOW, "right") - np.searchsorted(at, at - WINDOW)
            plain = exact * ~quoted
            out[doc] = [
                np.log1p(np.count_nonzero(plain)),
                plain.max(),
                np.log1p(np.count_nonzero(near * ~quoted)),
                np.log1p(np.count_nonzero(quoted)),
                crowd[exact > 0].max(initial=0) / WINDOW,
                10 * np.count_nonzero(plain) / len(words[doc]),
                0,
            ]
        out[:, 6] = np.log1p(np.diff(ends)) / 10
        return out


def fit_logistic(figures: np.ndarray, labels: np.ndarray, penalty: float = 0.5) -> np.ndarray:
    """Coefficients of a ridge-penalised logistic regression by Newton's method, the intercept last."""
    rows = np.column_stack([figures, np.ones(len(figures))])
    ridge = np.diag([penalty] * figures.shape[1] + [1e-3])
    found = np.zeros(rows.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ found, -30, 30)))
        slope = rows.T @ (labels - chance) - ridge @ found
        step = np.linalg.solve((rows * (chance * (1 - chance))[:, None]).T @ rows + ridge, slope)
        found += step
        if np.abs(step).max() < 1e-8:
            break
    return found


def learn_terms(counted: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Words much more frequent in toxic documents, with their log-odds.

    A word counts as evidence if the log-likelihood ratio of its uneven spread
    is at least ``EVIDENCE``; of those, the ``TERMS`` with most evidence stay.
    """
    rate = toxic / (toxic + clean)
    seen = F.col("toxic") + F.col("clean")

    def part(count: object, share: float) -> object:
        return F.when(count > 0, count * F.log(count / (seen * F.lit(share)))).otherwise(0.0)

    evidence = 2 * (part(F.col("toxic"), rate) + part(F.col("clean"), 1 - rate))
    odds = F.log((F.col("toxic") + 0.5) / F.lit(toxic + 1.0)) - F.log((F.col("clean") + 0.5) / F.lit(clean + 1.0))
    scored = counted.select("word", odds.alias("odds"), evidence.alias("evidence"))
    best = scored.where((F.col("odds") > 1.5) & (F.col("evidence") >= EVIDENCE)).orderBy(F.desc("evidence"), "word").limit(TERMS)
    return {row.word: row.odds for row in best.collect()}


def fit(labelled: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from ``doc_id, text, toxic`` (0 or 1), of which about ``rows`` rows are used.

    Rows without a label are left out and copies of a text count once. With
    fewer than two classes the model gives every text the share of toxic rows.
    """
    sample = staged(labelled.where("toxic is not null").select("text", "toxic").dropDuplicates(["text"]), "toxicity-sample")
    sizes = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        flat = np.zeros(8)
        flat[-1] = np.log((toxic + 0.5) / (clean + 0.5))
        return ToxicityModel(coefficients=flat, key=uuid.uuid4().hex)

    def count(batch: pa.RecordBatch) -> dict[str, object]:
        by_label = Counter(), Counter()
        for text, label in zip(texts_of(batch), batch.column("toxic").to_pylist(), strict=True):
            by_label[label].update({word for word in TOKENS.findall(text.lower()) if word not in QUOTES})
        words = list(by_label[0].keys() | by_label[1].keys())
        return {"word": words, "toxic": [by_label[1][w] for w in words], "clean": [by_label[0][w] for w in words]}

    counted = map_batches(sample, count, "word string, toxic long, clean long")
    counted = staged(counted.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "toxicity-words")
    terms = learn_terms(counted, toxic, clean)
    often = counted.where("clean >= 3").select("word").collect()
    model = ToxicityModel(terms, frozenset(row.word for row in often) - terms.keys(), key=uuid.uuid4().hex)

    def measure(batch: pa.RecordBatch) -> dict[str, object]:
        figures = kept(model.key, lambda: Hits(model)).figures(texts_of(batch))
        return {"toxic": batch.column("toxic"), "figures": figures.tolist()}

    measured = map_batches(sample, measure, "toxic int, figures array<double>").toPandas()
    model.coefficients = fit_logistic(np.array(measured["figures"].tolist()), measured["toxic"].to_numpy(float))
    return model


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``; null texts count as empty."""

    def convert(batch: pa.RecordBatch) -> dict[str, object]:
        figures = kept(model.key, lambda: Hits(model)).figures(texts_of(batch))
        chance = 1 / (1 + np.exp(-np.clip(figures @ model.coefficients[:-1] + model.coefficients[-1], -30, 30)))
        return {
            "doc_id": batch.column("doc_id"),
            "held_out": batch.column("held_out"),
            "score": chance,
            "predicted": (chance >= 0.5).astype(np.int32),
        }

    return map_batches(
        docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out")),
        convert,
        "doc_id long, held_out boolean, score double, predicted int",
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` whose text scores below 0.5, with all their columns."""
    prepare_python(docs.sparkSession)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            figures = kept(model.key, lambda: Hits(model)).figures(texts_of(batch))
            yield batch.filter(pa.array(figures @ model.coefficients[:-1] + model.coefficients[-1] < 0))

    return docs.mapInArrow(keep, docs.schema)


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on about ``rows`` labelled documents, none of them held out."""
    usable = labels.where("toxic is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
    chosen = sampled(usable.select("doc_id", "toxic").dropDuplicates(["doc_id"]), "doc_id", rows)
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), rows)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, by a model that has not seen the held-out ones."""
    docs = read_table(spark, root, "documents")
    return scored(docs, train(docs, read_table(spark, root, "labels")))
