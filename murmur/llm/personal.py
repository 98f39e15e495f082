"""Personal data in texts: fixed patterns, extended by a skip-chain conditional random field.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern and check. The same person's number or address often appears again in
another form that no pattern accepts. So every number of seven digits or more,
and every word with an ``@``, becomes a node of a random field over the
document: pattern matches have a fixed label, the others a preference learned
from the corpus for their shape. Neighbours and, however far apart, forms of
the same number or address prefer the same label. Loopy belief propagation
settles the labels; tokens labelled as personal data are added as ``like_``
spans, for example ``like_phone``.
"""

from __future__ import annotations

import re
import string
import uuid
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.common import map_batches, read_table, sampled, texts_of

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER = re.compile(r"[0-9](?:[\x20().-]{0,3}[0-9]){6,}")
ADDRESS = re.compile(r"(?:(?<![^\s@])[^\s@]++)?@[^\s@]*")  # tries each word once, from its start
NOT_DIGIT = re.compile("[^0-9]+")
SAMPLE_ROWS = 20_000

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns as (start, end, kind), by start and then kind."""
    spans: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        host = HOST.match(text, at + 1) if start < at else None
        free = host.end() if host else at + 1
        if host:
            spans.append((start, free, "email"))
        at = text.find("@", free)
    for match in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            spans.append((*match.span(), "ip"))
    for match in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", match[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append((*match.span(), "card"))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 10 <= len(NOT_DIGIT.sub("", match[0])) <= 15:
                spans.append((*match.span(), "phone"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


@dataclass
class Field:
    """Parameters of the random field.

    ``shapes`` has, by shape of a token, the learned preference for each kind
    over none. A label other than none costs ``caution``; equal labels of
    neighbours at most ``reach`` characters apart gain ``chain``, those of
    similar tokens anywhere in the document gain ``skip``.
    """

    shapes: dict[str, list[float]] = field(default_factory=dict)
    caution: float = 3.0
    chain: float = 0.2
    skip: float = 6.0
    reach: int = 40
    rounds: int = 10
    key: str = field(default_factory=lambda: uuid.uuid4().hex)


def shape_of(token: str) -> str:
    """A token with its letters and digits replaced by classes, runs shortened, and its number of digits."""
    classes = re.sub("[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", token))
    return f"{classes[:24]}:{sum(char.isdigit() for char in token)}"


def other_tokens(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    """Long numbers and words with an ``@`` that overlap no span."""
    tokens = [m.span() for m in NUMBER.finditer(text)]
    if "@" in text:
        tokens += [m.span() for m in ADDRESS.finditer(text)]
    taken = sorted(spans)
    starts, ends = [s[0] for s in taken], np.maximum.accumulate([0, *(s[1] for s in taken)])
    free = []
    for start, end in sorted(tokens):
        before = np.searchsorted(starts, end)  # spans that begin before the token ends
        if ends[before] <= start and (not free or free[-1][1] <= start):
            free.append((start, end))
    return free


def similar_keys(token: str) -> set[str]:
    """What a token shares with its other forms: the last ten digits of a number, the name before an ``@``.

    Leading zeros do not count. Numbers are taken with and without a ``(0)``,
    which is dialled only within a country.
    """
    keys = set()
    if len(NOT_DIGIT.sub("", token)) >= 7:
        keys = {"n" + NOT_DIGIT.sub("", form)[-10:].lstrip("0") for form in (token, token.replace("(0)", ""))}
    name = re.sub(r"[\W_]+", "", token.partition("@")[0]).lower() if "@" in token else ""
    return keys | {"a" + name} if name else keys


def endings(key: str) -> list[str]:
    """The key itself and, for a number, those of the local numbers of seven digits or more that it ends with."""
    return [key, *("n" + key[-size:] for size in range(7, len(key) - 1) if key[0] == "n")]


def similar_pairs(tokens: list[str], labels: list[int]) -> list[tuple[int, int]]:
    """Places of tokens that are probably forms of the same number or address.

    Two numbers are if one ends with the other, as an international number ends
    with the local one. Tokens with the same key form a chain. Those without a
    label are also paired with a labelled one directly, or many repeats of a
    local form would outvote the one full number.
    """
    keys = [similar_keys(token) for token in tokens]
    last: dict[str, int] = {}
    labelled: dict[str, dict[int, int]] = {}
    pairs = set()
    for at, own in enumerate(keys):
        for key in own:
            pairs.add((last.get(key, at), at, key[0]))
            last[key] = at
            for ending in endings(key) if labels[at] else ():
                labelled.setdefault(ending, {})[labels[at]] = at
    pairs.update((*sorted((last[end], at)), key[0]) for key, at in last.items() for end in endings(key) if end in last)
    for at, own in enumerate(keys):
        if not labels[at]:
            pairs.update((*sorted((other, at)), key[0]) for key in own for other in labelled.get(key, {}).values())
    return [(first, second) for first, second, _ in sorted(pairs) if first != second]


def linked_spans(text: str, spans: list[Span], model: Field) -> list[Span]:
    """What the random field adds to the spans of a text."""
    free = other_tokens(text, spans)
    if not free:
        return []
    nodes = sorted([(start, end, KINDS.index(kind) + 1) for start, end, kind in spans] + [(*token, 0) for token in free])
    scores = np.zeros((len(nodes), len(KINDS) + 1))
    tokens = [text[start:end] for start, end, _ in nodes]
    edges = [(*pair, model.skip) for pair in similar_pairs(tokens, [label for *_, label in nodes])]
    for at, (start, _, label) in enumerate(nodes):
        if label:
            scores[at] = -50.0
            scores[at, label] = 0.0
        else:
            scores[at, 1:] = np.array(model.shapes.get(shape_of(tokens[at]), [-2.0] * len(KINDS))) - model.caution
        if at and start - nodes[at - 1][1] <= model.reach:
            edges.append((at - 1, at, model.chain))
    labels = propagate(scores, edges, model.rounds)
    return [
        (start, end, "like_" + KINDS[label - 1])
        for (start, end, fixed), label in zip(nodes, labels, strict=True)
        if label and not fixed
    ]


def propagate(scores: np.ndarray, edges: list[tuple[int, int, float]], rounds: int) -> np.ndarray:
    """The most likely label of each node after ``rounds`` of loopy belief propagation."""
    if not edges:
        return scores.argmax(axis=1)
    source = np.array([e[0] for e in edges] + [e[1] for e in edges])
    target = np.array([e[1] for e in edges] + [e[0] for e in edges])
    gain = np.expm1([e[2] for e in edges] * 2)[:, None]
    back = np.roll(np.arange(len(source)), len(edges))  # the message the other way
    messages = np.zeros((len(source), scores.shape[1]))
    for _ in range(rounds):
        belief = scores.copy()
        np.add.at(belief, target, messages)
        cavity = belief[source] - messages[back]
        weight = np.exp(cavity - cavity.max(axis=1, keepdims=True))
        messages = np.log(weight.sum(axis=1, keepdims=True) + gain * weight)
        messages -= messages.max(axis=1, keepdims=True)
    belief = scores.copy()
    np.add.at(belief, target, messages)
    return belief.argmax(axis=1)


def fit(docs: DataFrame, rows: int = SAMPLE_ROWS) -> Field:
    """Learn the preferences of token shapes from the pattern matches in about ``rows`` documents."""

    def count(batch: pa.RecordBatch) -> dict[str, object]:
        counts: Counter = Counter()
        for text in texts_of(batch):
            spans = pattern_spans(text)
            counts.update((shape_of(text[start:end]), KINDS.index(kind)) for start, end, kind in spans)
            counts.update((shape_of(text[start:end]), -1) for start, end in other_tokens(text, spans))
        return {"shape": [k[0] for k in counts], "kind": [k[1] for k in counts], "n": list(counts.values())}

    counted = map_batches(sampled(docs.select("doc_id", "text"), "doc_id", rows), count, "shape string, kind int, n long")
    totals = counted.groupBy("shape").pivot("kind", [-1, *range(len(KINDS))]).agg(F.sum("n")).where(
        " or ".join(f"`{kind}` > 0" for kind in range(len(KINDS)))
    )
    return Field({row[0]: [float(np.log((n or 0) + 0.1) - np.log((row[1] or 0) + 1.0)) for n in row[2:]] for row in totals.collect()})


def found(docs: DataFrame, model: Field) -> DataFrame:
    """``doc_id, spans`` for every row; a span has ``kind, start, end`` in code points, ``end`` exclusive.

    Null texts count as empty and have no spans. Repeated rows get the same result.
    """

    def convert(batch: pa.RecordBatch) -> dict[str, object]:
        out = []
        for text in texts_of(batch):
            spans = pattern_spans(text)
            out.append([{"kind": k, "start": a, "end": b} for a, b, k in sorted([*spans, *linked_spans(text, spans, model)], key=place)])
        return {"doc_id": batch.column("doc_id"), "spans": out}

    return map_batches(docs.select("doc_id", "text"), convert, "doc_id long, spans array<struct<kind: string, start: int, end: int>>")


def place(span: Span) -> tuple[int, int]:
    """Spans stand by start, then in the order of ``KINDS``, added ones last."""
    return span[0], KINDS.index(span[2]) if span[2] in KINDS else len(KINDS)


def of_kind(*kinds: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"].isin(*kinds)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by kind, and all spans.

    Counts and ``base_sha256`` cover the fixed patterns; ``spans`` also holds what the random field adds.
    """
    docs = read_table(spark, root, "documents")
    result = found(docs, fit(docs))
    listed = F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    base = F.filter("spans", of_kind(*KINDS))
    return result.select(
        "doc_id",
        *[F.size(F.filter("spans", of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(
            F.array_join(F.transform(base, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",").cast("binary"), 256
        ).alias("base_sha256"),
        F.array_join(listed, ",").alias("spans"),
    )
