"""Values computed once per distinct string and looked up for whole batches of texts.

Texts repeat their words, so work that depends on one word alone is done once
per distinct word and worker. A memo holds a bounded number of words. Beyond it
the memo starts anew, which costs time but changes no result; a ``RunMemo`` then
keeps the words that came up most often. It works out new words a part at a
time, because what a tokenizer returns for a word is many times the size of its
ids.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable, Sequence

import numpy as np

WORDS = 150_000
RUN_WORDS = 400_000
PART_WORDS = 4_096


class Places(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        place = self[key] = len(self)
        self.new.append(key)
        return place


class Memo:
    """``compute`` gives an array with one row for each of the strings it gets."""

    def __init__(self, compute: Callable[[list[str]], np.ndarray], limit: int = WORDS) -> None:
        self.compute, self.limit = compute, limit
        self.places, self.rows = Places(), None

    def __call__(self, words: Sequence[str]) -> np.ndarray:
        if len(self.places) > self.limit:
            self.places, self.rows = Places(), None
        found = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        if self.places.new:
            new, self.places.new = self.places.new, []
            rows = self.compute(new)
            self.rows = rows if self.rows is None else np.concatenate([self.rows, rows])
        return self.rows[found] if len(found) else np.zeros((0, *self.compute([]).shape[1:]))


class RunMemo:
    """As ``Memo``, for a run of integers of any length per string.

    Both ``compute`` and the memo return the runs joined end to end, and the
    length of each.
    """

    def __init__(self, compute: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = RUN_WORDS) -> None:
        self.compute, self.limit = compute, limit
        self.places, self.uses = Places(), np.zeros(0, np.int64)
        self.values, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def forget(self) -> None:
        """Drop the words used only once, and of the others the less used ones until half of the memo is free."""
        uses = np.sort(self.uses)[::-1]
        least = max(2, int(uses[self.limit // 2]) + 1)
        keep = np.flatnonzero(self.uses >= least)
        words, places = list(self.places), Places()
        for word in map(words.__getitem__, keep.tolist()):
            places[word] = len(places)
        self.values, lengths = self.runs(keep)
        self.starts = np.concatenate([[0], np.cumsum(lengths)])
        # Halved, so that words which stopped coming up go at last.
        self.places, self.uses = places, self.uses[keep] // 2

    def runs(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The runs at the places ``found`` end to end, and the length of each."""
        lengths = self.starts[found + 1] - self.starts[found]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.values[np.repeat(self.starts[found] - ends + lengths, lengths) + np.arange(total)], lengths

    def __call__(self, words: Sequence[str], order: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The runs of ``words``, or of the words at the places ``order``, if given."""
        if len(self.places) > self.limit:
            self.forget()
        found = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        if self.places.new:
            new, self.places.new = self.places.new, []
            parts = [self.compute(new[at : at + PART_WORDS]) for at in range(0, len(new), PART_WORDS)]
            self.values = np.concatenate([self.values, *(joined for joined, _ in parts)])
            sizes = np.concatenate([lengths for _, lengths in parts])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        found = found if order is None else found[order]
        uses = np.bincount(found, minlength=len(self.places))
        uses[: len(self.uses)] += self.uses
        self.uses = uses
        return self.runs(found)


def joined_runs(runs: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of integers end to end, and the length of each."""
    sizes = np.fromiter(map(len, runs), np.int64, len(runs))
    return np.fromiter((value for run in runs for value in run), np.int32, int(sizes.sum())), sizes


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over consecutive groups of ``counts`` rows; an empty group gives 0."""
    running = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    ends = np.cumsum(counts)
    return running[ends] - running[ends - counts]


KEPT: dict[Hashable, object] = {}


def kept(key: Hashable, make: Callable[[], object]) -> object:
    """What ``make`` returns, made once per worker for ``key``; only the latest key is kept.

    Workers outlive a job, so the former value is freed before the next is
    made. It may refer to itself, which only the collector then finds.
    """
    if key not in KEPT:
        KEPT.clear()
        gc.collect()
        KEPT[key] = make()
    return KEPT[key]
