import random
import weakref

import numpy as np
import pytest

from murmur.llm.memo import PART_WORDS, RunMemo, joined_runs, kept


def letters(words):
    return joined_runs([[ord(c) for c in word] for word in words])


@pytest.mark.parametrize("limit", [1, 10, 10_000])
def test_runs_are_right_whatever_the_memo_forgets(limit):
    rng, memo = random.Random(limit), RunMemo(letters, limit)
    for _ in range(60):
        words = ["often"] * 3 + [str(int(rng.paretovariate(0.3)) % 500) for _ in range(rng.randrange(20))] + [""]
        values, lengths = memo(words)
        assert "".join(map(chr, values)) == "".join(words) and lengths.tolist() == [len(w) for w in words]
    assert len(memo.places) <= limit + 23


def test_frequent_words_are_computed_once():
    computed = []
    memo = RunMemo(lambda words: (computed.extend(words), letters(words))[1], 20)
    for turn in range(50):
        memo(["often", "often", *[f"{turn}-{i}" for i in range(8)]])
    assert computed.count("often") == 1


def test_no_words():
    values, lengths = RunMemo(letters)([])
    assert len(values) == len(lengths) == 0 and isinstance(values, np.ndarray)


def test_new_words_are_computed_in_parts():
    sizes = []
    memo = RunMemo(lambda words: (sizes.append(len(words)), letters(words))[1])
    words = [str(i) for i in range(2 * PART_WORDS + 1)]
    values, lengths = memo(words)
    assert "".join(map(chr, values)) == "".join(words) and lengths.tolist() == [len(w) for w in words]
    assert max(sizes) <= PART_WORDS and sum(sizes) == len(words)


def test_what_was_kept_is_freed_before_the_next_is_made():
    class Encoder:
        def __init__(self):
            self.memo = RunMemo(self.letters)

        def letters(self, words):
            return letters(words)

    former = weakref.ref(kept("former", Encoder))
    assert kept("former", Encoder) is former()
    assert kept("next", lambda: former() is None)
