"""Periodic runs against a search of every period."""

import random
from hashlib import sha256

import numpy as np

from chordstats.llm.runs import find_runs, periodic_runs


def all_runs(words, least_words=6, least_periods=4):
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        place = 0
        while place + period < len(words):
            start = place
            while place + period < len(words) and words[place] == words[place + period]:
                place += 1
            length = place + period - start
            if length >= max(least_words, least_periods * period):
                found.setdefault((start, length), period)
            place += place == start
    return found


def repetitive(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randrange(60))]
    if len(words) > 10 and rng.random() < 0.6:
        start, period = rng.randrange(len(words)), rng.randrange(1, 9)
        words[start:] = [words[min(start + i % period, len(words) - 1)] for i in range(len(words) - start)]
    return words


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(1)
    for _ in range(1500):
        words = repetitive(rng)
        found = find_runs(np.array([-1, *words, -2]))
        assert {(start - 1, length): period for (start, length), period in found.items()} == all_runs(words)


def test_a_very_long_run_is_found_whole():
    assert find_runs(np.array([-1] + [5] * 30_000 + [-2])) == {(1, 30_000): 1}


def test_documents(documents):
    rng = random.Random(2)
    texts = [" ".join(f"w{word}" for word in repetitive(rng)) for _ in range(60)]
    odd = [None, "", " \t\n", "ha ha  ha\nha ha ha", "ha ha  ha\nha ha ha", "a\x1cb a\x1cb"]
    rows = dict(enumerate(texts + odd))
    found = {row.doc_id: row for row in periodic_runs(documents(rows.items())).collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows.items():
        words, row = (text or "").encode().split(), found[doc_id]
        runs = sorted((start, length, period) for (start, length), period in all_runs(words).items())
        runs.sort(key=lambda run: (run[0], run[2]))
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.n_runs == len(runs)
        assert row.runs_sha256 == sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == sha256(b" ".join(w for i, w in enumerate(words) if i not in repeated)).hexdigest()
        longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None, None, None))
        assert (row.start, row.length, row.period) == longest
        assert row.exponent_milli == (1000 * longest[1] // longest[2] if runs else None)


def test_no_documents(documents):
    assert periodic_runs(documents([])).count() == 0
