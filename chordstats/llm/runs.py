"""Periodic runs of words: stretches that repeat one phrase at least four times in a row.

The suffixes of a batch of texts are sorted by doubling prefixes, and the tree of intervals with
common prefixes is walked from the bottom up.  Where two parts of an interval meet, a suffix of one
and a suffix of the other share exactly the interval's prefix, and if the words to their left differ
too, the pair can be extended to neither side.  A pair that starts fewer words apart than a third of
its common prefix is then a whole run: its distance is the period, and the run reaches from the first
start to the end of the second prefix.

Each interval lists the starts of its suffixes in text order.  The two starts of a run are always
neighbours in that order, so a start meets its neighbours only, and those of its own left word are
passed over.  The shorter list joins the longer one, which keeps the work at n log n.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chordstats.llm.common import binary_rows

LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Words whose suffixes are sorted together; a longer text is sorted by itself.
BATCH_WORDS = 1_000_000
#: Starts in one block of an interval's list.
BLOCK = 1024


def _sorted_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in order, and their ranks by their first 1, 2, 4, ... symbols.

    Only suffixes that still tie with another one are sorted again.  The last symbol must be unique.
    """
    suffixes = np.argsort(symbols, kind="stable")
    ordered = symbols[suffixes]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    place = np.arange(len(symbols))
    ranks = np.empty(len(symbols), np.int64)
    ranks[suffixes] = np.maximum.accumulate(np.where(new, place, 0))
    levels, width = [ranks.astype(np.int32)], 1
    tied = place[~(new & np.append(new[1:], True))]
    while len(tied):
        starts = suffixes[tied]
        keys = ranks[starts] * len(symbols) + ranks[starts + width]
        order = np.argsort(keys, kind="stable")
        starts, keys = starts[order], keys[order]
        suffixes[tied] = starts
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        ranks[starts] = np.maximum.accumulate(np.where(new, tied, 0))
        levels.append(ranks.astype(np.int32))
        tied = tied[~(new & np.append(new[1:], True))]
        width *= 2
    return suffixes, levels


def _common_prefixes(first: np.ndarray, second: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """How many symbols each pair of suffixes shares, from their ranks by widening prefixes."""
    shared = np.zeros(len(first), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        ranks = levels[level]
        shared += (ranks[first + shared] == ranks[second + shared]).astype(np.int64) << level
    return shared


class _Starts:
    """Starts of suffixes in text order, in blocks so that a very long list takes new ones quickly."""

    __slots__ = ("blocks", "size")

    def __init__(self, start: int):
        self.blocks, self.size = [[start]], 1

    def __iter__(self) -> Iterator[int]:
        for block in self.blocks:
            yield from block

    def _block(self, start: int) -> int:
        return max(0, bisect_left(self.blocks, start + 1, key=lambda block: block[0]) - 1) if len(self.blocks) > 1 else 0

    def around(self, start: int) -> tuple[int | None, int | None]:
        """The nearest listed starts before and after ``start``."""
        at = self._block(start)
        block = self.blocks[at]
        place = bisect_left(block, start)
        before = block[place - 1] if place else None
        if place < len(block):
            return before, block[place]
        return before, self.blocks[at + 1][0] if at + 1 < len(self.blocks) else None

    def add(self, start: int) -> None:
        at = self._block(start)
        block = self.blocks[at]
        insort(block, start)
        self.size += 1
        if len(block) > BLOCK:
            self.blocks[at:at + 1] = [block[:BLOCK // 2], block[BLOCK // 2:]]


def find_runs(symbols: np.ndarray, least_words: int = LEAST_WORDS,
              least_periods: int = LEAST_PERIODS) -> dict[tuple[int, int], int]:
    """Every run of a text of symbols as ``(start, length): period``.

    A run has at least ``least_words`` symbols and ``least_periods`` (two or more) of its shortest
    period.  The text begins and ends with a symbol that occurs nowhere else.
    """
    more = least_periods - 1
    least_shared = min(max(least_words - period, more * period) for period in range(1, least_words + 1))
    suffixes, levels = _sorted_suffixes(symbols)
    shared = np.zeros(len(suffixes), np.int64)
    ranks = levels[min(len(levels), least_shared.bit_length()) - 1][suffixes]
    near = np.flatnonzero(ranks[1:] == ranks[:-1]) + 1
    shared[near] = _common_prefixes(suffixes[near - 1], suffixes[near], levels)
    deep = np.flatnonzero(shared >= least_shared)
    runs: dict[tuple[int, int], int] = {}

    def pair(first: int | None, second: int | None, prefix: int) -> None:
        if first is not None and second is not None:
            period = second - first
            if least_words - prefix <= period <= prefix // more and symbols[first - 1] != symbols[second - 1]:
                run = (first, prefix + period)
                runs[run] = min(period, runs.get(run, period))

    def joined(one: _Starts, other: _Starts, prefix: int) -> _Starts:
        if one.size < other.size:
            one, other = other, one
        for start in other:
            before, after = one.around(start)
            pair(before, start, prefix)
            pair(start, after, prefix)
        for start in other:
            one.add(start)
        return one

    intervals: list[tuple[int, _Starts]] = []  # open intervals: length of the common prefix, starts so far
    last, child = -1, None
    for place, prefix, start, previous in zip(deep.tolist(), shared[deep].tolist(), suffixes[deep].tolist(),
                                              suffixes[deep - 1].tolist(), strict=True):
        if place != last + 1:  # the suffix before this one shares too little with its neighbours
            while intervals:
                longer, starts = intervals.pop()
                child = joined(starts, child, longer)
            child = _Starts(previous)
        while intervals and intervals[-1][0] >= prefix:
            longer, starts = intervals.pop()
            child = joined(starts, child, longer)
        intervals.append((prefix, child))
        last, child = place, _Starts(start)
    while intervals:
        longer, starts = intervals.pop()
        child = joined(starts, child, longer)
    return runs


def _summary(words: list[bytes], runs: list[tuple[int, int, int]]) -> tuple:
    """Number of runs, the longest one, and digests of the runs and of the text without repetitions."""
    if not runs:
        return 0, None, None, None, None, sha256(b"").hexdigest(), sha256(b" ".join(words)).hexdigest()
    repeats = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        repeats[start + period] += 1
        repeats[start + length] -= 1
    kept = np.flatnonzero(np.cumsum(repeats[:-1]) == 0).tolist()
    start, length, period = min(runs, key=lambda run: (-run[1], run[0], run[2]))
    listed = "".join(f"{start},{length},{period}\n" for start, length, period in sorted(runs, key=lambda run: (run[0], run[2])))
    return (len(runs), start, length, period, 1000 * length // period, sha256(listed.encode()).hexdigest(),
            sha256(b" ".join([words[i] for i in kept])).hexdigest())


def _batch_runs(texts: list[list[bytes]]) -> Iterator[tuple]:
    """The summary of each text of a batch, whose suffixes are sorted together."""
    ids = defaultdict(count().__next__)
    sizes = np.array([len(words) for words in texts])
    begins = np.concatenate([[0], np.cumsum(sizes + 1)]) + 1
    symbols = np.full(begins[-1], -1, np.int64)
    for row, (begin, words) in enumerate(zip(begins.tolist(), texts, strict=False)):
        # a word of one text never equals one of another, so no pair spans two of them
        symbols[begin:begin + len(words)] = np.fromiter(map(ids.__getitem__, words), np.int64, len(words)) + (row << 32)
    borders = np.flatnonzero(symbols < 0)
    symbols[borders] = -1 - np.arange(len(borders))
    found: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    for (start, length), period in find_runs(symbols).items():
        row = int(np.searchsorted(begins, start, side="right")) - 1
        found[row].append((start - int(begins[row]), length, period))
    for row, words in enumerate(texts):
        yield _summary(words, found.get(row, []))


_VALUES = pa.schema([("n_runs", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64()),
                     ("exponent_milli", pa.int64()), ("runs_sha256", pa.string()), ("collapsed_sha256", pa.string())])
_SCHEMA = ("doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
           "runs_sha256 string, collapsed_sha256 string")


def _summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def done(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        columns = zip(*_batch_runs(texts), strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), *[pa.array(column, field.type) for column, field in zip(columns, _VALUES, strict=True)]],
            ["doc_id", *_VALUES.names])

    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.column(0).to_pylist(), binary_rows(batch.column(1)), strict=True):
            words = [] if text is None else text.to_pybytes().split()
            if texts and size + len(words) > BATCH_WORDS:
                yield done(ids, texts)
                ids, texts, size = [], [], 0
            ids.append(doc_id)
            texts.append(words)
            size += len(words)
        if texts:
            yield done(ids, texts)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """The periodic runs of every document's words, one row per row of ``documents``.

    ``n_runs`` counts them; ``start, length, period, exponent_milli`` describe the longest one (null
    without any), and ``runs_sha256`` is a digest of all, as lines ``start,length,period``.
    ``collapsed_sha256`` is a digest of the text with every run cut down to its first period.  Words are
    separated by ASCII white space; null text has none.  A text is taken whole, in one task.
    """
    texts = documents.selectExpr("cast(doc_id as long) as doc_id", "cast(text as binary) as text")
    return texts.mapInArrow(_summaries, _SCHEMA)
