"""Documents that contain passages of a benchmark, up to a share of changed words.

A random walk over a window's words embeds edit distance into Hamming distance: each step
writes the current word and, by a coin that the word and the step decide, moves on or stays.
Windows that agree on a few sampled steps fall into one bucket.  Several walks with other coins
and samples bring the recall up.  A window begins at every word of the corpus, and its walk ends
as soon as its samples so far match no benchmark item.  Short items leave a walk too little room;
they are cut into one part more than words may change, so that one part is always left whole, and
a walk that never stays on a word finds it.  Every candidate is checked by its exact edit distance,
in words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chordstats.llm.common import stored, table

WALKS = 6
STEPS = 14
SAMPLES = 7
#: Share of an item's words that may be inserted, dropped or changed.
MAX_CHANGED = 0.2
#: Items with fewer words are found by their parts.
LONG_ITEM = 20
#: Benchmark items searched for in one pass over the documents.
ITEMS_PER_PASS = 20_000
TEXT_BLOCK = 1 << 19
WINDOW_BLOCK = 1 << 17
FILTER_BITS = 18

#: Scripts written without blanks between words; each of their characters counts as a word.
_UNSPACED = "".join(rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_LETTERS = np.array([code if code >= 128 or chr(code).isalnum() else 0 for code in range(256)], np.uint8)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def _spaced(column: str):
    """Text as lower-case UTF-8 with its words apart: blanks for punctuation beyond ASCII and around unspaced characters."""
    text = F.lower(column)
    apart = F.regexp_replace(text, rf"([{_UNSPACED}])|[^\x00-\x7F\p{{L}}\p{{M}}\p{{N}}]", " $1 ")
    return F.when(F.octet_length(text) == F.length(text), text).otherwise(apart).cast("binary")


class _Words:
    """Turns the bytes of ``_spaced`` text into one 32-bit number per word; other ASCII than letters and digits separates."""

    def __init__(self):
        self.up = _powers(_BASE, TEXT_BLOCK + 1)
        self.down = _powers(pow(_BASE, -1, 1 << 64), TEXT_BLOCK + 1)

    def numbers(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of a buffer, and where each word starts."""
        words, places, start = [], [], 0
        while start < len(data):
            letters = _LETTERS[data[start:start + TEXT_BLOCK]]
            if start + TEXT_BLOCK < len(data):
                breaks = np.flatnonzero(letters[-4096:] == 0)
                if len(breaks):
                    letters = letters[:len(letters) - min(4096, len(letters)) + breaks[-1] + 1]
            inside = np.zeros(len(letters) + 2, bool)
            inside[1:-1] = letters != 0
            edges = np.flatnonzero(inside[1:] != inside[:-1])
            first, last = edges[::2], edges[1::2]
            sums = np.zeros(len(letters) + 1, np.uint64)
            np.cumsum(letters * self.up[:len(letters)], out=sums[1:])
            value = (sums[last] - sums[first]) * self.down[first]
            value ^= value >> np.uint64(32)
            words.append(((value * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)).astype(np.uint32))
            places.append(first + start)
            start += len(letters)
        if not words:
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        return np.concatenate(words), np.concatenate(places)


def _mixed(key: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (key ^ word) * np.uint64(0x9FB21C651E98DF25) + (key >> np.uint64(29))


@dataclass
class _Walk:
    """Coins and sampled steps of one walk, with the benchmark's windows in its buckets."""

    coins: np.ndarray
    sampled: tuple[int, ...]
    #: The top bit is set where the walk moves on whatever the coins say.
    moves: np.uint32
    filters: list[np.ndarray]
    keys: np.ndarray | None = None
    items: np.ndarray | None = None
    offsets: np.ndarray | None = None

    @classmethod
    def random(cls, rng: np.random.Generator) -> _Walk:
        sampled = tuple(np.sort(rng.choice(STEPS, SAMPLES, replace=False)).tolist())
        return cls(rng.integers(0, 1 << 32, STEPS, dtype=np.uint32) | np.uint32(1), sampled, np.uint32(0), _filters(SAMPLES))

    @classmethod
    def straight(cls, steps: int) -> _Walk:
        return cls(np.zeros(steps, np.uint32), tuple(range(steps)), np.uint32(1 << 31), _filters(steps))

    def follow(self, words: np.ndarray, at: np.ndarray, filtered: bool):
        """Windows still in the race of those that start at ``at``, their bucket keys, and where their walks end."""
        window, key, level = np.arange(len(at)), np.zeros(len(at), np.uint64), 0
        for step in range(self.sampled[-1] + 1):
            if step:
                at = at + ((word * self.coins[step - 1] | self.moves) >> np.uint32(31))
            word = words.take(at, mode="clip")
            if step == self.sampled[level]:
                key = _mixed(key, word.astype(np.uint64))
                place = (key >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                if filtered:
                    alive = self.filters[level][place]
                    window, key, at, word = window[alive], key[alive], at[alive], word[alive]
                else:
                    self.filters[level][place] = True
                level += 1
        return window, key, at

    def fill(self, words: np.ndarray, begins: np.ndarray, ends: np.ndarray, items: np.ndarray, offsets: np.ndarray) -> None:
        """Put items into the buckets from the given offsets, as far as the walk stays inside the item."""
        _, key, last = self.follow(words, begins[items] + offsets, filtered=False)
        inside = np.flatnonzero(last < ends[items])
        order = inside[np.argsort(key[inside], kind="stable")]
        self.keys, self.items, self.offsets = key[order], items[order], offsets[order]


def _filters(count: int) -> list[np.ndarray]:
    return [np.zeros(1 << FILTER_BITS, bool) for _ in range(count)]


class BenchmarkIndex:
    """Buckets of all windows of a set of benchmark items."""

    def __init__(self, items: list[tuple[int, bytes]], max_changed: float = MAX_CHANGED, walks: int = WALKS, seed: int = 11):
        reader, rng = _Words(), np.random.default_rng(seed)
        read = [(item, reader.numbers(np.frombuffer(text, np.uint8))[0]) for item, text in items]
        read = [(item, words) for item, words in read if len(words)]
        self.ids = [item for item, _ in read]
        self.words = [words for _, words in read]
        self.distinct = [set(words.tolist()) for words in self.words]
        self.sizes = np.array([len(words) for words in self.words], np.int64)
        self.allowed = np.array([int(max_changed * len(words)) for words in self.words], np.int64)
        self.walks = []
        joined = np.concatenate([*self.words, np.zeros(1, np.uint32)])
        ends = np.cumsum(self.sizes)
        starts = {}  # of each kind of walk: item and offset
        for item, (size, allowed) in enumerate(zip(self.sizes.tolist(), self.allowed.tolist(), strict=True)):
            if size >= LONG_ITEM:
                starts.setdefault(0, []).extend((item, offset) for offset in range(size))
            else:
                parts = allowed + 1
                starts.setdefault(size // parts, []).extend((item, part * size // parts) for part in range(parts))
        for steps, entries in starts.items():
            owner, offset = np.array(entries, np.int64).T
            for walk in [_Walk.straight(steps)] if steps else [_Walk.random(rng) for _ in range(walks)]:
                walk.fill(joined, ends - self.sizes, ends, owner, offset)
                self.walks.append(walk)

    def candidates(self, words: np.ndarray, ends: np.ndarray):
        """Yield distinct rows ``where an item may begin, item, document`` for the shared buckets, a stretch of words at a time."""
        for first in range(0, len(words), WINDOW_BLOCK):
            at, found = np.arange(first, min(first + WINDOW_BLOCK, len(words))), []
            for walk in self.walks:
                window, key, _ = walk.follow(words, at, filtered=True)
                low, high = (np.searchsorted(walk.keys, key, side) for side in ("left", "right"))
                count = high - low
                entry = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                place = np.repeat(window, count) + first
                found.append(np.stack([place - walk.offsets[entry], walk.items[entry], np.searchsorted(ends, place, "right")], 1))
            if found:
                yield np.unique(np.concatenate(found), axis=0)

    def matches(self, words: np.ndarray, ends: np.ndarray):
        """Yield ``document, item, distance`` for each item found in each document.

        ``ends`` holds where each document's words end.  The distance is that of the best
        alignment near the first candidate that passes.
        """
        found, begins = set(), np.append(0, ends[:-1])
        for rows in self.candidates(words, ends):
            begin, item, document = rows.T
            low = np.maximum(begin - self.allowed[item], begins[document])
            high = np.minimum(begin + self.sizes[item] + self.allowed[item], ends[document])
            distance = self._distances(words, item, low, high)
            for row in np.flatnonzero(distance <= self.allowed[item]).tolist():
                pair = int(document[row]), int(item[row])
                if pair not in found:
                    found.add(pair)
                    yield *pair, int(distance[row])

    def _distances(self, words: np.ndarray, items: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Distance of each item to the words from ``low`` to ``high``, or its size if that is surely too far."""
        sizes = self.sizes[items]
        distance = sizes.copy()
        for row in np.flatnonzero(sizes >= LONG_ITEM).tolist():
            item, near = items[row], words[low[row]:high[row]]
            # Each missing word costs at least one edit.
            if len(self.distinct[item].difference(near.tolist())) <= self.allowed[item]:
                distance[row] = substring_distance(self.words[item], near)
        for size in np.unique(sizes[sizes < LONG_ITEM]).tolist():
            same = np.flatnonzero(sizes == size)
            for rows in np.array_split(same, len(same) // 8192 + 1):
                places = low[rows, None] + np.arange(size + 2 * self.allowed[items[rows[0]]])
                near = np.where(places < high[rows, None], words.take(places, mode="clip").astype(np.int64), -1)
                distance[rows] = substring_distance(np.stack([self.words[item] for item in items[rows]]), near)
        return distance


def substring_distance(needle: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Fewest words to insert, drop or change to turn ``needle`` into some stretch of ``text``.

    Both may have a leading axis, for as many pairs at once.
    """
    places = np.arange(text.shape[-1] + 1)
    row = np.zeros((*text.shape[:-1], len(places)), np.int64)
    for i in range(needle.shape[-1]):
        new = row + 1
        new[..., 1:] = np.minimum(new[..., 1:], row[..., :-1] + (text != needle[..., i, None]))
        new[..., 0] = i + 1
        row = np.minimum.accumulate(new - places, axis=-1) + places
    return row.min(axis=-1)


def _search(index: BenchmarkIndex):
    """Items found in each text of an Arrow column, as a list of ``row, item, distance``."""
    reader = _Words()

    def search(texts):
        words, ends, total = [], [], 0
        for text in texts:
            buffer = text.as_buffer() if text.is_valid else b""
            found = reader.numbers(np.frombuffer(buffer, np.uint8))[0]
            total += len(found)
            words.append(found)
            ends.append(total)
        return list(index.matches(np.concatenate(words), np.array(ends))) if total else []

    return search


def _blocks(benchmark: DataFrame, items_per_pass: int) -> Iterator[list[tuple[int, bytes]]]:
    """The benchmark's items in blocks, one read at a time; a benchmark without items is one empty block."""
    block = []
    for row in benchmark.where("text is not null").select("item_id", _spaced("text").alias("text")).toLocalIterator():
        if len(block) == items_per_pass:
            yield block
            block = []
        block.append((row["item_id"], row["text"]))
    yield block


def find_leaks(documents: DataFrame, benchmark: DataFrame, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """``doc_id, item_id, changed_words, item_words`` for every benchmark item found in a document.

    Letter case and everything but letters and digits are ignored.  Documents without a match
    have no row; null texts match nothing.  Items of fewer than five words are only found unchanged.
    In scripts without blanks, such as Chinese or Thai, each character counts as a word.
    """
    def leaks(index):
        def run(batches):
            search = _search(index)
            for batch in batches:
                rows = search(batch.column(1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([row for row, _, _ in rows], pa.int64())),
                     pa.array([index.ids[item] for _, item, _ in rows], pa.int64()),
                     pa.array([distance for _, _, distance in rows], pa.int64()),
                     pa.array([len(index.words[item]) for _, item, _ in rows], pa.int64())],
                    ["doc_id", "item_id", "changed_words", "item_words"])
        return run

    texts = documents.select(F.col("doc_id").cast("long"), _spaced("text").alias("text"))
    schema = "doc_id long, item_id long, changed_words long, item_words long"
    found = []
    for block in _blocks(benchmark, items_per_pass):
        if found:  # written before the next index is built, so that only one is held
            found[-1] = stored(found[-1], "leaks")
        found.append(texts.mapInArrow(leaks(BenchmarkIndex(block)), schema))
    return reduce(DataFrame.union, found)


def drop_leaks(documents: DataFrame, benchmark: DataFrame, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """The documents without any benchmark item, with all their columns."""
    def is_clean(index):
        @F.arrow_udf("boolean")
        def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            search = _search(index)
            for texts in batches:
                keep = np.ones(len(texts), bool)
                keep[[row for row, _, _ in search(texts)]] = False
                yield pa.array(keep)
        return clean(_spaced("text"))

    for number, block in enumerate(_blocks(benchmark, items_per_pass)):
        if number:  # written before the next index is built, so that only one is held
            documents = stored(documents, "without_leaks")
        documents = documents.where(is_clean(BenchmarkIndex(block)))
    return documents


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that contain a benchmark item with at most a fifth of its words changed."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
