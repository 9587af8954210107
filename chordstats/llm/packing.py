"""Packing of documents into training sequences of several permitted lengths.

Each task packs the documents of its own partition, so nothing is shuffled.  Pieces are placed
longest first into the open sequence with the least room that still takes them.  If none does, a
new sequence is opened: for every permitted length it is tried how well the pieces still to come
would fill it, and the length with the least cost per token wins.  At the end every sequence
shrinks to the smallest permitted length that holds its contents.

Tokens are the bytes of the text in UTF-8.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chordstats.llm.common import binary_rows, table

LENGTHS = (1024, 2048, 4096, 8192)
#: Cost of a sequence: its tokens, attention that grows with the square, and a fixed part.
ATTENTION_TOKENS = 65_536
FIXED_COST = 16
#: Tokens and pieces packed together in a task's memory.
BLOCK_TOKENS = 32 << 20
BLOCK_PIECES = 100_000

SEQUENCES = "sequence_id long, capacity long, tokens binary, doc_ids array<long>, starts array<long>, positions array<long>"


def sequence_cost(length: int) -> float:
    return length + length * length / ATTENTION_TOKENS + FIXED_COST


class _Waiting:
    """Pieces still to be placed, by size."""

    def __init__(self, sizes: np.ndarray):
        self.count = np.bincount(sizes).tolist()
        self.sizes = sum(1 << size for size, count in enumerate(self.count) if size and count)

    def take(self, size: int) -> None:
        self.count[size] -= 1
        if size and not self.count[size]:
            self.sizes ^= 1 << size

    def filling(self, room: int) -> int:
        """Tokens that get into ``room`` if the longest waiting piece that fits is put in again and again."""
        free, sizes = room, self.sizes
        while fitting := sizes & ((2 << free) - 1):
            size = fitting.bit_length() - 1
            free -= size * min(self.count[size], free // size)
            sizes = fitting ^ (1 << size)
        return room - free


def pack_lengths(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, ...]:
    """Place pieces of at most the largest length; returns each one's sequence, position and capacity."""
    lengths = tuple(sorted(lengths))
    waiting = _Waiting(sizes)

    def cost_per_token(length: int, size: int) -> float:
        used = size + waiting.filling(length - size)
        return sequence_cost(lengths[bisect_left(lengths, used)]) / max(used, 1)

    sequence, position = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while an open sequence has room for exactly r tokens
    filled: list[int] = []
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        waiting.take(size)
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            place = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room = min(lengths[bisect_left(lengths, size):], key=lambda length: (cost_per_token(length, size), length))
            place = len(filled)
            filled.append(0)
        sequence[i], position[i] = place, filled[place]
        filled[place] += size
        room -= size
        by_room.setdefault(room, []).append(place)
        rooms |= 1 << room
    shrunk = np.array([lengths[bisect_left(lengths, used)] for used in filled], np.int64)
    return sequence, position, shrunk[sequence]


def _sequences(pieces: list[tuple], first: int, lengths: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    """The sequences made of ``pieces`` (``doc_id, start, tokens``), numbered from ``first``."""
    sequence, position, capacity = pack_lengths(np.array([len(tokens) for *_, tokens in pieces], np.int64), lengths)
    # a piece without tokens shares its position with the next one and comes before it
    order = np.lexsort((np.array([len(tokens) for *_, tokens in pieces]), position, sequence))
    borders = np.flatnonzero(np.diff(sequence[order])) + 1
    members = np.split(order, borders)
    for begin in range(0, len(members), 1000):
        part = members[begin:begin + 1000]
        yield pa.RecordBatch.from_arrays([
            pa.array([first + begin + i for i in range(len(part))], pa.int64()),
            pa.array([int(capacity[own[0]]) for own in part], pa.int64()),
            pa.array([b"".join([pieces[i][2] for i in own]) for own in part], pa.binary()),
            pa.array([[pieces[i][0] for i in own] for own in part], pa.list_(pa.int64())),
            pa.array([[pieces[i][1] for i in own] for own in part], pa.list_(pa.int64())),
            pa.array([position[own] for own in part], pa.list_(pa.int64()))],
            ["sequence_id", "capacity", "tokens", "doc_ids", "starts", "positions"])


def pack_documents(documents: DataFrame, lengths: tuple[int, ...] = LENGTHS, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Training sequences that hold every token of every document, one row each.

    ``tokens`` is filled up to at most ``capacity``.  It consists of pieces of documents: piece i is from
    document ``doc_ids[i]``, whose tokens it continues from ``starts[i]`` on, and reaches in ``tokens`` from
    ``positions[i]`` to the next position or the end.  A document longer than the largest length is cut into
    pieces of that length.  A null or empty text has one piece without tokens.
    """
    longest = max(lengths)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, pieces, held = TaskContext.get().partitionId() << 33, [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), binary_rows(batch.column(1)), strict=True):
                tokens = memoryview(text or b"")
                for start in range(0, max(len(tokens), 1), longest):
                    pieces.append((doc_id, start, tokens[start:start + longest]))
                    held += len(pieces[-1][2])
                    if held >= BLOCK_TOKENS or len(pieces) >= block_pieces:
                        yield from _sequences(pieces, first, lengths)
                        first, pieces, held = first + len(pieces), [], 0
        if pieces:
            yield from _sequences(pieces, first, lengths)

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(pack, SEQUENCES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(table(spark, data_dir, "documents"))
