"""The tree of conversation beginnings: which first turns conversations share, and what sharing saves.

Conversations are sorted by their turns and cut into blocks, and each block is put into a z-fast trie.
Such a trie keeps one node per stretch of turns without a branch, hashed under the beginning of that
stretch whose length is the *fattest* number in it, the one divisible by the highest power of two.  A
fat binary search over those lengths finds where a conversation leaves the trie in a few look-ups,
however long it is.  At the end each stretch is written out as one row per turn.

A beginning that a block shares with another block is one of its first or its last conversation.  Only
these few rows are totalled over blocks; all others are final where they are made.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chordstats.llm.common import stored
from chordstats.operators.joins import checked_join

#: Turns of the conversations that one trie holds; a longer conversation has a trie of its own.
BLOCK_TURNS = 200_000
#: Beginnings shared by blocks are broadcast up to this number.
SHARED_ROWS = 500_000

ROOT = bytes(16)
WORD = r"[^\x20\x09-\x0D]+"


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return high & -(1 << (low ^ high).bit_length() - 1)


class _Node:
    """Beginnings of ``top + 1`` to ``bottom`` turns without a branch between them.

    ``path`` holds the digest of every beginning of a conversation that runs through the node, and
    ``words`` the number of words up to there.
    """

    __slots__ = ("parent", "top", "bottom", "path", "words", "children", "ends", "count", "least", "leaves", "saved")

    def __init__(self, parent: _Node | None, top: int, bottom: int, path: list[bytes], words: list[int]):
        self.parent, self.top, self.bottom, self.path, self.words = parent, top, bottom, path, words
        self.children: dict[bytes, _Node] = {}
        self.ends: list[int] = []

    def handle(self) -> bytes:
        return self.path[fattest(self.top, self.bottom)]

    def total(self) -> None:
        """Sum up what lies below; the children come first."""
        below = self.children.values()
        self.count = len(self.ends) + sum(child.count for child in below)
        self.least = min([*self.ends[:1], *[child.least for child in below]])
        self.leaves = sum(child.leaves for child in below) or 1
        self.saved = sum(child.saved_from(child.top + 1) for child in below)

    def saved_from(self, depth: int) -> int:
        """Words that need not be repeated if the turns from ``depth`` on are stored once."""
        before = self.words[depth - 1] if depth else 0
        return self.saved + (self.count - 1) * (self.words[self.bottom] - before)


class ZFastTrie:
    """Conversations as paths of digests, where a digest stands for all turns up to its place."""

    def __init__(self):
        self.root = _Node(None, -1, 0, [ROOT], [0])
        self.table: dict[bytes, _Node] = {}

    def deepest(self, path: list[bytes]) -> _Node:
        """The last node whose handle lies on ``path``, by fat binary search."""
        found, low, high = self.root, 0, len(path) - 1
        while low < high:
            middle = fattest(low, high)
            node = self.table.get(path[middle])
            if node is None:
                high = middle - 1
            else:
                found, low = node, node.bottom
        return found

    @staticmethod
    def _agreed(node: _Node, path: list[bytes]) -> int:
        """Up to how many turns ``path`` runs along the node."""
        low, high = node.top, min(node.bottom, len(path) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            if node.path[middle] == path[middle]:
                low = middle
            else:
                high = middle - 1
        return low

    def _split(self, node: _Node, depth: int) -> _Node:
        """Cut a node after ``depth`` turns; returns the upper part."""
        upper = _Node(node.parent, node.top, depth, node.path, node.words)
        del self.table[node.handle()]
        node.parent.children[node.path[node.top + 1]] = upper
        upper.children[node.path[depth + 1]] = node
        node.parent, node.top = upper, depth
        self.table[node.handle()], self.table[upper.handle()] = node, upper
        return upper

    def insert(self, path: list[bytes], words: list[int], ids: list[int]) -> None:
        """Add conversations with the same turns; ``path`` begins with ``ROOT``."""
        node = self.deepest(path)
        depth = self._agreed(node, path)
        if depth == node.bottom and depth + 1 < len(path) and path[depth + 1] in node.children:
            node = node.children[path[depth + 1]]
            depth = self._agreed(node, path)
        if depth < node.bottom:
            node = self._split(node, depth)
        if depth + 1 < len(path):
            leaf = _Node(node, depth, len(path) - 1, path, words)
            node.children[path[depth + 1]] = leaf
            self.table[leaf.handle()] = leaf
            node = leaf
        node.ends += ids

    def nodes(self) -> list[_Node]:
        """All nodes with their totals."""
        found = sorted([self.root, *self.table.values()], key=lambda node: -node.bottom)
        for node in found:
            node.total()
        return found


_ROWS = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("ends", pa.string()), ("first_end", pa.int64()),
    ("block", pa.int64()), ("first_path", pa.list_(pa.binary())), ("last_path", pa.list_(pa.binary())),
    ("last_words", pa.list_(pa.int64()))])
_SCHEMA = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
           "n_leaves long, saved_tokens long, ends_sha256 string, ends string, first_end long, block long, "
           "first_path array<binary>, last_path array<binary>, last_words array<long>")
_NO_ENDS = sha256(b"").hexdigest()


def _expanded(trie: ZFastTrie, border: set[bytes]) -> Iterator[tuple]:
    """One row per turn of each node.  Beginnings in ``border`` may go on in other blocks and are left open."""
    for node in trie.nodes():
        above = node.parent.least if node.parent else None
        for depth in range(max(0, node.top + 1), node.bottom + 1):
            here, parent = node.path[depth], node.path[depth - 1] if depth else None
            ends = ",".join(map(str, node.ends)) if depth == node.bottom and node.ends else None
            is_open = here in border
            yield (here if is_open else None, parent if parent in border else None, depth, node.least,
                   None if parent in border else above if depth == node.top + 1 else node.least,
                   node.count, len(node.children) if depth == node.bottom else 1, node.leaves, node.saved_from(depth),
                   None if is_open else sha256(ends.encode()).hexdigest() if ends else _NO_ENDS,
                   ends if is_open else None, node.ends[0] if is_open and ends else None)


def _block_rows(block: int, sequences: list[tuple[int, list[bytes], list[int]]]) -> Iterator[pa.RecordBatch]:
    """The rows of one trie, and one row with its first and last conversation."""
    trie, path, words, turns = ZFastTrie(), [ROOT], [0], []
    first, same = None, []
    for conv_id, next_turns, counts in sequences:
        if first is None or next_turns != turns:
            if same:
                trie.insert(path, words, same)
            path, words, turns, same = [ROOT], [0], next_turns, []
            for turn, count in zip(next_turns, counts, strict=True):
                path.append(blake2b(path[-1] + turn, digest_size=16).digest())
                words.append(words[-1] + count)
            first = first or path
        same.append(conv_id)
    trie.insert(path, words, same)
    rows = [row + (None,) * 4 for row in _expanded(trie, {*first, *path})]
    rows.append((None,) * 12 + (block, first, path, words))
    for start in range(0, len(rows), 50_000):
        columns = zip(*rows[start:start + 50_000], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, _ROWS, strict=True)],
                                         schema=_ROWS)


def _tries(batches: Iterable[pa.RecordBatch], block_turns: int) -> Iterator[pa.RecordBatch]:
    """Put sorted conversations ``conv_id, turns, words`` into one trie per block."""
    block, held, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if held and size + len(row[1]) + 1 > block_turns:
                yield from _block_rows(block, held)
                block, held, size = block + 1, [], 0
            held.append(row)
            size += len(row[1]) + 1
    if held:
        yield from _block_rows(block, held)


def _digests_of_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the joined ids of each node, whose sorted parts are read one after the other."""
    def finished():
        return pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [digest.hexdigest()]})

    node, digest = None, None
    for batch in batches:
        for here, ends in zip(batch.column("node").to_pylist(), batch.column("ends"), strict=True):
            if here != node:
                if node is not None:
                    yield finished()
                node, digest = here, sha256()
            else:
                digest.update(b",")
            digest.update(ends.as_buffer())
    if node is not None:
        yield finished()


_TOTALS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def _counted_twice(blocks: DataFrame) -> DataFrame:
    """What the totals of neighbouring blocks count twice, as changes to each beginning that they share."""
    # one row per block, so one task may look at each pair of neighbours
    pairs = blocks.withColumn("next_path", F.lead("first_path").over(Window.orderBy("block"))).where("next_path is not null")
    agreed = F.size(F.filter(F.zip_with("last_path", "next_path", lambda one, other: one.eqNullSafe(other)), lambda same: same))
    shared = pairs.withColumn("shared", agreed - 1).select(
        "shared", "last_path", "last_words", F.explode(F.sequence(F.lit(0), F.col("shared"))).alias("depth"))
    return shared.selectExpr(
        "last_path[depth] as node", "cast(null as binary) as parent", "cast(depth as long) as depth", "cast(null as long) as conv_id",
        "0L as n_convs", "if(depth < shared, -1L, 0L) as n_children", "if(size(last_path) = shared + 1, -1L, 0L) as n_leaves",
        "last_words[shared] - if(depth > 0, last_words[greatest(depth - 1, 0)], 0L) as saved_tokens",
        "cast(null as string) as ends_sha256")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Turns are ordered by ``turn``, null first, and then by content; null role or text counts as empty.
    ``conversations`` may name further ``conv_id`` without any turn; rows without an id are left out.

    ``conv_id`` is the smallest conversation with that beginning, ``depth`` its number of turns (0 for the
    root, which has no text) and ``parent_conv_id`` the ``conv_id`` of the beginning one turn shorter.
    ``n_convs`` counts the conversations, ``n_children`` the ways they go on, ``n_leaves`` the beginnings
    below without continuation, and ``saved_tokens`` the words that storing each turn below only once
    saves.  ``ends_sha256`` is a digest of the ids that end there, ascending and joined by commas.

    A conversation is held as a row of about 30 bytes per turn; its texts stay where they are.
    """
    content = F.concat(F.octet_length(F.coalesce("role", F.lit(""))).cast("string"), F.lit(":"),
                       F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    entry = F.struct(F.col("turn"), F.substring(F.unhex(F.sha2(content, 256)), 1, 16).alias("content"),
                     F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("words"))
    rows = turns.select(F.col("conv_id").cast("long"), entry.alias("entry"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    sequences = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    ordered = sequences.select("conv_id", F.col("entries.content").alias("turns"), F.col("entries.words").alias("words"))
    ordered = ordered.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    built = stored(ordered.mapInArrow(partial(_tries, block_turns=block_turns), _SCHEMA), "prefix_tries")

    is_open = built.where("node is not null")
    ends = is_open.where("ends is not null").select("node", "first_end", "ends").repartition("node").sortWithinPartitions("node", "first_end")
    digests = ends.mapInArrow(_digests_of_ends, "node binary, ends_sha256 string")
    columns = ["node", "parent", "depth", "conv_id", *_TOTALS, "ends_sha256"]
    parts = is_open.select(columns).unionByName(_counted_twice(built.where("block is not null"))).unionByName(
        digests, allowMissingColumns=True)
    shared = stored(parts.groupBy("node").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(name).alias(name) for name in _TOTALS], F.coalesce(F.max("ends_sha256"), F.lit(_NO_ENDS)).alias("ends_sha256")),
        "shared_prefixes")

    final = built.where("node is null and block is null")
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    below = final.where("parent is not null").drop("parent_conv_id").unionByName(shared, allowMissingColumns=True)
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    placed = checked_join(below, above, "parent", "left", max_broadcast_rows=SHARED_ROWS)
    return final.where("parent is null").select(result).unionByName(placed.select(result))
