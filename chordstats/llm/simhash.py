"""Near-duplicate documents by 64-bit SimHash fingerprints and an exact search over them.

Fingerprints are compared in tiles.  A tile holds the fingerprints whose four 16-bit parts have
the same population counts; two fingerprints that differ in ``r`` bits have counts that differ
by at most ``r`` in total, so only such tiles meet.  Within a task the numpy comparison cuts
the tiles once more by the counts of single bytes.  The search is exact: no candidate is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chordstats.llm.common import binary_rows, spanning_edges, stored, table
from chordstats.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Fingerprints of one tile that a task holds in memory; a larger tile is cut into slices.
TILE_ROWS = 50_000
#: Bytes of text whose words are held at once.
TEXT_BLOCK = 1 << 22
_SPACES = b" \t\n\r\x0b\x0c"


def _word_blocks(text, size: int):
    """Split lower-cased text into lists of words, a bounded stretch of text at a time."""
    view, start, rest = memoryview(text), 0, b""
    while start < len(view):
        piece = rest + bytes(view[start:start + size]).lower()
        start += size
        words = piece.split()
        rest = b""
        if start < len(view) and words and piece[-1] not in _SPACES:
            rest = words.pop()
        yield words
    if rest:
        yield [rest]


def fingerprint(text, words: int = SHINGLE_WORDS, block: int = TEXT_BLOCK) -> int:
    """SimHash of UTF-8 bytes: a bit is set if it is set in over half of the shingle hashes.

    Letters A-Z count as a-z and words are separated by ASCII white space.  A text with fewer
    words than a shingle has one shingle, the whole sequence; one without words gives 0.
    """
    digest = xxhash.xxh64_intdigest
    set_bits, total, carry = np.zeros(64, np.int64), 0, []
    for found in _word_blocks(text, block):
        carry += found
        grams = zip(*(carry[i:] for i in range(words)), strict=False)
        hashes = [digest(b" ".join(gram), HASH_SEED) for gram in grams]
        if hashes:
            data = np.array(hashes, np.uint64).view(np.uint8)
            set_bits += np.unpackbits(data, bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
            total += len(hashes)
            carry = carry[-(words - 1):] if words > 1 else []
    if not total:
        return digest(b" ".join(carry), HASH_SEED) if carry else 0
    return int(np.packbits(2 * set_bits > total, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, content, print`` of every document: a hash of the text, and its fingerprint as a signed long.

    Null text has the fingerprint of an empty one.
    """
    @F.arrow_udf("long")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            prints = [0 if text is None else fingerprint(text, words) for text in binary_rows(texts)]
            yield pa.array(np.array(prints, np.uint64).view(np.int64))

    return documents.select(F.col("doc_id").cast("long"), _content(), compute(F.col("text").cast("binary")).alias("print"))


def _content():
    """What tells rows with one id apart."""
    return F.xxhash64("text").alias("content")


def _byte_counts(prints: np.ndarray) -> np.ndarray:
    return np.bitwise_count(prints.view(np.uint8).reshape(-1, 8)).astype(np.int16)


def _blocks(prints: np.ndarray, rows: int):
    """Sort fingerprints by the population counts of their bytes and cut them into small blocks."""
    counts = _byte_counts(prints)
    order = np.lexsort(counts.T)
    prints, counts = prints[order], counts[order]
    starts = np.arange(0, len(prints), rows)
    return prints, starts, np.minimum.reduceat(counts, starts), np.maximum.reduceat(counts, starts)


def close_pairs(left: np.ndarray, right: np.ndarray, max_bits: int, rows: int = 512):
    """Yield arrays of fingerprints from ``left`` and ``right`` that differ in at most ``max_bits`` bits."""
    left, left_starts, left_low, left_high = _blocks(left, rows)
    right, right_starts, right_low, right_high = _blocks(right, rows)
    for start, low, high in zip(left_starts, left_low, left_high, strict=True):
        gap = np.maximum(np.maximum(right_low - high, low - right_high), 0).sum(1)
        tile = left[start:start + rows, None]
        for other in right_starts[gap <= max_bits]:
            facing = right[other:other + rows]
            a, b = np.nonzero(np.bitwise_count(tile ^ facing) <= max_bits)
            if len(a):
                yield tile[a, 0], facing[b]


def _compare(max_bits: int):
    """Compare the fingerprints at home in a tile slice with each other and with its visitors.

    Rows arrive sorted by slice, those at home first, so only they are held in memory.
    """
    def edges(home, others):
        found = list(close_pairs(home, others, max_bits))
        if found:
            node, root = spanning_edges(*(np.concatenate(side).view(np.int64) for side in zip(*found, strict=True)))
            if len(node):
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(root)], ["node", "root"])

    def compare(batches):
        current, waiting, home = None, [], None
        for batch in batches:
            tile, part, visits, prints = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            cuts = np.flatnonzero((np.diff(tile) != 0) | (np.diff(part) != 0) | (np.diff(visits) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(tile)], strict=True):
                if start == end:
                    continue
                key, rows = (tile[start], part[start]), prints[start:end].view(np.uint64)
                if key != current:
                    if waiting:
                        home = np.concatenate(waiting)
                        yield from edges(home, home)
                    current, waiting, home = key, [], None
                if not visits[start]:
                    waiting.append(rows.copy())
                    continue
                if waiting:
                    home, waiting = np.concatenate(waiting), []
                    yield from edges(home, home)
                if home is not None:
                    yield from edges(home, rows)
        if waiting:
            home = np.concatenate(waiting)
            yield from edges(home, home)

    return compare


def _tile_steps(max_bits: int) -> list[int]:
    """Differences to the tiles that come after a tile and lie within ``max_bits``."""
    span = range(-max_bits, max_bits + 1)
    steps = [s for s in product(span, repeat=4) if sum(map(abs, s)) <= max_bits and s > (0, 0, 0, 0)]
    return [((a * 64 + b) * 64 + c) * 64 + d for a, b, c, d in steps]


def linked_prints(prints: DataFrame, max_bits: int = MAX_BITS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links between distinct fingerprints within ``max_bits`` bits that connect all of them.

    ``prints`` has one long column of distinct values.  There are at most 17^4 tiles, so their
    row counts may be broadcast.
    """
    (name,) = prints.columns
    tile = " + ".join(f"shiftleft(cast(bit_count(shiftrightunsigned({name}, {16 * i}) & 65535L) as int), {6 * i})"
                      for i in range(4))
    tiled = prints.select(F.expr(tile).alias("tile"), F.col(name).alias("print"))
    sizes = tiled.groupBy("tile").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("parts"))
    sizes = F.broadcast(stored(sizes, "tiles"))
    placed = tiled.join(sizes, "tile").withColumn("part", F.expr("cast(pmod(xxhash64(print), parts) as int)"))
    at_home = placed.select("tile", "part", F.lit(0).alias("visits"), "print")
    in_own_tile = placed.where("part + 1 < parts").select(
        "tile", F.explode(F.expr("sequence(part + 1, parts - 1)")).alias("part"), F.lit(1).alias("visits"), "print")
    steps = F.array(*map(F.lit, _tile_steps(max_bits)))
    abroad = tiled.select("print", F.explode(F.transform(steps, lambda s: s + F.col("tile"))).alias("tile"))
    abroad = abroad.join(sizes, "tile").select(
        "tile", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), F.lit(1).alias("visits"), "print")
    rows = at_home.union(in_own_tile).union(abroad)
    rows = rows.repartition("tile", "part").sortWithinPartitions("tile", "part", "visits")
    return rows.mapInArrow(_compare(max_bits), "node long, root long")


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """``print, component_id`` of every fingerprint."""
    firsts = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    stars = connected_components(linked_prints(firsts.select("print"), max_bits))
    roots = firsts.join(stars.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root"))
    smallest = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return roots.join(smallest, "root").select("print", "component_id", "root")


def simhash_groups(documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns a row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id of its group.  Repeated rows stay repeated; documents
    without words share fingerprint 0 and so one group; an empty table gives an empty result.
    """
    prints = stored(fingerprints(documents, words).drop("content"), "fingerprints")
    return prints.join(_groups(prints, max_bits), "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def one_per_group(documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each group, one with the smallest id, with all its columns.

    Rows with one id and different texts may belong to different groups.  Rows without an id all stay.
    """
    prints = stored(fingerprints(documents.where("doc_id is not null"), words), "fingerprints")
    kept = prints.join(_groups(prints, max_bits), "print").groupBy("root").agg(
        F.min(F.struct("doc_id", "content")).alias("kept")).select("kept.doc_id", "kept.content")
    rows = documents.where("doc_id is not null").select(F.struct("*").alias("document"), F.col("doc_id").cast("long"), _content())
    found = rows.join(kept, ["doc_id", "content"], "left_semi").dropDuplicates(["doc_id", "content"])
    return found.select("document.*").union(documents.where("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: word triples, at most two differing bits per link."""
    return simhash_groups(table(spark, data_dir, "documents"))
