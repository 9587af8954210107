"""Pieces whose harmony is most alike.

A piece is a vector with one weight per chord: how long the chord sounds, and how few pieces have it.  Pieces
with the same vector, such as transposed copies, are searched for once.  A bounded sample of vectors serves as
the centres of cells.  Each vector lies in the cell of its nearest centre and is compared with all vectors in
the cells of its nearest few; how many it takes is measured on a sample.  Cells are compared in blocks, so that
a task's memory does not grow with a cell.  Where the vectors form no groups, a large share of the cells would have
to be visited; then large blocks of vectors are compared, each two of them once, which copies far fewer vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chordstats.plans.chord_sets import chords_over_bass
from chordstats.session import checkpointed
from chordstats.sources.tables import read_fragments

NEIGHBOURS = 5
#: Vectors per cell, as long as there are not more cells than ``MOST_CELLS``.
CELL_VECTORS = 2_000
MOST_CELLS = 1_024
#: Share of the neighbours that must lie in the cells where they are looked for, and vectors on which it is measured.
RECALL = 0.97
MEASURED_VECTORS = 256
BLOCK_VECTORS = 2_000
#: With more than this share of the cells to visit, all vectors are compared, in blocks of about ``LARGE_BLOCK_VECTORS``.
MOST_VISITED = 0.25
LARGE_BLOCK_VECTORS = 10_000
#: Large blocks at least, so that there is work for many tasks.
LEAST_BLOCKS = 8
#: A chord is a set of pitch classes above its lowest note: eleven bits.
CHORDS = 2_048
LINKS = "kind long, other long, similarity double"


def piece_vectors(fragments: DataFrame) -> DataFrame:
    """``piece_id, chords, weights`` of each piece, the weights scaled to length 1.

    A chord weighs its total duration times the logarithm of one over the share of pieces that have it.
    Null durations count as 0, and pieces whose weights are all 0 are left out.
    """
    held = checkpointed(chords_over_bass(fragments).groupBy("piece_id", "chord").agg(
        F.sum(F.coalesce("duration", F.lit(0.0))).alias("duration")))
    pieces = held.select("piece_id").distinct().count()
    rarity = held.groupBy("chord").agg(F.log(F.lit(float(pieces)) / F.count("*")).alias("rarity"))
    weighed = held.join(F.broadcast(rarity), "chord").select("piece_id", "chord", (F.col("duration") * F.col("rarity")).alias("weight"))
    lists = weighed.where("weight <> 0").groupBy("piece_id").agg(
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"), F.sort_array(F.collect_list(F.struct("chord", "weight"))).alias("parts"))
    return lists.select("piece_id", F.col("parts.chord").alias("chords"), F.transform("parts.weight", lambda w: w / F.col("length")).alias("weights"))


def _dense(chords: pa.Array, weights: pa.Array) -> np.ndarray:
    """One row per vector and one column per chord."""
    out = np.zeros((len(chords), CHORDS))
    row = np.repeat(np.arange(len(chords)), np.diff(chords.offsets.to_numpy()))
    out[row, chords.flatten().to_numpy() >> 1] = weights.flatten().to_numpy()
    return out


def _dense_table(table: pa.Table) -> np.ndarray:
    table = table.combine_chunks()
    if not len(table):
        return np.zeros((0, CHORDS))
    return _dense(table["chords"].chunk(0), table["weights"].chunk(0))


def _sample(vectors: DataFrame, count: int, seed: int) -> pa.Table:
    return vectors.orderBy(F.xxhash64("kind", F.lit(seed)), "kind").limit(count).toArrow()


def _cells_by_nearness(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argsort(-(vectors.astype(np.float32) @ centres.T), axis=1, kind="stable")


def _nearest_cells(centres: np.ndarray, count: int):
    """A function of ``chords`` and ``weights`` that lists the cells of the ``count`` nearest centres."""
    @F.arrow_udf("array<int>")
    def nearest(chords: pa.Array, weights: pa.Array) -> pa.Array:
        found = np.empty((len(chords), count), np.int32)
        for first in range(0, len(chords), BLOCK_VECTORS):
            rows = slice(first, first + BLOCK_VECTORS)
            found[rows] = _cells_by_nearness(_dense(chords[rows], weights[rows]), centres)[:, :count]
        return pa.ListArray.from_arrays(np.arange(len(chords) + 1, dtype=np.int32) * count, found.ravel())
    return nearest("chords", "weights")


def _compare(neighbours: int):
    """A function that finds the most similar vectors of one table for each vector of another."""
    def compare(asking: pa.Table, held: pa.Table) -> pa.Table:
        likeness = _dense_table(asking) @ _dense_table(held).T
        asks, has = asking["kind"].to_numpy(), held["kind"].to_numpy()
        likeness[asks[:, None] == has] = 0
        best = np.argsort(-likeness, axis=1, kind="stable")[:, :neighbours]
        row = np.repeat(np.arange(len(asks)), best.shape[1])
        similarity = likeness[row, best.ravel()]
        alike = similarity > 0
        return pa.table({"kind": asks[row[alike]], "other": has[best.ravel()[alike]], "similarity": np.minimum(similarity[alike], 1)})
    return compare


def _take_best(likeness: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the ``count`` largest entries of each row, which are struck out."""
    rows = np.arange(len(likeness))
    places, values = np.zeros((len(rows), count), np.int64), np.zeros((len(rows), count), likeness.dtype)
    for i in range(count):
        places[:, i] = likeness.argmax(axis=1)
        values[:, i] = likeness[rows, places[:, i]]
        likeness[rows, places[:, i]] = -1
    return places, values


def _products(one: pa.Table, row: np.ndarray, other: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Products of the vectors ``row`` of ``one`` with the rows ``column`` of ``other``, in full precision."""
    one = one.combine_chunks()
    lists, found = one["chords"].chunk(0), np.empty(len(row))
    starts, sizes = lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py(), np.diff(lists.offsets.to_numpy())
    chords, weights = lists.flatten().to_numpy() >> 1, one["weights"].chunk(0).flatten().to_numpy()
    for first in range(0, len(row), LARGE_BLOCK_VECTORS):
        part = slice(first, first + LARGE_BLOCK_VECTORS)
        size = sizes[row[part]]
        begins = np.cumsum(size) - size
        entry = np.arange(size.sum()) + np.repeat(starts[row[part]] - begins, size)
        found[part] = np.add.reduceat(weights[entry] * other[np.repeat(column[part], size), chords[entry]], begins)
    return found


def _compare_blocks(neighbours: int):
    """A function that finds the most similar vectors for each vector of two blocks in the other one, or within one block."""
    def compare(vectors: pa.Table) -> pa.Table:
        block = vectors["block"].to_numpy()
        within = block.min() == block.max()
        one, two = (vectors, vectors) if within else (vectors.filter(pa.array(block == b)) for b in (block.min(), block.max()))
        held = _dense_table(two)
        rough = held.astype(np.float32).T
        pairs, seen = [], (np.zeros((len(two), 0), np.int64), np.zeros((len(two), 0), np.float32))
        for first in range(0, len(one), BLOCK_VECTORS // 2):
            likeness = _dense_table(one.slice(first, BLOCK_VECTORS // 2)).astype(np.float32) @ rough
            asks = np.arange(first, first + len(likeness))
            if within:
                likeness[asks - first, asks] = 0
            else:
                places, values = _take_best(likeness.T.copy(), neighbours)
                places, values = np.hstack([seen[0], places + first]), np.hstack([seen[1], values])
                best = np.argsort(-values, axis=1, kind="stable")[:, :neighbours]
                seen = np.take_along_axis(places, best, 1), np.take_along_axis(values, best, 1)
            places, values = _take_best(likeness, neighbours)
            alike = values > 0
            pairs.append((np.repeat(asks, alike.sum(1)), places[alike]))
        row, column = (np.concatenate(ends) for ends in zip(*pairs, strict=True))
        alike = seen[1] > 0
        back_row, back_column = seen[0][alike], np.repeat(np.arange(len(two)), alike.sum(1))
        similarity = _products(one, np.append(row, back_row), held, np.append(column, back_column))
        ones, twos = one["kind"].to_numpy(), two["kind"].to_numpy()
        return pa.table({"kind": np.append(ones[row], twos[back_column]), "other": np.append(twos[column], ones[back_row]),
                         "similarity": np.minimum(similarity, 1)})
    return compare


def _nearest_of_all(vectors: DataFrame, count: int, neighbours: int) -> DataFrame:
    """Like ``nearest_vectors``, from a comparison of all ``count`` vectors."""
    blocks = max(-(-count // LARGE_BLOCK_VECTORS), LEAST_BLOCKS)
    copies = vectors.select("kind", "chords", "weights", F.pmod("kind", F.lit(blocks)).alias("block")).withColumn(
        "other_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pair = [F.least("block", "other_block").alias("first"), F.greatest("block", "other_block").alias("second")]
    return _closest(copies.groupBy(*pair).applyInArrow(_compare_blocks(neighbours), LINKS), neighbours)


def _closest(links: DataFrame, neighbours: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.desc("similarity"), "other"))
    return links.withColumn("place", place).where(F.col("place") <= neighbours).drop("place")


def _cells_to_visit(held: DataFrame, centres: np.ndarray, neighbours: int, recall: float) -> int:
    """In how many of its nearest cells a vector must look to find the share ``recall`` of its neighbours.

    This is measured on ``MEASURED_VECTORS`` vectors, which are compared with all others.
    """
    asked, compare = _sample(held.select("kind", "chords", "weights"), MEASURED_VECTORS, seed=2), _compare(neighbours)

    def search(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_VECTORS):
                yield from compare(asked, pa.Table.from_batches([batch.slice(first, BLOCK_VECTORS)])).to_batches()

    links = _closest(held.select("kind", "chords", "weights").mapInArrow(search, LINKS), neighbours)
    found = held.select(F.col("kind").alias("other"), "cell").join(F.broadcast(links), "other").select("kind", "cell").collect()
    order = dict(zip(asked["kind"].to_pylist(), _cells_by_nearness(_dense_table(asked), centres).argsort(axis=1), strict=True))
    places = [int(order[row.kind][row.cell]) for row in found]
    return int(np.quantile(places, recall, method="higher")) + 1 if places else 1


def nearest_vectors(vectors: DataFrame, neighbours: int = NEIGHBOURS, cell_vectors: int = CELL_VECTORS, recall: float = RECALL) -> DataFrame:
    """``kind, other, similarity``: for each vector the most similar others, by the cosine of their angle.

    ``vectors`` has columns ``kind`` (its number), ``chords`` and ``weights``.
    """
    count = vectors.count()
    cells = min(max(count // cell_vectors, 1), MOST_CELLS)
    centres = _dense_table(_sample(vectors, cells, seed=1)).astype(np.float32)
    held = checkpointed(vectors.withColumn("cell", F.explode(_nearest_cells(centres, min(1, len(centres))))))
    visited = _cells_to_visit(held, centres, neighbours, recall) if cells > 1 else len(centres)
    if cells > 1 and visited > MOST_VISITED * cells:
        return _nearest_of_all(held, count, neighbours)
    asking = checkpointed(held.withColumn("cell", F.explode(_nearest_cells(centres, visited))))

    def blocks(rows, name):
        return rows.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias(name))

    sizes = F.broadcast(checkpointed(blocks(held, "held_blocks").join(blocks(asking, "asking_blocks"), "cell")))
    held = held.join(sizes, "cell").select("cell", F.expr("pmod(kind, held_blocks)").alias("held_block"),
                                           F.expr("explode(sequence(0L, asking_blocks - 1))").alias("asking_block"), "kind", "chords", "weights")
    asking = asking.join(sizes, "cell").select("cell", F.expr("explode(sequence(0L, held_blocks - 1))").alias("held_block"),
                                               F.expr("pmod(kind, asking_blocks)").alias("asking_block"), "kind", "chords", "weights")
    asking = asking.toDF(*asking.columns)  # columns of its own, as both sides come from one table
    pair = ["cell", "held_block", "asking_block"]
    found = asking.groupBy(*pair).cogroup(held.groupBy(*pair)).applyInArrow(
        _compare(neighbours), LINKS)
    return _closest(found, neighbours)


def most_similar(fragments: DataFrame, neighbours: int = NEIGHBOURS, cell_vectors: int = CELL_VECTORS,
                 recall: float = RECALL) -> DataFrame:
    """``piece_id, position, other_id, similarity``: for each piece the pieces whose harmony is most like it.

    The similarity is the cosine of the two vectors of ``piece_vectors``; pieces without a common chord are
    not similar.  With more than one cell, about the share ``recall`` of the neighbours is found; less similar
    pieces stand in for the others.
    """
    same = F.xxhash64("chords", F.transform("weights", lambda w: F.round(w, 12)))
    pieces = checkpointed(piece_vectors(fragments).withColumn("kind", same))
    # of many pieces with one vector, a few can stand for all as neighbours
    place = F.row_number().over(Window.partitionBy("kind").orderBy("piece_id"))
    first = checkpointed(pieces.withColumn("place", place).where(F.col("place") <= neighbours + 1))
    vectors = first.where("place = 1").select("kind", "chords", "weights")
    links = nearest_vectors(vectors, neighbours, cell_vectors, recall).unionByName(
        vectors.select("kind", F.col("kind").alias("other"), F.lit(1.0).alias("similarity")))
    others = links.join(first.select(F.col("kind").alias("other"), F.col("piece_id").alias("other_id")), "other")
    ranked = others.groupBy("kind").agg(F.sort_array(F.collect_list(F.struct("similarity", "other_id")), asc=False).alias("others"))
    near = pieces.select("piece_id", "kind").join(ranked, "kind").select("piece_id", F.slice(
        F.filter("others", lambda other: other["other_id"] != F.col("piece_id")), 1, neighbours).alias("others"))
    return near.select("piece_id", F.posexplode("others").alias("position", "other")).select(
        "piece_id", (F.col("position") + 1).alias("position"), "other.other_id", "other.similarity")


def similar_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each piece of the corpus the five pieces whose harmony is most like it."""
    return most_similar(read_fragments(spark, data_dir))
