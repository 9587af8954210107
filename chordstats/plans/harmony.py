"""Jobs about harmony: which chords belong together, follow each other, and where to hear them."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chordstats.functions import codes as C
from chordstats.operators import sweep as S
from chordstats.operators.joins import checked_join
from chordstats.operators.sequence import chord_changes, pitch_classes_of
from chordstats.plans.notes import PIECE_BROADCAST_ROWS
from chordstats.sources.tables import read_fragments, read_note_events, read_pieces, read_table

# Tasks carry this module's functions with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def piece_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total ticks per chord over two deliveries of notes, each judged and swept on its own."""
    deliveries = [read_note_events(spark, data_dir), read_table(spark, data_dir, "second_note_events")]
    first, second = (S.piece_mask_totals(notes).drop("piece_id") for notes in deliveries)
    totals = first.unionByName(second).groupBy("m0", "m1", "m2").agg(F.sum("duration").cast("bigint").alias("duration"))
    return totals.select(S.decode_masks().alias("notes"), "duration")


def _steps(inversion, size: int):
    """How many neighbouring entries lie ``size`` apart."""
    pairs = F.arrays_zip(F.slice(inversion, 1, F.size(inversion) - 1).alias("a"),
                         F.slice(inversion, 2, F.size(inversion) - 1).alias("b"))
    return F.size(F.filter(pairs, lambda pair: pair["b"] - pair["a"] == size))


def root_position(cls):
    """The inversion with the most major thirds, then minor thirds, then the smallest entries."""
    def judged(root):
        inversion = F.array_sort(F.transform(cls, lambda note: F.pmod(note - root, F.lit(12))))
        return F.struct((-_steps(inversion, 4)).alias("major"), (-_steps(inversion, 3)).alias("minor"),
                        inversion.alias("inversion"))
    return F.array_min(F.transform(cls, judged))["inversion"]


def chord_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces, ticks and share of each chord, with inversions and transpositions counted as one.

    ``root_duration`` is the part that sounded in root position.  ``share`` is null if nothing
    sounded at all.
    """
    rows = read_fragments(spark, data_dir).filter(F.col("notes").isNotNull())
    cls = F.array_sort(F.array_distinct(F.transform("notes", lambda n: ((n - F.array_min("notes")) % 12).cast("bigint"))))
    per_piece = (rows.select("piece_id", cls.alias("cls"), F.coalesce("duration", F.lit(0.0)).alias("duration"))
                 .filter(F.size("cls") >= 3).groupBy("cls", "piece_id").agg(F.sum("duration").alias("duration")))
    rooted = per_piece.withColumn("root", root_position(F.col("cls")))
    pieces = (rooted.groupBy("root", "piece_id")
              .agg(F.sum("duration").alias("duration"),
                   F.sum(F.when(F.col("cls") == F.col("root"), F.col("duration")).otherwise(0.0)).alias("root_duration")))
    families = pieces.groupBy("root").agg(F.count("*").alias("pieces"), F.sum("duration").alias("duration"),
                                          F.sum("root_duration").alias("root_duration"))
    # at most one row per set of pitch classes, so one task may total them
    total = F.sum("duration").over(Window.partitionBy())
    return families.select(C.array_key("root").alias("chord_id"), "pieces", "duration", "root_duration",
                           F.try_divide("duration", total).alias("share"))


def _progressions(notes: DataFrame) -> DataFrame:
    """``chord, move, next_chord, times, pieces`` of every change of chord, with chords as bits."""
    changes = chord_changes(notes).where("previous is not null").selectExpr(
        "piece_id", "previous.chord as chord", "cast(pmod(bass - previous.bass, 12) as int) as move", "chord as next_chord")
    change = ["chord", "move", "next_chord"]
    return (changes.groupBy(*change, "piece_id").agg(F.count("*").alias("times"))
            .groupBy(*change).agg(F.sum("times").alias("times"), F.count("*").alias("pieces")))


def chord_progressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change from one chord to the next, independent of key, with how often and where it occurs."""
    counted = _progressions(read_note_events(spark, data_dir))
    return counted.select(
        pitch_classes_of("chord").alias("from_cls"), "move", pitch_classes_of("next_chord").alias("to_cls"), "times", "pieces",
        (F.col("times") / F.sum("times").over(Window.partitionBy("chord"))).alias("share"))


def _central(batches: Iterable[pa.RecordBatch], restart: float, tolerance: float) -> Iterator[pa.RecordBatch]:
    """Scores of all classes from the links between them, by repeated steps along the links."""
    links = pa.Table.from_batches(batches)
    if not len(links):
        return
    ends = np.stack([links["chord"].to_numpy(), links["next_chord"].to_numpy()])
    chords, places = np.unique(ends, return_inverse=True)
    start, end = places.reshape(ends.shape)
    n, weight = len(chords), links["pieces"].to_numpy().astype(float)
    leaving = np.bincount(start, weight, n)
    part, score = weight / leaving[start], np.full(n, 1 / n)
    while True:
        stuck = score[leaving == 0].sum()
        new = restart / n + (1 - restart) * (np.bincount(end, score[start] * part, n) + stuck / n)
        # the rest of the way is at most this change times (1 - restart) / restart
        left, score = np.abs(new - score).sum() / restart, new
        if left < tolerance * restart / n:
            break
    yield pa.RecordBatch.from_arrays([pa.array(chords, pa.int32()), pa.array(score / score.sum())], ["chord", "score"])


def central_chords(spark: SparkSession, data_dir: str, restart: float = 0.15, tolerance: float = 1e-7) -> DataFrame:
    """How central each chord is in the graph of chord changes, whatever the key.

    The score is the share of time that a walk spends on the chord if it follows changes in proportion to
    the pieces that have them, and begins anew at any chord with probability ``restart``.
    """
    # there are at most 2,048 chords, so the links between them fit into one task
    links = _progressions(read_note_events(spark, data_dir)).groupBy("chord", "next_chord").agg(F.sum("pieces").alias("pieces"))
    scores = links.coalesce(1).mapInArrow(partial(_central, restart=restart, tolerance=tolerance), "chord int, score double")
    return scores.select(pitch_classes_of("chord").alias("cls"), "score")


def chord_examples(spark: SparkSession, data_dir: str, examples: int = 3) -> DataFrame:
    """For each chord shape the pieces in which it sounds longest, and where its longest stretch begins."""
    shapes = S.chord_segments(read_note_events(spark, data_dir), by_shape=True)
    per_piece = shapes.select("piece_id", C.shape("notes").alias("rel"), F.col("duration").alias("ticks"), "at_tick")
    pieces = read_pieces(spark, data_dir).filter("ticks_per_quarter >= 1").select("piece_id", "path", "ticks_per_quarter")
    placed = checked_join(per_piece, pieces, "piece_id", "inner", max_broadcast_rows=PIECE_BROADCAST_ROWS)
    placed = placed.withColumn("quarters", F.col("ticks") / F.col("ticks_per_quarter"))
    rank = F.row_number().over(Window.partitionBy("rel").orderBy(F.desc("quarters"), "piece_id"))
    return placed.withColumn("position", rank.cast("int")).filter(F.col("position") <= examples).select(
        "rel", "position", "piece_id", "path", "quarters", "at_tick")
