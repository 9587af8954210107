"""How long chords sound in real time, where the tempo changes during a piece.

A chord with tempo changes inside it is timed part by part.  Ordinary pieces are timed while they are swept.

Chords and tempo changes of a piece that is split are put in one order by tick.  From each of these moments to
the next, one chord sounds at one tempo.  The moments are cut into ranges, which spreads a very long piece over
several tasks; what holds at the end of a range is handed to the next one.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chordstats.operators import sweep as S
from chordstats.operators.joins import checked_join
from chordstats.session import checkpointed, shuffle_partitions

# Tasks carry this module's functions with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Microseconds per quarter note until a piece sets its tempo.
DEFAULT_TEMPO = 500_000

_MASKS = ["m0", "m1", "m2"]
_HELD = [*_MASKS, "end", "tempo"]


def _usable(tempos: DataFrame) -> DataFrame:
    return tempos.filter((F.col("us_per_quarter") >= 1) & F.col("tick").isNotNull())


def _moments(segments: DataFrame, tempos: DataFrame) -> DataFrame:
    """One row per chord and per usable tempo change; at one tick the chord comes last."""
    nothing = F.lit(None).cast("bigint")
    chords = segments.select("piece_id", F.col("at_tick").alias("tick"), F.lit(1).alias("sounds"), *_MASKS,
                             (F.col("at_tick") + F.col("duration")).alias("end"), nothing.alias("tempo"))
    changes = _usable(tempos).select(
        "piece_id", "tick", F.lit(0).alias("sounds"), *[nothing.alias(name) for name in [*_MASKS, "end"]],
        F.col("us_per_quarter").cast("bigint").alias("tempo"))
    return chords.unionByName(changes)


def piece_chord_times(segments: DataFrame, tempos: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per piece and chord ``tempo_ticks``: its ticks, each times the microseconds per quarter note then.

    ``segments`` are rows of ``sweep.mask_segments``.  Of several tempos at one tick the largest
    holds; null tempos and those below 1 are ignored.
    """
    order = ["tick", "sounds", "tempo"]
    ranged = (_moments(segments, tempos)
              .repartitionByRange(partitions or shuffle_partitions(segments.sparkSession), "piece_id", *order)
              .withColumn("range", F.spark_partition_id()))
    inside = Window.partitionBy("piece_id", "range").orderBy(*order)
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = checkpointed(ranged.select(
        "piece_id", "range", "tick", *[F.last(name, ignorenulls=True).over(so_far).alias(name) for name in _HELD],
        F.first("tick").over(so_far).alias("first_tick"), F.lead("tick").over(inside).alias("next_tick")))

    ranges = Window.partitionBy("piece_id").orderBy("range")
    before = ranges.rowsBetween(Window.unboundedPreceding, -1)
    borders = held.filter(F.col("next_tick").isNull()).select(
        "piece_id", "range", *[F.last(name, ignorenulls=True).over(before).alias(f"{name}_before") for name in _HELD],
        F.lead("first_tick").over(ranges).alias("tick_after"),
        F.count("*").over(Window.partitionBy("piece_id")).alias("ranges"))
    # a border between two ranges lies in one piece at most, so there are at most two rows per range
    borders = F.broadcast(borders.filter(F.col("ranges") > 1))

    now = {name: F.coalesce(name, f"{name}_before") for name in _HELD}
    until = F.least(F.coalesce("next_tick", "tick_after"), now["end"])
    ticks = F.greatest(until - F.col("tick"), F.lit(0)).cast("double")
    return (held.join(borders, ["piece_id", "range"], "left")
            .filter(now["end"].isNotNull())
            .select("piece_id", *[now[name].alias(name) for name in _MASKS],
                    (ticks * F.coalesce(now["tempo"], F.lit(DEFAULT_TEMPO))).alias("tempo_ticks"))
            .groupBy("piece_id", *_MASKS).agg(F.sum("tempo_ticks").alias("tempo_ticks")))


def _tempo_ticks(segments: pa.RecordBatch, changes: pa.Table) -> np.ndarray:
    """Ticks of each segment, each times the tempo then, from the tempo changes of the same pieces."""
    piece, begin = segments["piece_id"].to_numpy(), segments["at_tick"].to_numpy()
    end = begin + segments["duration"].to_numpy()
    owner, tick, tempo = (changes[name].to_numpy() for name in ("piece_id", "start_tick", "end_tick"))
    order = np.lexsort((tempo, tick, owner))
    owner, tick, tempo = owner[order], tick[order], tempo[order]
    last = np.append((owner[1:] != owner[:-1]) | (tick[1:] != tick[:-1]), True)[:len(owner)]  # the largest at one tick
    owner, tick, tempo = owner[last], tick[last], tempo[last]
    # pieces and ticks by their ranks, so that one number orders both
    ticks, pieces = np.unique(np.concatenate([tick, begin, end])), np.unique(np.concatenate([owner, piece]))

    def place(of: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(pieces, of) * len(ticks) + np.searchsorted(ticks, at)

    moments = place(owner, tick)
    first = np.searchsorted(moments, place(piece, begin), side="right")
    parts = np.maximum(np.searchsorted(moments, place(piece, end)) - first, 0) + 1
    starts = np.cumsum(parts) - parts
    segment = np.repeat(np.arange(len(piece)), parts)
    change = np.arange(len(segment)) - starts[segment] + first[segment]  # the one that ends the part, if it lies inside
    is_first = np.arange(len(segment)) == starts[segment]
    is_last = np.append(is_first[1:], True)[:len(segment)]
    owner, tick, tempo = np.append(owner, 0), np.append(tick, 0), np.append(tempo, DEFAULT_TEMPO)
    since = np.where(is_first, begin[segment], tick[change - 1])
    until = np.where(is_last, end[segment], tick[change])
    set_before = (change > 0) & (owner[change - 1] == piece[segment])
    ticks_long = (until - since).astype(float)
    return np.bincount(segment, ticks_long * np.where(set_before, tempo[change - 1], DEFAULT_TEMPO), len(piece))


def _time_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``tempo_ticks`` per piece and sounding set, from note rows and tempo changes, which have no pitch and are not bad."""
    keys = ["piece_id", *_MASKS]
    for rows in S._whole_pieces(batches):
        is_change = pc.and_(pc.is_null(rows["pitch"]), pc.invert(rows["bad"]))
        notes = rows.filter(pc.invert(is_change))
        if not len(notes):
            continue
        segments = S._swept(notes, with_bad=False)
        times = pa.array(_tempo_ticks(segments, rows.filter(is_change)))
        timed = pa.table([*(segments[name] for name in keys), times], [*keys, "tempo_ticks"])
        totals = timed.group_by(keys).aggregate([("tempo_ticks", "sum")]).rename_columns({"tempo_ticks_sum": "tempo_ticks"})
        yield from totals.select([*keys, "tempo_ticks"]).combine_chunks().to_batches()


def chord_times(notes: DataFrame, tempos: DataFrame, min_notes: int = 3, settings: S.SweepSettings | None = None) -> DataFrame:
    """``piece_chord_times`` of the chords of at least ``min_notes`` pitches in note rows.  Rows without a piece are left out."""
    notes, settings = notes.where("piece_id is not null"), settings or S.SweepSettings()
    changes = _usable(tempos).where("piece_id is not null").select(
        "piece_id", F.lit(None).cast("int").alias("pitch"), F.col("tick").alias("start_tick"),
        F.col("us_per_quarter").cast("bigint").alias("end_tick"), F.lit(False).alias("bad"))
    hot = S.split_profile(notes, settings)
    times, split = S.sweep_parts(notes, hot, settings, _time_pieces, "piece_id bigint, m0 bigint, m1 bigint, m2 bigint, tempo_ticks double", changes)
    times = times.filter(S.mask_size() >= min_notes)
    if split is None:
        return times
    own = checked_join(tempos, hot.select("piece_id"), "piece_id", "left_semi", max_broadcast_rows=settings.broadcast_rows)
    # computed once, though the rows are read twice to be cut into ranges
    return times.unionByName(piece_chord_times(checkpointed(split.filter(S.mask_size() >= min_notes)), own))
