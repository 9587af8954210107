"""From note events to segments of constant sounding pitch set.

Semantics, per piece and over all its tracks:

- a note turns its pitch on at ``start_tick`` and off at ``end_tick``;
- the state of a pitch is a set membership, not a counter: at a tick where the pitch has an
  on it becomes on, else, if it has an off there, it becomes off, else it keeps its state.
  So a zero-length note turns its pitch on and it hangs until the next off of that pitch;
- every pair of neighbouring distinct event ticks (t, t') with a non-empty set after t gives a
  segment (t, t' - t, pitches); a non-empty set after the last tick gives one segment of
  length 0; silence gives nothing.

Plan.  The sounding set after each tick is a running sum of per-pitch state changes encoded
as bits of three 43-bit lanes (pitch p is bit p mod 43 of lane p div 43).  Note rows are
shuffled and sorted by piece, and each task sweeps some whole pieces at a time, as arrays.
A piece with more than ``hot_rows`` note rows (one long live recording can hold a large share
of a corpus) is cut into tick ranges of about ``bucket_rows`` rows, which are swept by windows
on ``(piece_id, bucket)``; small carry rows hand the sounding set and the next tick from one
range to the next, so no task ever holds more than one range.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chordstats.functions.codes import shape
from chordstats.operators.joins import checked_join
from chordstats.session import checkpointed, shuffle_partitions

# Tasks carry this module's functions with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LANE_BITS = 43
LANES = 3
MAX_PITCH = 127
#: A piece is cut into fewer than two to this power ranges.
MOST_CUT_BITS = 20
#: Note rows that a task sweeps together, apart from the rest of the last piece.
SWEPT_ROWS = 250_000

_SEGMENTS = "piece_id bigint, at_tick bigint, duration bigint, m0 bigint, m1 bigint, m2 bigint"


def bad_note_row() -> Column:
    """A note row that makes its whole piece unusable."""
    p = F.col("pitch")
    return p.isNull() | (p < 0) | (p > MAX_PITCH) | (F.col("end_tick") < F.col("start_tick"))


def quarantine_counts(notes: DataFrame) -> DataFrame:
    """One row per piece with at least one broken row, with counts of each kind.

    A row may count in two columns; copies count each time.
    """
    p = F.col("pitch")

    def as_long(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    return (notes
            .groupBy("piece_id")
            .agg(as_long(p.isNull()).alias("null_pitch"),
                 as_long((p < 0) | (p > MAX_PITCH)).alias("pitch_out_of_range"),
                 as_long(F.col("end_tick") < F.col("start_tick")).alias("reversed"),
                 as_long(bad_note_row()).alias("bad_rows"))
            .filter(F.col("bad_rows") > 0))


def piece_profile(notes: DataFrame) -> DataFrame:
    """Per piece: number of rows, and whether any of them is broken."""
    return notes.groupBy("piece_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                         F.max(F.when(bad_note_row(), 1).otherwise(0)).alias("bad"))


@dataclass
class SweepSettings:
    """Knobs of the sweep.

    hot_rows     pieces with more note rows than this are split into tick ranges
    bucket_rows  target number of note rows per tick range of a split piece
    broadcast_rows  the table of split pieces is broadcast up to this many rows, else joined
    """

    hot_rows: int = 2_000_000
    bucket_rows: int = 500_000
    broadcast_rows: int = 200_000


def _cuts_passed(most: int) -> Column:
    """How many of the ascending ``cuts``, at most ``most``, lie at or before ``tick``, by binary search."""
    halves = F.array(*[F.lit(1 << power) for power in range(most.bit_length() - 1, -1, -1)])
    return F.aggregate(halves, F.lit(0), lambda found, half: F.when(
        F.get("cuts", found + half - 1) <= F.col("tick"), found + half).otherwise(found))


def _exploded(notes: DataFrame, hot: DataFrame | None,
              settings: SweepSettings) -> tuple[DataFrame, list[str]]:
    """Raw on/off events (two per note row, before any shuffle) and the sweep keys.

    With split pieces every event carries its tick range (``bucket``, 0 for ordinary pieces)
    and ``split``; broken split pieces are dropped here, from their profile.
    """
    cols = notes.select("piece_id", "pitch", "start_tick", "end_tick",
                        bad_note_row().cast("int").alias("bad_row"))
    pair = F.inline(F.array(
        F.struct(F.col("start_tick").alias("tick"), F.lit(1).alias("state")),
        F.struct(F.col("end_tick").alias("tick"), F.lit(0).alias("state"))))
    if hot is None:
        return cols.select("piece_id", "pitch", "bad_row", pair), ["piece_id"]
    cols = checked_join(cols, hot.select("piece_id", "cuts", F.col("bad").alias("hot_bad")),
                        "piece_id", "left", max_broadcast_rows=settings.broadcast_rows)
    cols = cols.filter(F.coalesce(F.col("hot_bad"), F.lit(0)) == 0)
    exploded = cols.select("piece_id", "pitch", "bad_row", "cuts", pair)
    passed = _cuts_passed(hot.agg(F.max(F.size("cuts"))).first()[0])
    bucket = F.when(F.col("cuts").isNull(), F.lit(0)).otherwise(passed).cast("bigint")
    exploded = exploded.withColumn("bucket", bucket).withColumn("split", F.col("cuts").isNotNull())
    return exploded, ["piece_id", "bucket", "split"]


def _events(notes: DataFrame, hot: DataFrame | None, n_parts: int,
            settings: SweepSettings) -> DataFrame:
    """On/off events, one row per (piece, pitch, tick): state 1 if any on falls there, else 0.

    Rows are hash-partitioned on the sweep keys (``piece_id``, plus ``bucket`` when some
    pieces are split) and keep a flag of broken rows, so a broken piece is dropped after the
    shuffle without a join on piece_id.
    """
    exploded, keys = _exploded(notes, hot, settings)
    return (exploded
            .repartition(n_parts, *keys[:2])
            .groupBy(*keys, "pitch", "tick")
            .agg(F.max("state").alias("state"), F.max("bad_row").alias("bad_row")))


def _carry_rows(notes: DataFrame, hot: DataFrame, n_parts: int, settings: SweepSettings) -> DataFrame:
    """Rows that hand state across the tick ranges of split pieces.

    - one row (tick null, state 1) per pitch that is sounding when a range starts;
    - one row (pitch -1, tick = first tick of the next non-empty range) per range, so the last
      segment of a range gets its length.

    All of it comes from one aggregate per (piece, range, pitch) over the raw events of the
    split pieces, combined map-side and checkpointed (at most 128 rows per range): the last
    event of the pitch in the range (latest tick, an on winning at equal ticks) and its first
    tick.  The sweep's own event shuffle is not read again.
    """
    exploded, _ = _exploded(notes, hot, settings)
    per_pitch = checkpointed(
        exploded.filter(F.col("split"))
        .groupBy("piece_id", "bucket", "pitch")
        .agg(F.max(F.struct("tick", "state")).alias("last"), F.min("tick").alias("first_tick"))
        .select("piece_id", "bucket", "pitch", F.col("last.state").alias("last_state"), "first_tick"))
    last_bucket = per_pitch.groupBy("piece_id").agg(F.max("bucket").alias("max_bucket"))
    w_pitch = Window.partitionBy("piece_id", "pitch").orderBy("bucket")
    held = (per_pitch
            .withColumn("next_bucket", F.lead("bucket").over(w_pitch))
            .filter(F.col("last_state") == 1)
            .join(last_bucket, "piece_id")
            .withColumn("upper", F.coalesce(F.col("next_bucket"), F.col("max_bucket")))
            .filter(F.col("upper") > F.col("bucket"))
            .select("piece_id", "pitch",
                    F.explode(F.sequence(F.col("bucket") + 1, F.col("upper"))).alias("bucket"))
            .select("piece_id", "bucket", F.lit(True).alias("split"), "pitch",
                    F.lit(None).cast("bigint").alias("tick"), F.lit(1).alias("state")))
    per_bucket = per_pitch.groupBy("piece_id", "bucket").agg(F.min("first_tick").alias("first_tick"))
    w_bucket = Window.partitionBy("piece_id").orderBy("bucket")
    ends = (per_bucket
            .withColumn("next_tick", F.lead("first_tick").over(w_bucket))
            .filter(F.col("next_tick").isNotNull())
            .select("piece_id", "bucket", F.lit(True).alias("split"), F.lit(-1).alias("pitch"),
                    F.col("next_tick").alias("tick"), F.lit(0).alias("state")))
    carry = held.unionByName(ends).withColumn("bad_row", F.lit(0)).withColumn("carry", F.lit(1))
    return carry.repartition(n_parts, "piece_id", "bucket")


def _mask_segments_from_events(ev: DataFrame, keys: list[str]) -> DataFrame:
    """Running sounding set per tick as three lane masks, then segments with their length."""
    w_pitch = Window.partitionBy(*keys, "pitch").orderBy(F.col("tick").asc_nulls_first())
    prev = F.coalesce(F.lag("state").over(w_pitch), F.lit(0))
    with_delta = ev.withColumn("delta", (F.col("state") - prev).cast("bigint"))
    lane_sums = []
    for k in range(LANES):
        in_lane = (F.col("pitch") >= k * LANE_BITS) & (F.col("pitch") < (k + 1) * LANE_BITS)
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"),
                              F.pmod(F.col("pitch"), F.lit(LANE_BITS)).cast("int"))
        lane_sums.append(F.sum(F.when(in_lane, F.col("delta") * bit).otherwise(F.lit(0).cast("bigint")))
                         .alias(f"d{k}"))
    per_tick = with_delta.groupBy(*keys, "tick").agg(*lane_sums, F.max("carry").alias("carry"))
    w_tick = Window.partitionBy(*keys).orderBy(F.col("tick").asc_nulls_first())
    running = w_tick.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    masks = per_tick.select(
        "piece_id", "tick", "carry",
        *[F.sum(f"d{k}").over(running).alias(f"m{k}") for k in range(LANES)],
        F.lead("tick").over(w_tick).alias("next_tick"))
    keep = (F.col("tick").isNotNull() & (F.col("carry") == 0)
            & ((F.col("m0") != 0) | (F.col("m1") != 0) | (F.col("m2") != 0)))
    length = F.coalesce(F.col("next_tick") - F.col("tick"), F.lit(0).cast("bigint"))
    return masks.filter(keep).select("piece_id", F.col("tick").alias("at_tick"), length.alias("duration"), "m0", "m1", "m2")


def _byte_pitches(first: int) -> str:
    """SQL literal table: for each byte value 0..255 the pitches of its set bits, of which the lowest is ``first``.

    Parsed from one text literal, which the optimizer folds into a single constant; building
    it from 256 array expressions costs seconds of planning per query.
    """
    table = json.dumps([[first + b for b in range(8) if v >> b & 1] for v in range(256)], separators=(",", ":"))
    return f"from_json('{table}', 'array<array<int>>')"


def decode_masks(m0: str = "m0", m1: str = "m1", m2: str = "m2") -> Column:
    """Ascending pitches of a sounding set given as three 43-bit lane masks (column names).

    Each lane is read a byte at a time through literal tables of pitches, so a set costs 18
    table lookups instead of a test per pitch.  The expression is written as
    one SQL text, so it is built with a single call instead of one per lookup.
    """
    parts = []
    for k, m in enumerate([m0, m1, m2]):
        for j in range(0, LANE_BITS, 8):
            byte = f"(shiftright(`{m}`, {j}) & 255)"
            parts.append(f"element_at({_byte_pitches(k * LANE_BITS + j)}, CAST({byte} + 1 AS INT))")
    return F.expr(f"concat({', '.join(parts)})")


def mask_size() -> Column:
    """Number of sounding pitches of a mask segment."""
    return F.bit_count("m0") + F.bit_count("m1") + F.bit_count("m2")


def split_profile(notes: DataFrame, settings: SweepSettings,
                  profile: DataFrame | None = None) -> DataFrame | None:
    """The pieces that must be split: ``piece_id, bad, cuts``; None when there are none.

    A first pass over the piece ids alone finds them.  ``cuts`` are ticks between which a piece
    has about equally many notes, however unevenly these lie in time.
    """
    sizes = profile if profile is not None else notes.groupBy("piece_id").agg(F.count(F.lit(1)).alias("n_rows"))
    large = checkpointed(sizes.filter(F.col("n_rows") > settings.hot_rows).select("piece_id", "n_rows"))
    most = large.agg(F.max("n_rows")).first()[0]
    if most is None:
        return None
    ranges = min(max(2, -(-most // settings.bucket_rows)), (1 << MOST_CUT_BITS) - 1)
    own = checked_join(notes, large.select("piece_id"), "piece_id", "left_semi", max_broadcast_rows=settings.broadcast_rows)
    cuts = F.percentile_approx("start_tick", [i / ranges for i in range(1, ranges)], 100 * ranges)
    return checkpointed(own.groupBy("piece_id").agg(
        F.max(F.when(bad_note_row(), 1).otherwise(0)).alias("bad"), cuts.alias("cuts")))


def onoff_events(notes: DataFrame, settings: SweepSettings | None = None) -> DataFrame:
    """Per-pitch state changes of valid pieces: one row per (piece, pitch, tick), state 1 or 0."""
    settings = settings or SweepSettings()
    hot = split_profile(notes, settings)
    ev = _events(notes, hot, shuffle_partitions(notes.sparkSession), settings)
    keys = ["piece_id"] if hot is None else ["piece_id", "bucket"]
    piece_bad = F.max("bad_row").over(Window.partitionBy(*keys))
    return (ev.withColumn("piece_bad", piece_bad).filter(F.col("piece_bad") == 0)
            .select("piece_id", "pitch", "tick", "state"))


def _swept(rows: pa.Table, with_bad: bool) -> pa.RecordBatch:
    """Segments of whole pieces, whose rows stand together."""
    ids = rows["piece_id"].combine_chunks()
    known = ids.fill_null(0).to_numpy()
    missing = ids.is_null().to_numpy(zero_copy_only=False)
    new = np.append(True, (known[1:] != known[:-1]) | (missing[1:] != missing[:-1]))
    firsts, piece = np.flatnonzero(new), np.cumsum(new) - 1
    bad = np.logical_or.reduceat(rows["bad"].to_numpy(), firsts)
    good = ~bad[piece]
    piece, pitch = piece[good], rows["pitch"].fill_null(0).to_numpy()[good]
    # at equal ticks a note that begins wins, so it comes first
    tick = np.concatenate([rows["start_tick"].to_numpy()[good], rows["end_tick"].to_numpy()[good]])
    state = np.repeat([1, 0], len(piece))
    key = np.tile(piece * (MAX_PITCH + 1) + pitch, 2)
    order = np.lexsort((tick, key))  # keeps the order of equal rows
    key, tick, state = key[order], tick[order], state[order]
    once = np.append(True, (key[1:] != key[:-1]) | (tick[1:] != tick[:-1]))[:len(key)]
    key, tick, state = key[once], tick[once], state[once]
    change = state - np.append(0, np.where(key[1:] == key[:-1], state[:-1], 0))[:len(key)]
    order = np.lexsort((tick, key >> 7))
    key, tick, change = key[order], tick[order], change[order]
    piece, lane, bit = key >> 7, (key & MAX_PITCH) // LANE_BITS, change << (key & MAX_PITCH) % LANE_BITS
    last = np.append((piece[1:] != piece[:-1]) | (tick[1:] != tick[:-1]), True)[:len(key)]
    sums = [np.cumsum(np.where(lane == k, bit, 0))[last] for k in range(LANES)]
    piece, tick = piece[last], tick[last]
    begins = np.append(True, piece[1:] != piece[:-1])[:len(piece)]
    before = np.maximum.accumulate(np.where(begins, np.arange(len(piece)), 0)) - 1
    masks = [total - np.append(total, 0)[before] for total in sums]
    length = np.append(np.where(begins[1:], 0, np.diff(tick)), 0)[:len(piece)]
    sounds = (masks[0] | masks[1] | masks[2]) != 0
    broken = firsts[bad] if with_bad else firsts[:0]
    columns = [pa.concat_arrays([pa.array(values[sounds], pa.int64()), pa.nulls(len(broken), pa.int64())])
               for values in (tick, length, *masks)]
    owner = ids.take(pa.array(np.append(firsts[piece[sounds]], broken)))
    return pa.RecordBatch.from_arrays([owner, *columns], ["piece_id", "at_tick", "duration", "m0", "m1", "m2"])


def _total_pieces(batches: Iterable[pa.RecordBatch], with_bad: bool) -> Iterator[pa.RecordBatch]:
    """Like ``_sweep_pieces``, with one row per piece and sounding set and no ticks."""
    for segments in _sweep_pieces(batches, with_bad):
        totals = pa.Table.from_batches([segments]).group_by(["piece_id", "m0", "m1", "m2"]).aggregate([("duration", "sum")])
        totals = totals.append_column("at_tick", pa.nulls(len(totals), pa.int64())).rename_columns(
            {"duration_sum": "duration"}).select(segments.schema.names)
        yield from totals.combine_chunks().to_batches()


def _from_lowest(masks: list[np.ndarray]) -> list[np.ndarray]:
    """The lane masks of the same sounding sets, moved down so that the lowest pitch is 0."""
    none = np.zeros_like(masks[0])
    for _ in range(LANES - 1):
        masks = [np.where(masks[0] == 0, above, lane) for lane, above in zip(masks, [*masks[1:], none], strict=True)]
    steps = np.frexp(masks[0] & -masks[0])[1].astype(np.int64) - 1  # place of the lowest bit
    below = (np.int64(1) << steps) - 1
    return [lane >> steps | (above & below) << (LANE_BITS - steps) for lane, above in zip(masks, [*masks[1:], none], strict=True)]


def _total_shapes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Like ``_sweep_pieces``, with one row per piece and shape: the longest segment, and the ticks of all of them."""
    for segments in _sweep_pieces(batches):
        lanes = _from_lowest([segments[f"m{k}"].to_numpy() for k in range(LANES)])
        # the longest segment comes first, of equal ones the earliest
        order = np.lexsort((segments["at_tick"].to_numpy(), -segments["duration"].to_numpy()))
        keys = ["piece_id", *(f"shape{k}" for k in range(LANES))]
        ordered = pa.table([segments["piece_id"].take(order), *(lane[order] for lane in lanes), segments["duration"].take(order), order],
                           [*keys, "duration", "segment"])
        totals = ordered.group_by(keys, use_threads=False).aggregate([("segment", "first"), ("duration", "sum")])
        longest = pa.Table.from_batches([segments]).take(totals["segment_first"])
        yield from longest.set_column(2, "duration", totals["duration_sum"]).combine_chunks().to_batches()


def _sweep_pieces(batches: Iterable[pa.RecordBatch], with_bad: bool = False) -> Iterator[pa.RecordBatch]:
    """Segments of pieces from their note rows, sorted by piece; a piece may go on in the next batch."""
    for rows in _whole_pieces(batches):
        yield _swept(rows, with_bad)


def _whole_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """All rows of some whole pieces at a time."""
    held, n_held = [], 0
    for batch in batches:
        if not len(batch):
            continue
        ids = batch["piece_id"]
        if n_held >= SWEPT_ROWS and ids[-1] != held[-1]["piece_id"][-1]:
            # the last piece of the batch may go on, the others are complete
            cut = len(batch) - 1
            known = ids.fill_null(0).to_numpy()
            same = np.flatnonzero((known != known[cut]) | (ids.is_null().to_numpy(zero_copy_only=False) != (not ids[-1].is_valid)))
            cut = int(same[-1]) + 1 if len(same) else 0
            yield pa.Table.from_batches([*held, batch[:cut]])
            held, n_held, batch = [], 0, batch[cut:]
        held.append(batch)
        n_held += len(batch)
    if held:
        yield pa.Table.from_batches(held)


def sweep_parts(notes: DataFrame, hot: DataFrame | None, settings: SweepSettings, sweep: Callable,
                schema: str, others: DataFrame | None = None) -> tuple[DataFrame, DataFrame | None]:
    """What ``sweep`` makes of the notes of ordinary pieces, and the segments of the split pieces ``hot``, if any.

    ``sweep`` gets note rows sorted by piece as arrow batches, like ``_sweep_pieces``, and returns rows of ``schema``.
    ``others`` are rows of the same columns, which it gets among the notes of their piece.
    """
    n_parts, short = shuffle_partitions(notes.sparkSession), notes
    if hot is not None:
        short, long = (checked_join(notes, hot.select("piece_id"), "piece_id", how, max_broadcast_rows=settings.broadcast_rows)
                       for how in ("left_anti", "left_semi"))
        # the notes of a long piece often stand together in one file, which one task reads
        long = checkpointed(long.repartition(n_parts, "start_tick", "pitch"))
    rows = short.select("piece_id", "pitch", "start_tick", "end_tick", F.coalesce(bad_note_row(), F.lit(False)).alias("bad"))
    if others is not None:
        if hot is not None:
            others = checked_join(others, hot.select("piece_id"), "piece_id", "left_anti", max_broadcast_rows=settings.broadcast_rows)
        rows = rows.unionByName(others)
    swept = rows.repartition(n_parts, "piece_id").sortWithinPartitions("piece_id").mapInArrow(sweep, schema)
    if hot is None:
        return swept, None
    ev = _events(long, hot, n_parts, settings)
    ev = ev.withColumn("carry", F.lit(0)).unionByName(_carry_rows(long, hot, n_parts, settings))
    return swept, _mask_segments_from_events(ev, ["piece_id", "bucket"])


def mask_segments(notes: DataFrame, settings: SweepSettings | None = None,
                  profile: DataFrame | None = None, with_bad: bool = False, summed: bool = False) -> DataFrame:
    """Segments of every valid piece with the sounding set as lane masks:
    ``piece_id, at_tick, duration, m0, m1, m2``.  ``with_bad`` adds one row of nulls per broken piece.
    ``summed`` gives one row per piece and sounding set instead, without ``at_tick``.

    Grouping on the three masks (fixed width, lossless for pitches 0..127) is much cheaper
    than grouping on arrays; decode with ``decode_masks`` after aggregating.
    """
    settings = settings or SweepSettings()
    hot = split_profile(notes, settings, profile)
    segments, split = sweep_parts(notes, hot, settings, partial(_total_pieces if summed else _sweep_pieces, with_bad=with_bad), _SEGMENTS)
    if split is None:
        return segments
    if summed:
        split = split.groupBy("piece_id", "m0", "m1", "m2").agg(F.sum("duration").alias("duration"))
    segments = segments.unionByName(split, allowMissingColumns=True)
    if with_bad:  # broken pieces that would be split never reach the sweep
        segments = segments.unionByName(hot.filter(F.col("bad") == 1).select("piece_id"), allowMissingColumns=True)
    return segments


def sounding_segments(notes: DataFrame, settings: SweepSettings | None = None,
                      profile: DataFrame | None = None) -> DataFrame:
    """Segments of every valid piece: ``piece_id, at_tick, duration, notes`` (any size)."""
    segments = mask_segments(notes, settings, profile)
    return segments.select("piece_id", "at_tick", "duration", decode_masks().alias("notes"))


def chord_segments(notes: DataFrame, min_notes: int = 3, settings: SweepSettings | None = None,
                   profile: DataFrame | None = None, by_shape: bool = False) -> DataFrame:
    """Segments in which at least ``min_notes`` pitches sound (octave doubles count).

    ``by_shape`` gives one row per piece and shape instead, whatever the transposition: the longest segment,
    or the earliest of equally long ones, with the ``duration`` of all of them.
    """
    def decoded(segments: DataFrame) -> DataFrame:
        return segments.filter(mask_size() >= min_notes).select("piece_id", "at_tick", "duration", decode_masks().alias("notes"))

    if not by_shape:
        return decoded(mask_segments(notes, settings, profile))
    settings = settings or SweepSettings()
    totals, split = sweep_parts(notes, split_profile(notes, settings, profile), settings, _total_shapes, _SEGMENTS)
    if split is None:
        return decoded(totals)
    longest = F.max_by(F.struct("at_tick", "notes"), F.struct("duration", -F.col("at_tick")))
    split = decoded(split).groupBy("piece_id", shape("notes")).agg(longest.alias("longest"), F.sum("duration").alias("duration"))
    return decoded(totals).unionByName(split.select("piece_id", "longest.at_tick", "duration", "longest.notes"))


def piece_mask_totals(notes: DataFrame, min_notes: int = 3, settings: SweepSettings | None = None,
                      profile: DataFrame | None = None, with_bad: bool = False) -> DataFrame:
    """``piece_id, m0, m1, m2, duration``: like ``piece_chord_totals``, with the chords as lane masks."""
    totals = mask_segments(notes, settings, profile, with_bad, summed=True).filter((mask_size() >= min_notes) | F.col("m0").isNull())
    return totals.drop("at_tick")


def piece_chord_totals(notes: DataFrame, min_notes: int = 3, settings: SweepSettings | None = None,
                       profile: DataFrame | None = None, with_bad: bool = False) -> DataFrame:
    """Per valid piece and voicing of at least ``min_notes`` pitches: total ticks (bigint).

    Aggregates on the masks and decodes only the distinct (piece, voicing) rows.  ``with_bad`` adds a row
    with null notes and ticks for each broken piece.
    """
    totals = piece_mask_totals(notes, min_notes, settings, profile, with_bad)
    return totals.select("piece_id", decode_masks().alias("notes"), "duration")
