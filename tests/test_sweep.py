"""The sweep from note events to segments: hand cases, a brute-force walk, split pieces."""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from chordstats.operators import sweep as S
from chordstats.plans import notes as N
from chordstats.sources.tables import read_note_events
from tests.helpers import assert_same, notes_frame

# (piece, track, pitch, start, end); expected (piece, at, duration, notes)
HAND = [
    (1, 0, 60, 0, 10), (1, 0, 64, 0, 10), (1, 0, 67, 5, 10),
    (2, 0, 60, 0, 10), (2, 1, 60, 4, 6), (2, 0, 64, 0, 10),
    (3, 0, 60, 0, 5), (3, 0, 60, 5, 8),
    (4, 0, 64, 0, 10), (4, 0, 60, 2, 2), (4, 0, 60, 12, 14),
    (5, 0, 60, 0, 4), (5, 0, 64, 4, 4),
    (6, 0, 60, 0, 2), (6, 0, 62, 5, 6),
]
EXPECTED = {
    (1, 0, 5, (60, 64)), (1, 5, 5, (60, 64, 67)),
    (2, 0, 4, (60, 64)), (2, 4, 2, (60, 64)), (2, 6, 4, (64,)),
    (3, 0, 5, (60,)), (3, 5, 3, (60,)),
    (4, 0, 2, (64,)), (4, 2, 8, (60, 64)), (4, 10, 2, (60,)), (4, 12, 2, (60,)),
    (5, 0, 4, (60,)), (5, 4, 0, (64,)),
    (6, 0, 2, (60,)), (6, 5, 1, (62,)),
}


def _segments(df):
    return {(r["piece_id"], r["at_tick"], r["duration"], tuple(r["notes"])) for r in df.collect()}


def brute_force_segments(rows):
    """Plain event walk per piece, written from the rules, for comparison."""
    by_piece = defaultdict(list)
    bad = set()
    for piece, pitch, start, end in rows:
        if pitch is None or pitch < 0 or pitch > 127 or end < start:
            bad.add(piece)
        by_piece[piece].append((pitch, start, end))
    out = set()
    for piece, notes in by_piece.items():
        if piece in bad:
            continue
        at_tick = defaultdict(dict)
        for pitch, start, end in notes:
            at_tick[start][pitch] = 1
            at_tick[end].setdefault(pitch, 0)
        ticks = sorted(at_tick)
        sounding = set()
        for i, t in enumerate(ticks):
            for pitch, state in at_tick[t].items():
                if state:
                    sounding.add(pitch)
                else:
                    sounding.discard(pitch)
            if sounding:
                length = ticks[i + 1] - t if i + 1 < len(ticks) else 0
                out.add((piece, t, length, tuple(sorted(sounding))))
    return out


def test_hand_cases(spark):
    assert _segments(S.sounding_segments(notes_frame(spark, HAND))) == EXPECTED


def test_hand_cases_with_every_piece_split(spark):
    tiny = S.SweepSettings(hot_rows=1, bucket_rows=1)
    assert _segments(S.sounding_segments(notes_frame(spark, HAND), tiny)) == EXPECTED


def test_broken_piece_is_left_out(spark):
    # made-up broken rows: pitch 200, a null pitch, a note ending before it starts
    rows = HAND + [(7, 0, 60, 0, 4), (7, 0, 200, 1, 2), (8, 0, None, 0, 1), (8, 0, 60, 0, 3),
                   (9, 0, 60, 5, 4), (9, 0, 64, 0, 9)]
    got = _segments(S.sounding_segments(notes_frame(spark, rows)))
    assert got == EXPECTED


def test_matches_brute_force_on_small_tables(spark, sf0001):
    notes = read_note_events(spark, sf0001)
    rows = [(r[0], r[1], r[2], r[3]) for r in
            notes.select("piece_id", "pitch", "start_tick", "end_tick").collect()]
    assert _segments(S.sounding_segments(notes)) == brute_force_segments(rows)


def test_split_pieces_give_the_same_segments(spark, sf0001):
    notes = read_note_events(spark, sf0001)
    plain = S.sounding_segments(notes)
    split = S.sounding_segments(notes, S.SweepSettings(hot_rows=200, bucket_rows=50))
    assert plain.exceptAll(split).count() == 0
    assert split.exceptAll(plain).count() == 0


def test_copies_change_nothing(spark, sf0001):
    notes = read_note_events(spark, sf0001)
    doubled = notes.unionByName(notes.limit(500))
    assert _segments(S.sounding_segments(doubled)) == _segments(S.sounding_segments(notes))


def test_segments_match_reference_sql(spark, sf0001):
    assert_same(N.sounding_segments(spark, sf0001), N.SOUNDING_SEGMENTS_SQL, sf0001)


def test_onoff_events_match_reference_sql(spark, sf0001):
    assert_same(N.note_onoff_events(spark, sf0001), N.NOTE_ONOFF_EVENTS_SQL, sf0001)


def test_piece_totals_aggregate_masks_before_decoding(spark, sf0001):
    plan = S.piece_chord_totals(read_note_events(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_fragment_rows_hold_one_null_row_per_bad_piece(spark, sf0001):
    notes = read_note_events(spark, sf0001)
    rows = N.fragment_rows(notes)
    bad = S.quarantine_counts(notes).select("piece_id")
    nulls = rows.filter(F.col("notes").isNull())
    assert nulls.count() == bad.count()
    assert nulls.select("piece_id").exceptAll(bad).count() == 0


def test_piece_ranks_of_split_pieces_match_reference_sql(spark, sf0001):
    # tiny thresholds route every larger piece through the range-partitioned ranking
    tiny = S.SweepSettings(hot_rows=200, bucket_rows=50)
    assert_same(N.piece_voicing_totals(spark, sf0001, tiny), N.PIECE_VOICING_TOTALS_SQL, sf0001)


def test_broken_split_piece_is_left_out(spark):
    tiny = S.SweepSettings(hot_rows=1, bucket_rows=1)
    # made-up broken rows as above, in pieces that are all split into tick ranges
    rows = HAND + [(7, 0, 60, 0, 4), (7, 0, 200, 1, 2), (8, 0, None, 0, 1), (8, 0, 60, 0, 3),
                   (9, 0, 60, 5, 4), (9, 0, 64, 0, 9)]
    assert _segments(S.sounding_segments(notes_frame(spark, rows), tiny)) == EXPECTED


def test_onoff_events_of_split_pieces_match_reference_sql(spark, sf0001):
    tiny = S.SweepSettings(hot_rows=200, bucket_rows=50)
    assert_same(S.onoff_events(read_note_events(spark, sf0001), tiny), N.NOTE_ONOFF_EVENTS_SQL, sf0001)


def test_fragment_rows_of_split_pieces_are_the_same(spark, sf0001):
    notes = read_note_events(spark, sf0001)
    plain = N.fragment_rows(notes)
    split = N.fragment_rows(notes, S.SweepSettings(hot_rows=200, bucket_rows=50))
    assert plain.exceptAll(split).count() == 0
    assert split.exceptAll(plain).count() == 0


def test_pieces_are_swept_whole_from_small_batches(monkeypatch):
    monkeypatch.setattr(S, "SWEPT_ROWS", 3)
    notes = [(piece, 60 + i % 3, i * 10, i * 10 + 15, piece == 4) for piece in (None, 1, 2, 3, 4, 5) for i in range(7)]
    names = ["piece_id", "pitch", "start_tick", "end_tick", "bad"]
    rows = pa.Table.from_pydict(dict(zip(names, map(list, zip(*notes, strict=True)), strict=True)))

    def swept(size):
        return [row for batch in S._sweep_pieces(rows.to_batches(max_chunksize=size), True) for row in batch.to_pylist()]

    assert len(swept(100)) == 5 * 13 + 1
    for size in (1, 2, 5, 8):
        assert sorted(map(str, swept(size))) == sorted(map(str, swept(100)))
