"""Chord lengths in real time, with results worked out by hand."""

import random

import pytest
from pyspark.sql import functions as F

from chordstats.operators.sweep import SweepSettings, mask_segments, mask_size
from chordstats.operators.tempo import chord_times, piece_chord_times
from chordstats.plans import notes
from tests.helpers import chords, notes_frame, pieces

C_MAJOR, A_MINOR = (60, 64, 67), (57, 60, 64)
TEMPOS = "piece_id bigint, tick bigint, us_per_quarter int"


def test_chords_are_timed_part_by_part(spark, folder):
    rows = chords(1, (C_MAJOR, 0, 40), (A_MINOR, 50, 60)) + chords(2, (C_MAJOR, 0, 10)) + chords(3, (C_MAJOR, 0, 10))
    rows += chords(4, (A_MINOR, 5, 5))  # hangs after its only tick: no time, but one more piece
    tempos = [(1, 10, 1_000_000), (1, 10, 900_000), (1, 20, None), (1, 20, 0), (1, 30, 2_000_000), (1, 30, 2_000_000),
              (1, 45, 250_000), (1, 99, 7), (3, 0, 1), (9, 0, 5)]
    data = folder(note_events=notes_frame(spark, rows), tempo_events=spark.createDataFrame(tempos, TEMPOS),
                  pieces=pieces(spark, [(1, 10, 1), (2, 5, 1), (3, 0, 1), (4, 10, 1)]))
    found = {tuple(row.notes): (row.seconds, row.frequency) for row in notes.seconds_dictionary(spark, data).collect()}
    # piece 1: one quarter at 0.5 s, two at 1 s, one at 2 s, then one at 0.25 s; piece 2: two at 0.5 s
    assert found == {C_MAJOR: (pytest.approx(0.5 + 2 + 2 + 1), 2), A_MINOR: (pytest.approx(0.25), 2)}


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_ranges_do_not_change_the_times(spark, partitions):
    played = [((C_MAJOR, A_MINOR)[i % 2], 10 * i, 10 * i + 7) for i in range(60)] + [(C_MAJOR, 1000, 5000)]
    segments = mask_segments(notes_frame(spark, chords(1, *played) + chords(2, (C_MAJOR, 3, 9))))
    changes = [(1, tick, 100 + tick) for tick in [*range(5, 600, 9), *range(1100, 4000, 50)]]
    found = piece_chord_times(segments, spark.createDataFrame(changes, TEMPOS), partitions)

    def at(tick):
        return max((100 + t for _, t, _ in changes if t <= tick), default=500_000)

    expected = {}
    for pitches, start, end in played:
        expected[pitches] = expected.get(pitches, 0) + sum(at(tick) for tick in range(start, end))
    times = sorted(row.tempo_ticks for row in found.filter(F.col("piece_id") == 1).collect())
    assert times == sorted(expected.values())
    assert [row.tempo_ticks for row in found.filter(F.col("piece_id") == 2).collect()] == [3_000_000.0]


@pytest.mark.parametrize("hot_rows", [2_000_000, 100])
def test_pieces_are_timed_while_they_are_swept(spark, hot_rows):
    rng, rows = random.Random(4), []
    for piece in range(1, 30):
        for _ in range(rng.choice([1, 20, 60])):
            start = rng.randrange(500)
            rows += chords(piece, (rng.choice([C_MAJOR, A_MINOR]), start, start + rng.randrange(60)))
    changes = [(rng.randrange(40), rng.randrange(-50, 600), rng.choice([None, 0, 1, 400_000, 700_000])) for _ in range(400)]
    played, tempos = notes_frame(spark, rows), spark.createDataFrame(changes, TEMPOS)
    found = chord_times(played, tempos, settings=SweepSettings(hot_rows=hot_rows, bucket_rows=40))
    expected = piece_chord_times(mask_segments(played).filter(mask_size() >= 3), tempos)
    columns = ["piece_id", "m0", "m1", "m2", "tempo_ticks"]
    assert sorted(found.select(columns).collect()) == sorted(expected.select(columns).collect())
    if hot_rows > len(rows):
        plan = found._jdf.queryExecution().toString()
        assert "rangepartitioning" not in plan.split("== Physical Plan ==")[1]
