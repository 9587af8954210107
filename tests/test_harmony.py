"""Harmony jobs on small tables whose results are worked out by hand."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from chordstats.operators.sweep import SweepSettings, chord_segments, split_profile
from chordstats.plans import codes, harmony, notes
from tests.helpers import chords, notes_frame, pieces

C_MAJOR, A_MINOR, C7 = (60, 64, 67), (57, 60, 64), (60, 64, 67, 70)


def test_progressions_skip_rests_and_small_chords(spark, folder):
    up = [tuple(p + 5 for p in chord) for chord in (C_MAJOR, A_MINOR)]
    rows = chords(1, (C_MAJOR, 0, 10), ((50, 52), 12, 14), (C_MAJOR, 20, 30), (A_MINOR, 30, 40), (C_MAJOR, 50, 60))
    rows += chords(2, (up[0], 0, 10), (up[1], 10, 20))
    found = harmony.chord_progressions(spark, folder(note_events=notes_frame(spark, rows))).collect()
    major, minor = (0, 4, 7), (0, 3, 7)
    assert {(tuple(r.from_cls), r.move, tuple(r.to_cls)): (r.times, r.pieces, r.share) for r in found} == {
        (major, 9, minor): (2, 2, 1.0), (minor, 3, major): (1, 1, 1.0)}


def test_families_join_inversions_and_keys(spark, folder):
    rows = [(1, 1, [60, 64, 67], 4.0), (1, 1, [64, 67, 72], 2.0), (1, 2, [62, 66, 69, 74], 1.0), (1, 2, [60, 64, 67, 71], 1.0),
            (1, 3, [60, 72, 67], 9.0), (1, 3, None, None), (1, 4, [60, 64, 67], None)]
    table = spark.createDataFrame(rows, "fragment_id int, piece_id bigint, notes array<int>, duration double")
    found = harmony.chord_families(spark, folder(voicing_fragments=table)).collect()
    assert {r.chord_id: (r.pieces, r.duration, r.root_duration, r.share) for r in found} == {
        "0.4.7": (3, 7.0, 5.0, 0.875), "0.4.7.11": (1, 1.0, 1.0, 0.125)}


def test_examples_are_the_longest_pieces(spark, folder):
    rows = [row for i, length in ((1, 10), (2, 30), (3, 20), (4, 30), (5, 99)) for row in
            chords(i, (C_MAJOR, 0, 5), (C_MAJOR, 10, 10 + length))]
    data = folder(note_events=notes_frame(spark, rows), pieces=pieces(spark, [(1, 10, 1), (2, 10, 1), (3, 5, 1), (4, 10, 1), (5, None, 1)]))
    found = harmony.chord_examples(spark, data).orderBy("position").collect()
    assert [(tuple(r.rel), r.position, r.piece_id, r.path, r.quarters, r.at_tick) for r in found] == [
        ((0, 4, 7), 1, 3, "3.mid", 5.0, 10), ((0, 4, 7), 2, 2, "2.mid", 3.5, 10), ((0, 4, 7), 3, 4, "4.mid", 3.5, 10)]


@pytest.mark.parametrize("settings", [None, SweepSettings(hot_rows=100, bucket_rows=40)])
def test_longest_segment_of_each_shape(spark, settings):
    rng, rows = random.Random(3), []
    for piece, played in ((None, 9), (1, 9), (2, 60), (3, 60)):
        for i in range(played):
            steps = rng.choice([(0, 4, 7), (0, 4, 7), (0, 3, 90), (0, 43, 86), (0, 5)])
            low = rng.randrange(128 - steps[-1])
            rows += chords(piece, (tuple(low + step for step in steps), i * 10, i * 10 + rng.randrange(8)))
    expected = {}
    for row in chord_segments(notes_frame(spark, rows)).collect():
        same_shape = expected.setdefault((row.piece_id, tuple(note - row.notes[0] for note in row.notes)), [])
        same_shape.append((-row.duration, row.at_tick, row.notes))
    found = chord_segments(notes_frame(spark, rows), settings=settings, by_shape=True).collect()
    assert sorted(((row.piece_id, row.at_tick, row.notes, row.duration) for row in found), key=repr) == sorted(
        ((piece, *min(own)[1:], -sum(length for length, _, _ in own)) for (piece, _), own in expected.items()), key=repr)


def test_examples_shuffle_only_notes_and_the_best_of_each_task(spark, folder):
    data = folder(note_events=notes_frame(spark, chords(1, (C_MAJOR, 0, 5))), pieces=pieces(spark, [(1, 10, 1)]))
    plan = harmony.chord_examples(spark, data)._jdf.queryExecution().executedPlan().toString()
    assert plan.count(" Exchange") == 2


def test_two_deliveries_add_up(spark, folder):
    bad = [(1, 0, 200, 0, 1)]
    data = folder(note_events=notes_frame(spark, chords(1, (C_MAJOR, 0, 10)) + chords(2, (C7, 0, 3))),
                  second_note_events=notes_frame(spark, chords(1, (C7, 0, 9)) + bad + chords(3, (C_MAJOR, 0, 5))))
    assert {tuple(r.notes): r.duration for r in harmony.piece_totals_merge(spark, data).collect()} == {C_MAJOR: 15, C7: 3}


def test_melodic_codes(spark, folder):
    rows = [(0, digest, 1, 1.0) for digest in ("75R", "75O", "HQ", "", "!", None, "75R")]
    table = spark.createDataFrame(rows, "pcid short, digest string, frequency int, duration float")
    found = codes.melodic_codes(spark, folder(shape_codes=table)).collect()
    assert {r.digest: (r.melodic, r.melodic_as_written) for r in found} == {
        "75R": (True, True), "75O": (True, False), "HQ": (False, True), "": (False, False)}


def test_long_pieces_are_cut_by_rows_not_time(spark):
    rows = [(1, 0, 40 + i % 30, i * 2, i * 2 + 5) for i in range(4_000)] + [(1, 0, 60, 10 ** 11, 10 ** 11 + 1)]
    notes_ = notes_frame(spark, rows)
    settings = SweepSettings(hot_rows=1_000, bucket_rows=100)
    (hot,) = split_profile(notes_, settings).collect()
    starts = [sum(cut <= row[3] for cut in hot.cuts) for row in rows]
    assert max(starts.count(bucket) for bucket in set(starts)) <= 200
    split, whole = (chord_segments(notes_, 3, s).collect() for s in (settings, SweepSettings()))
    assert sorted(map(tuple, split), key=repr) == sorted(map(tuple, whole), key=repr)


def test_rerun_empties_a_batch_that_lost_its_rows(spark, tmp_path):
    catalog = pieces(spark, [(1, 480, 7), (2, 480, 8)])
    rows = chords(1, (C_MAJOR, 0, 10)) + chords(2, (C7, 0, 10))
    out = f"{tmp_path}/fragments"
    for name, own in (("before", rows), ("after", rows[3:])):
        notes_frame(spark, own).write.parquet(f"{tmp_path}/{name}/note_events.parquet")
        catalog.write.parquet(f"{tmp_path}/{name}/pieces.parquet")
    assert notes.extract_fragments(spark, f"{tmp_path}/before", out).count() == 2
    left = notes.extract_fragments(spark, f"{tmp_path}/after", out, batches=[7])
    assert [(r.fragment_id, r.piece_id) for r in left.collect()] == [(8, 2)]


def test_only_long_pieces_are_ranked_by_range(spark, tmp_path):
    rows = [(1, 0, 40 + i * 7 % 30, i, i + 9) for i in range(300)] + chords(2, (C_MAJOR, 0, 10), (C7, 20, 25))
    notes_frame(spark, rows).write.parquet(f"{tmp_path}/note_events.parquet")
    split, whole = (notes.piece_voicing_totals(spark, str(tmp_path), s).orderBy("piece_id", "position").collect()
                    for s in (SweepSettings(hot_rows=100, bucket_rows=50), None))
    assert split == whole


def test_families_of_chords_without_length_have_no_share(spark, folder):
    table = spark.createDataFrame([(1, 1, [60, 64, 67], 0.0), (1, 2, [60, 64, 67], None)],
                                  "fragment_id int, piece_id bigint, notes array<int>, duration double")
    found = harmony.chord_families(spark, folder(voicing_fragments=table)).collect()
    assert [(row.chord_id, row.pieces, row.duration, row.share) for row in found] == [("0.4.7", 2, 0.0, None)]


def test_central_chords_solve_the_equations(spark, folder):
    shapes = [(0, 4, 7), (0, 3, 7), (0, 5, 9), (0, 4, 7, 10), (0, 2, 7)]
    rng, rows = random.Random(5), []
    for piece in range(1, 8):
        played = [tuple(60 + rng.randrange(9) + note for note in rng.choice(shapes)) for _ in range(6)]
        rows += chords(piece, *((chord, i * 10, i * 10 + 10) for i, chord in enumerate(played)))
    rows += chords(9, ((60, 64, 67), 0, 5), ((60, 61, 62), 5, 9))  # no change leads on from the last chord
    data = folder(note_events=notes_frame(spark, rows))
    links = harmony.chord_progressions(spark, data).collect()
    classes = sorted({tuple(cls) for row in links for cls in (row.from_cls, row.to_cls)})
    weight = np.zeros((len(classes),) * 2)
    for row in links:
        weight[classes.index(tuple(row.to_cls)), classes.index(tuple(row.from_cls))] += row.pieces
    leaving = weight.sum(0)
    part = np.where(leaving > 0, weight / np.maximum(leaving, 1), 1 / len(classes))
    exact = np.linalg.solve(np.eye(len(classes)) - 0.85 * part, np.full(len(classes), 0.15 / len(classes)))
    found = {tuple(row.cls): row.score for row in harmony.central_chords(spark, data).collect()}
    assert sorted(found) == classes and (leaving == 0).any()
    assert np.allclose([found[cls] for cls in classes], exact, rtol=1e-6, atol=0)
