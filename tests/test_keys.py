"""Keys of chords against a dynamic program over whole pieces, and the jobs built on them."""

import random

import numpy as np
import pytest

from chordstats.operators.keys import best_keys as keys_together
from chordstats.operators.keys import chord_keys, key_worth, next_keys, worth_ahead
from chordstats.plans import keys
from tests.helpers import chords, notes_frame

CHORDS = "piece_id long, at_tick long, chord int, bass int"


def worth(pitches, key):
    tonic, third, scale = key % 12, *((4, (2, 5, 9, 11)) if key < 12 else (3, (2, 5, 8, 11)))
    degrees = [(pitch - tonic) % 12 for pitch in pitches]
    return sum(2 if d in (0, 7, third) else 1 if d in scale else -2 for d in degrees)


def best_keys(chords_, cost):
    """The best sequence of keys, with the future worth of every chord and key written out."""
    ahead = [[worth(chord, key) for key in range(24)] for chord in chords_]
    for i in range(len(ahead) - 2, -1, -1):
        for key in range(24):
            ahead[i][key] += max(ahead[i + 1][other] - cost * (other != key) for other in range(24))
    path = []
    for row in ahead:
        path.append(int(np.argmax([value - cost * (bool(path) and key != path[-1]) for key, value in enumerate(row)])))
    return path


@pytest.mark.parametrize("stretch", [1, 7, 1000])
def test_keys_do_not_depend_on_how_a_piece_is_cut(spark, stretch):
    rng, rows, expected = random.Random(1), [], {}
    for piece in range(12):
        sounding = []
        for place in range(rng.choice([1, 2, 40])):
            bass, above = rng.randrange(12), [0, *rng.sample(range(1, 12), rng.randrange(2, 4))]
            rows.append((piece, place * 5, sum(1 << note for note in above), bass))
            sounding.append([(bass + note) % 12 for note in above])
        path = best_keys(sounding, 3)
        for place, key in enumerate(path):
            expected[piece, place * 5] = place + 1, key, place == 0 or path[place - 1] != key
    found = chord_keys(spark.createDataFrame(rows, CHORDS), 3, stretch).collect()
    assert {(row.piece_id, row.at_tick): (row.place, row.key, row.starts) for row in found} == expected


def test_stretches_and_degrees(spark, folder):
    c_major = ((60, 64, 67), (65, 69, 72), (67, 71, 74), (60, 64, 67))
    played = [*c_major * 4, *[tuple(note + 6 for note in chord) for chord in c_major * 4]]
    rows = chords(1, *((chord, i * 10, i * 10 + 10) for i, chord in enumerate(played))) + chords(2, ((60, 63, 67), 0, 5))
    data = folder(note_events=notes_frame(spark, [*rows, *rows]))
    found = sorted(keys.key_stretches(spark, data).collect())
    # the repeated tonic between two rounds is one chord
    assert [tuple(row) for row in found] == [(1, 0, 0, "major", 13), (1, 160, 6, "major", 13), (2, 0, 0, "minor", 1)]
    table = {(row["mode"], row.degree, tuple(row.cls)): (row.times, row.pieces, row.share) for row in keys.chords_in_key(spark, data).collect()}
    major = (0, 4, 7)
    assert table == {("major", 0, major): (10, 1, 10 / 26), ("major", 5, major): (8, 1, 8 / 26), ("major", 7, major): (8, 1, 8 / 26),
                     ("minor", 0, (0, 3, 7)): (1, 1, 1.0)}


@pytest.mark.parametrize("cost", [0, 3, 20])
def test_stretches_looked_at_together_have_the_keys_that_they_have_alone(cost):
    rng = np.random.default_rng(cost)
    lengths = rng.integers(1, 30, 50)
    worth, after, before = key_worth(rng.integers(1, 4096, lengths.sum())), rng.integers(0, 9, (50, 24)), rng.integers(-1, 24, 50)
    alone = []
    for part, behind, key in zip(np.split(worth, np.cumsum(lengths)[:-1]), after, before, strict=True):
        ahead = worth_ahead(part, behind, cost)
        for i, step in enumerate(next_keys(ahead, cost)):
            key = ahead[0].argmax() if i == 0 and key < 0 else step[key]
            alone.append(key)
    assert keys_together(worth, lengths, after, before, cost).tolist() == alone
