"""Jobs over sets of pitch classes, against plain comparisons of all rows."""

import random
from collections import defaultdict

import pytest

from chordstats.plans import chord_sets
from tests.helpers import pieces

FRAGMENTS = "fragment_id int, piece_id bigint, notes array<int>, duration double"


def family(notes):
    return min(tuple(sorted({(note - root) % 12 for note in notes})) for root in notes)


def chord_of(chord_id):
    return family([int(note) for note in chord_id.split(".")])


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    ids = [1, 2, 32_768, 32_769, 70_000, 5_000_000_000]
    found = [(rng.randrange(5), rng.choice(ids), sorted(rng.sample(range(40, 80), rng.randrange(2, 7))), float(rng.randrange(9)))
             for _ in range(400)]
    return [*found, (1, 1, None, None), (1, 2, [60, 64, 67], None), (2, 70_000, [60, 63, 67], 1.0), (2, 70_000, [48, 64, 67], 1.0)]


def test_pieces_that_hold_all_chords(spark, folder, rows):
    held = defaultdict(set)
    for _, piece, notes, _ in rows:
        if notes:
            held[family(notes)].add(piece)
    questions = [*chord_sets.QUESTIONS, ("0.3.7",), ("0.3.7", "0.3.7", "0.4.7"), ("0.1.2.3.4.5.6.7",)]
    found = chord_sets.pieces_with_chords(spark, folder(voicing_fragments=spark.createDataFrame(rows, FRAGMENTS)), questions).collect()
    expected = {(number, piece) for number, chords in enumerate(questions, 1)
                for piece in set.intersection(*(held[chord_of(chord)] for chord in chords))}
    assert len(found) == len(set(found)) and {tuple(row) for row in found} == expected
    assert (4, 70_000) in expected


def test_chords_inside_others(spark, folder, rows):
    data = folder(voicing_fragments=spark.createDataFrame(rows, FRAGMENTS))
    chords = [(piece, family(notes), duration or 0.0) for _, piece, notes, duration in rows if notes and len({n % 12 for n in notes}) >= 3]

    def lies_inside(one, other):
        return one != other and any({(note + x) % 12 for note in one} <= set(other) for x in range(12))

    expected = {}
    for chord in {chord for _, chord, _ in chords}:
        own = [(piece, duration) for piece, other, duration in chords if other == chord]
        larger = [(piece, duration) for piece, other, duration in chords if lies_inside(chord, other)]
        expected[chord] = (sum(d for _, d in own), sum(d for _, d in larger), len({p for p, _ in own + larger}))
    found = chord_sets.chords_in_larger_chords(spark, data).collect()
    assert {chord_of(row.chord_id): (row.own_duration, row.inside_duration, row.pieces) for row in found} == expected
    assert len(found) == len(expected)


def test_quantiles_of_lengths_stay_current(spark, tmp_path):
    rng = random.Random(7)
    catalog = pieces(spark, [(1, 10, 1), (2, 20, 1), (3, None, 1)])
    rows = [(i % 4, 1 + i % 3, rng.choice([[60, 64, 67], [55, 59, 62, 67], [60, 63, 67]]), rng.expovariate(0.01)) for i in range(9_000)]
    rows += [(0, 1, [60, 64, 67], None), (0, 9, [60, 64, 67], 1.0), (0, 1, [60, 72], 1.0)]
    path = str(tmp_path / "summaries")

    def frame(part):
        return spark.createDataFrame(part, FRAGMENTS)

    chord_sets.write_length_summaries(frame([row[:3] + (1e9,) if row[3] else row for row in rows if row[0] == 2]), catalog, path)
    chord_sets.write_length_summaries(frame([row for row in rows if row[0] != 2]), catalog, path)
    chord_sets.write_length_summaries(frame([row for row in rows if row[0] == 2]), catalog, path)
    lengths = defaultdict(list)
    for _, piece, notes, duration in rows:
        if piece < 3 and duration and len(notes) > 2:
            lengths[tuple(sorted({(note - notes[0]) % 12 for note in notes}))].append(duration / (10 * piece))
    found = chord_sets.merged_length_quantiles(spark.read.parquet(path)).collect()
    assert {tuple(row.cls): row.lengths for row in found} == {cls: len(values) for cls, values in lengths.items()}
    for row in found:
        for name, quantile in chord_sets.QUANTILES.items():
            values = lengths[tuple(row.cls)]
            assert sum(v < row[name] for v in values) / len(values) <= quantile + 0.01
            assert sum(v <= row[name] for v in values) / len(values) >= quantile - 0.01
