"""Most similar pieces, against a comparison of all pairs."""

import math
import random
from collections import Counter, defaultdict

import pytest

from chordstats.plans import similar

FRAGMENTS = "fragment_id int, piece_id bigint, notes array<int>, duration double"


def all_similarities(rows):
    """``piece -> {other: similarity}`` from every pair of pieces."""
    held = defaultdict(Counter)
    for _, piece, notes, duration in rows:
        chord = frozenset((note - min(notes)) % 12 for note in notes or ())
        if len(chord) >= 3:
            held[piece][chord] += duration or 0.0
    having = Counter(chord for chords in held.values() for chord in chords)
    weights = {p: {c: d * math.log(len(held) / having[c]) for c, d in chords.items()} for p, chords in held.items()}
    lengths = {p: math.sqrt(sum(w * w for w in chords.values())) for p, chords in weights.items()}
    weights = {p: chords for p, chords in weights.items() if lengths[p]}
    return {p: {q: sum(w * weights[q].get(c, 0) for c, w in weights[p].items()) / lengths[p] / lengths[q] for q in weights if q != p}
            for p in weights}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    chords = [sorted(rng.sample(range(48, 72), rng.randrange(3, 6))) for _ in range(120)]
    found = []
    for piece in range(240):
        style = chords[piece % 12 * 10:][:25]
        found += [(piece % 7, piece, rng.choice(style), float(rng.randrange(1, 50))) for _ in range(30)]
    # nine copies of one piece, each in another key and at another speed
    copied = [row for row in found if row[1] == 5]
    found += [(1, 1_000 + by, [note + by for note in notes], duration * by) for by in range(1, 10) for _, _, notes, duration in copied]
    return [*found, (0, 2_000, None, None), (0, 2_001, [60, 64, 67], None), (0, 2_002, [60, 64], 5.0), (0, 2_003, [], 1.0),
            (0, 2_004, [40, 41, 42, 43, 44, 45, 46, 47, 48, 49, 50, 51], 3.0), found[0], found[0]]


def check(found, rows, least):
    exact, got = all_similarities(rows), defaultdict(dict)
    for row in found:
        assert row.position not in got[row.piece_id] and row.similarity > 0
        assert row.similarity == pytest.approx(exact[row.piece_id][row.other_id], abs=1e-9)
        got[row.piece_id][row.position] = row.similarity
    wanted = [(piece, position, value) for piece, others in exact.items()
              for position, value in enumerate(sorted(others.values(), reverse=True)[:5], 1) if value > 1e-12]
    assert len(found) == len({(row.piece_id, row.other_id) for row in found}) <= len(wanted)
    near = sum(got[piece].get(position, 0) >= 0.95 * value for piece, position, value in wanted)
    assert near >= least * len(wanted), near / len(wanted)


def test_one_cell_is_exact(spark, rows):
    check(similar.most_similar(spark.createDataFrame(rows, FRAGMENTS)).collect(), rows, 1)


def test_many_cells_and_blocks(spark, rows, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_VECTORS", 7)
    check(similar.most_similar(spark.createDataFrame(rows, FRAGMENTS), cell_vectors=8).collect(), rows, 0.95)


@pytest.mark.parametrize("most_visited, least", [(0, 1), (1, 0.95)])
def test_all_vectors_or_cells(spark, rows, monkeypatch, most_visited, least):
    monkeypatch.setattr(similar, "MOST_VISITED", most_visited)
    monkeypatch.setattr(similar, "BLOCK_VECTORS", 8)
    check(similar.most_similar(spark.createDataFrame(rows, FRAGMENTS), cell_vectors=8).collect(), rows, least)


def test_vectors_without_groups_are_copied_once_per_block(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(0, piece, sorted(rng.sample(range(48, 72), 4)), float(rng.randrange(1, 50))) for piece in range(300) for _ in range(40)]
    copied = []
    compare_all = similar._nearest_of_all
    monkeypatch.setattr(similar, "_nearest_of_all", lambda *given: copied.append(given[1]) or compare_all(*given))
    check(similar.most_similar(spark.createDataFrame(rows, FRAGMENTS), cell_vectors=10).collect(), rows, 1)
    assert copied == [300]


def test_nothing_to_compare(spark):
    for few in ([], [(0, 1, None, None)], [(0, 1, [60, 64, 67], 1.0)], [(0, 1, [60, 64, 67], 1.0), (0, 2, [60, 63, 67], 1.0)]):
        assert similar.most_similar(spark.createDataFrame(few, FRAGMENTS)).collect() == []
