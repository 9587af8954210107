"""Dictionary operators: hand cases, staged merge quirks and identities between stages."""

from __future__ import annotations

from pyspark.sql import functions as F

from chordstats.operators import dictionary as D
from chordstats.operators.staged import staged_dictionary
from chordstats.sources.tables import read_fragments, read_partial_totals

FRAGMENTS = "fragment_id int, piece_id bigint, notes array<int>, duration double"
K, L = [48, 52, 55], [50, 53, 57]


def _dict(df):
    return {(tuple(r["notes"]) if r["notes"] is not None else None): (r["duration"], r["frequency"])
            for r in df.collect()}


def test_staged_loses_single_rescued_rows_but_exact_does_not(spark):
    rows = [(0, 1, K, 10.0), (0, 2, K, 10.0), (1, 3, K, 5.0),
            (0, 1, L, 1.0), (1, 4, [40, 44, 47], 2.0), (2, 5, [41, 45, 48], 3.0)]
    df = spark.createDataFrame(rows, FRAGMENTS)
    exact = _dict(D.build_dictionary(df, 1))
    assert exact[tuple(K)] == (25.0, 3) and exact[tuple(L)] == (1.0, 1)
    assert tuple(L) not in _dict(D.build_dictionary(df, 2))
    staged = _dict(staged_dictionary(df))
    assert staged[tuple(K)] == (20.0, 2)
    assert staged[tuple(L)] == (1.0, 1)


def test_null_notes_group_and_never_match(spark):
    # made-up failed pieces: two in fragment 0, one in fragment 1
    rows = [(0, 7, None, None), (0, 8, None, None), (1, 9, None, None), (0, 1, K, 1.0), (0, 2, K, 1.0)]
    df = spark.createDataFrame(rows, FRAGMENTS)
    exact = _dict(D.dictionary_exact(df))
    assert exact[None] == (0.0, 3)
    split = D.prune_split(D.fragment_summary(df), 2)
    assert D.refuse_rescued(split).filter(F.col("notes").isNull()).count() == 0
    rare = _dict(D.refuse_rare(split))
    assert rare[None] == (0.0, 1)


def test_prune_split_keeps_every_row_and_tick(spark, sf0001):
    frags = read_fragments(spark, sf0001)
    summary = D.fragment_summary(frags)
    split = D.prune_split(summary, 2)
    assert split.count() == summary.count()
    total = frags.agg(F.sum("duration")).first()[0]
    assert split.agg(F.sum("duration")).first()[0] == total


def test_dictionary_does_not_depend_on_fragment_ids(spark, sf0001):
    frags = read_fragments(spark, sf0001)
    moved = frags.withColumn("fragment_id", (F.col("piece_id") % 3).cast("int"))
    a, b = D.build_dictionary(frags), D.build_dictionary(moved)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repeated_plus_remainder_keep_totals(spark, sf0001):
    partials = read_partial_totals(spark, sf0001)
    rep, rem = D.repeated_keys(partials), D.remainder_keys(partials)
    def sums(df):
        return df.agg(F.sum("duration"), F.sum("frequency")).first()
    a, b, c = sums(partials), sums(rep), sums(rem)
    assert a[0] == b[0] + c[0] and a[1] == b[1] + c[1]
