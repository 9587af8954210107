"""Roll-ups, catalog, partial totals and code tables on a few rows, with results worked out by hand."""

from collections import Counter
from datetime import datetime, timedelta

from chordstats.plans import catalog, codes, notes, partials
from chordstats.schema import NOTE_EVENTS, PARTIAL_TOTALS, PIECES
from tests.helpers import chords, norm, notes_frame

C_MAJOR, D_MAJOR, WIDE_C, A_MINOR, FIFTH = [60, 64, 67], [62, 66, 69], [60, 72, 76, 79], [57, 60, 64], [57, 64]
MAJOR, MINOR = (0, 4, 7), (0, 3, 7)


def found(df, *columns):
    """Rows with how often each occurs."""
    return Counter(norm(tuple(row)) for row in df.select(*columns or df.columns).collect())


def catalog_rows(spark, *rows):
    """Catalog of (piece, path, collection, ticks per quarter, status)."""
    return spark.createDataFrame([(i, path, group, tpq, 1, 1, status, None, None, 1) for i, path, group, tpq, status in rows], PIECES)


def test_totals_per_collection_and_in_quarter_notes(spark, folder):
    rows = [row for piece, chord, end in ((1, C_MAJOR, 40), (2, C_MAJOR, 10), (3, C_MAJOR, 7), (4, A_MINOR, 5))
            for row in chords(piece, (chord, 0, end))]
    data = folder(note_events=notes_frame(spark, rows), pieces=catalog_rows(
        spark, (1, "1", "a", 10, "ok"), (2, "2", "a", 5, "ok"), (4, "4", "b", 0, "ok")))
    assert found(notes.collection_voicing_totals(spark, data), "collection", "notes", "duration", "pieces") == Counter(
        [("a", tuple(C_MAJOR), 50, 2), (None, tuple(C_MAJOR), 7, 1), ("b", tuple(A_MINOR), 5, 1)])
    assert found(notes.quarter_note_dictionary(spark, data), "notes", "quarters", "frequency") == Counter([(tuple(C_MAJOR), 6.0, 2)])


def test_late_rows_arrive_more_than_a_day_after_the_first(spark, folder):
    first = datetime(2024, 1, 1)
    delays = [(1, 0), (1, 86_400), (1, 86_401.5), (2, 90_000)]
    rows = [(piece, 0, 60, 64, tick, tick + 1, first + timedelta(seconds=delay)) for tick, (piece, delay) in enumerate(delays)]
    data = folder(note_events=spark.createDataFrame(rows, NOTE_EVENTS))
    assert found(notes.late_note_rows(spark, data), "piece_id", "start_tick", "delay_seconds") == Counter([(1, 2, 86_401)])


def test_catalog_problems(spark, folder):
    data = folder(pieces=catalog_rows(spark, (1, "a.mid", "c", 10, "ok"), (2, "a.mid", "c", 0, "ok"),
                                      (3, "A.mid", "c", None, "corrupt"), (4, "b.mid", "c", 10, "ok")))
    assert found(catalog.catalog_validation(spark, data), "piece_id", "path", "reasons") == Counter(
        [(2, "a.mid", "no_resolution,duplicate_path"), (3, "A.mid", "not_ok,no_resolution")])
    assert found(catalog.duplicate_files(spark, data), "path", "n_pieces", "piece_ids", "keep_id") == Counter([("a.mid", 2, (1, 2), 1)])


def test_partial_totals(spark, folder):
    rows = [("summary", [1, 2], 1.0, 2), ("rare", [1, 2], 2.0, 1), ("rescued", [1, 2], 9.0, 9), ("remainder_0", [3], 1.0, 3),
            ("agg_step_2", None, 4.0, 1), ("summary", None, 1.0, 1), ("rare", [5], 1.0, 2), ("rare", [5], 1.0, 2), ("Summary", [5], 7.0, 7)]
    data = folder(partial_totals=spark.createDataFrame(rows, PARTIAL_TOTALS))
    assert found(partials.final_union_totals(spark, data), "notes", "duration", "frequency") == Counter(
        [((1, 2), 3.0, 3), (None, 5.0, 2), ((5,), 2.0, 4)])
    assert found(partials.frequency_exceptions(spark, data), "stage", "notes", "frequency") == Counter(
        {("remainder_0", (3,), 3): 1, ("rare", (5,), 2): 2})


def test_code_table(spark, folder):
    # the digests 43 and 79 both stand for a major chord, class 144; 34 is a minor chord, class 272
    rows = [(144, "43", 5, 1.0), (144, "43", 5, 1.0), (144, "79", 8, 1.0), (144, "34", 9, 1.0), (144, "34", 9, 1.0),
            (144, "4!", 9, 1.0), (3000, "43", 9, 1.0), (144, None, 9, 1.0)]
    data = folder(shape_codes=spark.createDataFrame(rows, "pcid smallint, digest string, frequency int, duration float"))
    assert found(codes.code_consistency(spark, data), "pcid", "digest", "expected_pcid") == Counter([(144, "34", 272)])
    assert found(codes.shape_codes_quarantine(spark, data), "pcid", "digest", "reason") == Counter(
        {(144, "34", "pcid_mismatch"): 2, (144, "4!", "bad_letter"): 1, (3000, "43", "pcid_out_of_range"): 1, (144, None, "null_digest"): 1})
    assert found(codes.shapes_for_class(spark, data, 144), "position", "digest", "frequency") == Counter([(1, "79", 8), (2, "43", 5)])
