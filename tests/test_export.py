"""Exports and written stages: CSV round trips, adaptive threshold, partition reruns, restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from chordstats.plans import export as X
from chordstats.plans import notes as N
from chordstats.plans.codes import adaptive_threshold_rows
from chordstats.schema import FRAGMENTS
from chordstats.sources import sinks
from chordstats.sources.tables import read_note_events, read_pieces

CODES = "pcid smallint, digest string, frequency int, duration float"


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="chordstats-test-")


def test_adaptive_threshold_tightens_crowded_class_ids(spark):
    rows = [(144, "43", 12, 1.0), (144, "34", 9, 1.0), (144, "35", 6, 1.0), (144, "53", 4, 1.0),
            (42, "000", 12, 1.0), (42, "001", 6, 1.0), (42, "002", 4, 1.0)]
    kept = adaptive_threshold_rows(spark.createDataFrame(rows, CODES), tighten_above=2)
    got = sorted((r["pcid"], r["frequency"]) for r in kept.collect())
    assert got == [(42, 6), (42, 12), (144, 12)]


def test_pcid_csv_set_round_trip_keeps_text_digests(spark):
    rows = [(144, "43", 12, 1.5), (144, "", 20, 2.0), (42, "000", 7, 3.0), (42, "~1", 9, 1.0)]
    df = spark.createDataFrame(rows, CODES).select("pcid", "frequency", "duration", "digest")
    path = sinks.write_pcid_csv_set(df, os.path.join(_scratch(), "set"))
    back = sinks.read_pcid_csv_set(spark, path)
    assert X.export_differences(df, back).count() == 0
    assert back.filter(F.col("digest") == "").count() == 1
    first_lines = []
    for folder in sorted(os.listdir(path)):
        if folder.startswith("pcid="):
            files = [f for f in os.listdir(os.path.join(path, folder)) if f.endswith(".csv")]
            assert len(files) == 1
            with open(os.path.join(path, folder, files[0])) as fh:
                lines = fh.read().splitlines()
            assert lines[0] == "frequency,duration,digest"
            freqs = [int(line.split(",")[0]) for line in lines[1:]]
            assert freqs == sorted(freqs, reverse=True)
            first_lines.append(lines[1])
    assert '20,2.0,""' in first_lines


def test_pcid_export_readback_is_exact(spark, sf001):
    back = X.pcid_export_readback(spark, sf001, os.path.join(_scratch(), "out"))
    assert back.count() > 0


def test_rerun_of_one_batch_replaces_only_its_partition(spark, sf0001):
    out = os.path.join(_scratch(), "fragments")
    full = N.extract_fragments(spark, sf0001, out)
    batches = sorted(r[0] for r in full.select("fragment_id").distinct().collect() if r[0] is not None)
    before = {b: full.filter(F.col("fragment_id") == b).count() for b in batches}
    again = N.extract_fragments(spark, sf0001, out, batches=[batches[0]])
    after = {b: again.filter(F.col("fragment_id") == b).count() for b in batches}
    assert after == before
    stamp = {d: os.path.getmtime(os.path.join(out, d)) for d in os.listdir(out) if d.startswith("fragment_id=")}
    N.extract_fragments(spark, sf0001, out, batches=[batches[-1]])
    for d, t in stamp.items():
        if d != f"fragment_id={batches[-1]}":
            assert os.path.getmtime(os.path.join(out, d)) == t


def test_end_to_end_restarts_from_the_last_written_stage(spark, sf0001):
    whole = X.corpus_end_to_end(spark, sf0001, os.path.join(_scratch(), "run"))
    partial_dir = os.path.join(_scratch(), "run")
    # a run that stopped after its first stage: only the fragments exist, marked complete,
    # plus a half-written dictionary stage without its marker
    fragments = os.path.join(partial_dir, "fragments")
    N.write_fragments(X.extract_fragments_frame(spark, read_note_events(spark, sf0001),
                                                read_pieces(spark, sf0001)), fragments)
    open(os.path.join(fragments, X.STAGE_DONE), "w").close()
    stamp = os.path.getmtime(os.path.join(fragments, X.STAGE_DONE))
    os.makedirs(os.path.join(partial_dir, "dictionary"))
    resumed = X.corpus_end_to_end(spark, sf0001, partial_dir)
    assert X.export_differences(whole, resumed).count() == 0
    assert os.path.getmtime(os.path.join(fragments, X.STAGE_DONE)) == stamp
    for stage in ["dictionary", "classified", "class_export/csv", "shape_export", "by_pcid"]:
        assert os.path.exists(os.path.join(partial_dir, stage, X.STAGE_DONE))


def test_only_changed_class_files_are_written_anew(spark, folder, tmp_path):
    major, minor, augmented, diminished = "43", "34", "44", "33"
    rows = [(1, piece, notes, 1.0) for notes in ([60, 64, 67], [60, 63, 67], [60, 64, 68]) for piece in range(5)]
    id_of = {major: 1 << 7 | 1 << 4, minor: 1 << 8 | 1 << 4, augmented: 1 << 7 | 1 << 3, diminished: 1 << 8 | 1 << 5}
    old = [(id_of[major], major, 5, 5.0), (id_of[major], major, 4, 9.0), (id_of[minor], minor, 2, 5.0),
           (id_of[diminished], diminished, 6, 6.0), (1, diminished, 9, 9.0)]
    codes = spark.createDataFrame(old, CODES)
    data = folder(voicing_fragments=spark.createDataFrame(rows, FRAGMENTS), shape_codes=codes)
    published = tmp_path / "published"
    sinks.write_pcid_csv_set(X.published_codes(codes), str(published))

    def file_of(digest):
        return published / f"pcid={id_of[digest]}" / f"{id_of[digest]}.csv"

    before = file_of(major).stat()
    changes = X.export_changes(spark, data, str(published)).collect()
    assert {tuple(row) for row in changes} == {
        (id_of[minor], minor, "changed", 2, 5, 5.0, 5.0), (id_of[augmented], augmented, "added", None, 5, None, 5.0),
        (id_of[diminished], diminished, "removed", 6, None, 6.0, None)}
    assert (file_of(major).stat().st_ino, file_of(major).stat().st_mtime_ns) == (before.st_ino, before.st_mtime_ns)
    assert file_of(diminished).read_text() == "frequency,duration,digest\n"
    back = sinks.read_pcid_csv_set(spark, str(published)).collect()
    assert {row.digest: (row.pcid, row.frequency) for row in back} == {d: (id_of[d], 5) for d in (major, minor, augmented)}


def test_shapes_with_a_gap_beyond_the_alphabet_are_dropped(spark, folder):
    chords = ([20, 100, 60, 63], [20, 20, 90, 93], [60, 64, 67])
    rows = [(1, piece, notes, 1.0) for notes in chords for piece in (1, 2)]
    found = X.shape_export(spark, folder(voicing_fragments=spark.createDataFrame(rows, FRAGMENTS))).collect()
    assert [(row.digest, row.frequency, row.duration) for row in found] == [("43", 2, 2.0)]


def test_a_chord_with_a_repeated_pitch_does_not_stop_the_exports(spark, folder):
    chords = ([60, 64, 67, 67], [64, 60, 67], [60, 64, 67])  # the first two are made up as faulty
    rows = [(1, piece, notes, 1.0) for notes in chords for piece in range(5)]
    data = folder(voicing_fragments=spark.createDataFrame(rows, FRAGMENTS), shape_codes=spark.createDataFrame([], CODES))
    for export in (X.shape_export, X.pcid_export, X.pcid_export_readback):
        assert [(row.digest, row.frequency) for row in export(spark, data).collect()] == [("43", 5)]
    assert [(row.digest, row.change) for row in X.export_changes(spark, data).collect()] == [("43", "added")]
