"""The dictionary streams on files as they may arrive: in parts, rewritten, late, or again after a lost checkpoint."""

import pytest
from pyspark.errors import StreamingQueryException

from chordstats.operators.dictionary import dictionary_exact
from chordstats.operators.sweep import SweepSettings
from chordstats.plans.notes import notes_dictionary_frame
from chordstats.streaming.dictionary import fragment_dictionary, note_dictionary, start_fragment_dictionary_stream, start_note_dictionary_stream
from tests.helpers import chords, notes_frame

FRAGMENT = "fragment_id int, piece_id bigint, notes array<int>, duration double"
FIRST = [(1, 1, [60, 64, 67], 4.0), (1, 1, [60, 64, 67], 2.0), (1, 2, [60, 64, 67], 1.0), (1, 2, [48, 52, 55], 3.0),
         (1, 3, None, None), (2, 9, [60, 64, 67], 5.0)]


def write(spark, rows, folder, files):
    frame = spark.createDataFrame(rows, FRAGMENT).repartition(files)
    frame.write.mode("append").parquet(folder)
    return frame


def totals(frame):
    return sorted(((tuple(r.notes or ()), r.duration, r.frequency) for r in frame.collect()))


def run(spark, root, checkpoint="checkpoint"):
    start_fragment_dictionary_stream(spark, f"{root}/landing", f"{root}/state", f"{root}/{checkpoint}").awaitTermination()
    return totals(fragment_dictionary(spark, f"{root}/state"))


def test_fragments_in_parts_and_rewritten(spark, tmp_path):
    frame = write(spark, FIRST, f"{tmp_path}/landing", 3)
    assert run(spark, tmp_path) == totals(dictionary_exact(frame))
    anew = [(1, 1, [60, 64, 67], 10.0)]
    write(spark, anew, f"{tmp_path}/landing", 1)
    assert run(spark, tmp_path) == totals(dictionary_exact(spark.createDataFrame(anew + FIRST[-1:], FRAGMENT)))
    assert run(spark, tmp_path, "new_checkpoint") == run(spark, tmp_path)
    (tmp_path / "landing" / "other.parquet").write_bytes(next((tmp_path / "landing").glob("part-*")).read_bytes())
    with pytest.raises(StreamingQueryException, match="without a write"):
        run(spark, tmp_path)


def test_late_notes_replace_the_chords_of_their_piece(spark, tmp_path):
    first = chords(1, ((60, 64, 67), 0, 10)) + chords(2, ((60, 64, 67), 0, 10)) + chords(3, ((60, 64, 67), 0, 10))
    late = [(1, 0, 71, 0, 10), (2, 0, 200, 3, 4), (2, 0, 200, 3, 4)]
    silent = [(4, 0, 60, 0, 5)]
    for number, rows in enumerate((first, late + first[:3], silent)):
        notes_frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        for checkpoint in ["checkpoint", "new_checkpoint"][:1 + number // 2]:
            start_note_dictionary_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/state", f"{tmp_path}/{checkpoint}").awaitTermination()
    expected = notes_dictionary_frame(notes_frame(spark, first + late + silent))
    assert totals(note_dictionary(spark, f"{tmp_path}/state")) == totals(expected) == [
        ((), 0.0, 1), ((60, 64, 67), 10.0, 1), ((60, 64, 67, 71), 10.0, 1)]


def test_a_micro_batch_reads_only_what_holds_its_pieces(spark, tmp_path):
    first = [row for piece in range(100, 500) for row in chords(piece, ((60, 64, 67), 0, 10))]  # some in every folder
    others, late = chords(2, ((60, 64, 67), 0, 10)), [(2, 0, 71, 5, 10)]
    for rows in (first, others, late):
        notes_frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        start_note_dictionary_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/state", f"{tmp_path}/checkpoint").awaitTermination()
        if rows is first:  # made up for the test: the stored rows of the first pieces can no longer be read
            for file in (tmp_path / "state" / "note_rows").rglob("*.parquet"):
                file.write_bytes(b"damaged")
    assert totals(note_dictionary(spark, f"{tmp_path}/state")) == [((60, 64, 67), 4005.0, 401), ((60, 64, 67, 71), 5.0, 1)]


@pytest.mark.parametrize("hot_rows", [5, 8])
def test_notes_of_long_pieces_in_parts(spark, tmp_path, hot_rows):
    played = chords(1, ((60, 64, 67), 0, 10), ((59, 62, 67), 10, 30), ((60, 64, 67), 30, 35)) + [(None, 0, 60, 0, 5)]
    for rows in (played[9:], played[:4], played[4:9]):
        notes_frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        start_note_dictionary_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/state", f"{tmp_path}/checkpoint",
                                     settings=SweepSettings(hot_rows=hot_rows, bucket_rows=2)).awaitTermination()
    assert totals(note_dictionary(spark, f"{tmp_path}/state")) == [((59, 62, 67), 20.0, 1), ((60, 64, 67), 15.0, 1)]
