"""Exports: class ids and shape digests with totals, and the per-class CSV set.

The class export holds one row per pitch-class set (``pcid``); the shape export one row per
transposition-free shape (``digest``, ``pcid``).  The per-class CSV set keeps, per class id,
popular shapes (frequency >= 5, or >= 10 where more than ``tighten_above`` remain) that two
hands can play, judged on the digest decoded as the original export filter decoded it (each
gap two smaller).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chordstats.functions import codes as C
from chordstats.operators import dictionary as D
from chordstats.plans.codes import CLEAN_CODES_SQL, DECODE_AS_WRITTEN_SQL, PLAYABLE_SQL, adaptive_threshold_rows, split_codes
from chordstats.plans.notes import (EXTRACT_FRAGMENTS_SQL, extract_fragments_frame, read_fragment_folder,
                                    write_fragments)
from chordstats.plans.shapes import (BY_CLASS_SQL, BY_SHAPE_SQL, DIGEST_OF_REL_SQL, GAPS_OF_REL_SQL, PCID_OF_CLS_SQL,
                                     class_rollup, classified_frame, classify, shape_rollup)
from chordstats.schema import CLASS_EXPORT
from chordstats.session import checkpointed, work_dir
from chordstats.sources.sinks import (read_csv, read_pcid_csv_set, write_csv, write_empty_pcid_csv, write_parquet,
                                      write_pcid_csv_set)
from chordstats.sources.tables import read_note_events, read_pieces, read_shape_codes


def class_export_frame(classified: DataFrame) -> DataFrame:
    """Pitch-class sets with at least 3 classes as class ids, narrowed for export."""
    rollup = class_rollup(classified)
    return rollup.select(C.checked_int("frequency").alias("frequency"),
                         F.col("duration").cast("float").alias("duration"),
                         C.class_id_strict("cls").alias("pcid"))


def shape_export_frame(classified: DataFrame) -> DataFrame:
    """Shapes with at least 3 classes as digests with class id.

    A shape with a gap that has no letter is dropped, whatever its other gaps are: one faulty chord,
    such as one that names a pitch twice, must not stop the export of all others.
    """
    rollup = shape_rollup(classified)
    # Tied to an aggregate output so the optimizer evaluates the digest once per shape after
    # the roll-up, instead of pushing the null test below it onto every fragment row.
    after_rollup = F.when(F.col("frequency").isNotNull() & C.has_digest("rel"), C.digest_unchecked("rel"))
    coded = rollup.select("frequency", "duration", "cls", after_rollup.alias("digest"))
    return coded.filter(F.col("digest").isNotNull()).select(
        C.checked_int("frequency").alias("frequency"),
        F.col("duration").cast("float").alias("duration"),
        C.class_id_strict("cls").alias("pcid"),
        "digest")


def pcid_export_frame(shape_export: DataFrame, tighten_above: int = 10_000, span: int = 17) -> DataFrame:
    """Rows of the per-class CSV set: popular per class id, then playable as decoded as written."""
    popular = adaptive_threshold_rows(shape_export, tighten_above=tighten_above)
    playable = C.playable(C.decode_digest("digest", "as_written"), span)
    return popular.filter(playable).select("pcid", "frequency", "duration", "digest")


def class_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Class export of the dictionary, written as parquet and as CSV with header."""
    out = out_dir or work_dir(spark, "class_export")
    exported = class_export_frame(classified_frame(spark, data_dir))
    write_parquet(exported, f"{out}/parquet")
    back = spark.read.parquet(f"{out}/parquet")
    write_csv(back, f"{out}/csv")
    return back


def shape_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Shape export of the dictionary, written as parquet."""
    out = out_dir or work_dir(spark, "shape_export")
    write_parquet(shape_export_frame(classified_frame(spark, data_dir)), out)
    return spark.read.parquet(out)


def pcid_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                tighten_above: int = 10_000) -> DataFrame:
    """Per-class CSV set of the shape export; returns the rows written."""
    out = out_dir or work_dir(spark, "pcid_export")
    shapes = shape_export(spark, data_dir, f"{out}/shape_export")
    rows = pcid_export_frame(shapes, tighten_above)
    write_pcid_csv_set(rows, f"{out}/by_pcid")
    return rows


def export_differences(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Rows present on one side only (copies counted), tagged with the side they are missing from."""
    cols = ["pcid", "frequency", "duration", "digest"]
    missing = expected.select(*cols).exceptAll(actual.select(*cols)).withColumn("side", F.lit("missing"))
    extra = actual.select(*cols).exceptAll(expected.select(*cols)).withColumn("side", F.lit("unexpected"))
    return missing.unionByName(extra)


def pcid_export_readback(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-class CSV set, read it back with a fixed schema, and check it is exact.

    Returns the rows read back; stops with the differing rows if any row differs.
    """
    out = out_dir or work_dir(spark, "pcid_export_readback")
    expected = pcid_export(spark, data_dir, out)
    back = read_pcid_csv_set(spark, f"{out}/by_pcid")
    diff = export_differences(expected, back)
    bad = diff.limit(20).collect()
    if bad:
        raise ValueError(f"per-class CSV set differs from the export: {bad}")
    return back


def published_codes(codes: DataFrame) -> DataFrame:
    """The clean rows of a published code table, one per digest: the most frequent, then the longest."""
    clean, _ = split_codes(codes)
    best = F.max(F.struct("frequency", "duration")).alias("best")
    return clean.groupBy("pcid", "digest").agg(best).select("pcid", "best.frequency", "best.duration", "digest")


def code_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The digests that were added, removed or changed between two per-class exports."""
    sides = [rows.select("digest", *[F.col(name).alias(f"{side}_{name}") for name in ("pcid", "frequency", "duration")])
             for side, rows in (("old", old), ("new", new))]
    same = F.col("old_frequency").eqNullSafe(F.col("new_frequency")) & F.col("old_duration").eqNullSafe(F.col("new_duration"))
    change = (F.when(F.col("old_pcid").isNull(), "added").when(F.col("new_pcid").isNull(), "removed")
              .when(~same, "changed"))
    return (sides[0].join(sides[1], "digest", "full")
            .select(F.coalesce("new_pcid", "old_pcid").alias("pcid"), "digest", change.alias("change"),
                    "old_frequency", "new_frequency", "old_duration", "new_duration")
            .filter(F.col("change").isNotNull()))


def export_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What a fresh per-class export changes in the published code table, by digest.

    ``out_dir`` is the published per-class CSV set.  Only files of classes with changes are
    written anew; a class that has lost all its shapes keeps a file with the header alone.
    """
    new = checkpointed(pcid_export_frame(shape_export(spark, data_dir)))
    changes = checkpointed(code_changes(published_codes(read_shape_codes(spark, data_dir)), new))
    path = out_dir or work_dir(spark, "export_changes")
    touched = changes.select("pcid").distinct()
    write_pcid_csv_set(new.join(F.broadcast(touched), "pcid", "left_semi"), path, replace=True)
    for row in touched.join(new, "pcid", "left_anti").collect():  # at most one per class id
        write_empty_pcid_csv(spark, path, row.pcid)
    return changes


# Marker written into a stage folder once an attempt of the stage is complete; it holds the
# name of the attempt folder to read (empty: the stage folder itself holds the output).
STAGE_DONE = "_STAGE_DONE"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _done_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    """Folder holding the completed output of a stage, or None if no attempt completed."""
    marker, fs = _fs_path(spark, f"{stage_dir}/{STAGE_DONE}")
    if not fs.exists(marker):
        return None
    stream = fs.open(marker)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        name = (reader.readLine() or "").strip()
    finally:
        stream.close()
    return f"{stage_dir}/{name}" if name else stage_dir


def _mark_stage_done(spark: SparkSession, stage_dir: str, attempt: str) -> None:
    marker, fs = _fs_path(spark, f"{stage_dir}/{STAGE_DONE}")
    out = fs.create(marker, True)
    try:
        out.write(bytearray(attempt.encode("utf-8")))
    finally:
        out.close()


def corpus_end_to_end(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      min_frequency: int = 2, tighten_above: int = 10_000) -> DataFrame:
    """Whole run from note events to the per-class CSV set.

    Stages, each under ``out_dir``: ``fragments`` (partitioned by fragment_id),
    ``dictionary``, ``classified``, ``class_export`` (parquet and CSV), ``shape_export``,
    ``by_pcid`` (one CSV per class id).  Every attempt of a stage writes a new folder
    ``<stage>/attempt=<id>``; the marker ``<stage>/_STAGE_DONE``, written after the files,
    names the completed one.  A stage with a marker is read back instead of recomputed, so a
    stopped run restarts from the last written stage, and nothing already written is removed.
    Returns the rows of the per-class CSV set as read back.
    """
    out = out_dir or work_dir(spark, "corpus_end_to_end")

    def stage(name: str, build, writer=write_parquet, reader=None):
        stage_dir = f"{out}/{name}"
        path = _done_attempt(spark, stage_dir)
        if path is None:
            attempt = f"attempt={uuid.uuid4().hex}"
            path = f"{stage_dir}/{attempt}"
            writer(build(), path)
            _mark_stage_done(spark, stage_dir, attempt)
        return reader(path) if reader else spark.read.parquet(path)

    fragments = stage(
        "fragments",
        lambda: extract_fragments_frame(spark, read_note_events(spark, data_dir), read_pieces(spark, data_dir)),
        writer=write_fragments, reader=lambda p: read_fragment_folder(spark, p))
    dictionary = stage("dictionary", lambda: D.build_dictionary(fragments, min_frequency))
    classified = stage("classified", lambda: classify(dictionary))
    class_rows = stage("class_export/parquet", lambda: class_export_frame(classified))
    stage("class_export/csv", lambda: class_rows, writer=write_csv,
          reader=lambda p: read_csv(spark, p, CLASS_EXPORT))
    shapes = stage("shape_export", lambda: shape_export_frame(classified))
    return stage("by_pcid", lambda: pcid_export_frame(shapes, tighten_above),
                 writer=write_pcid_csv_set, reader=lambda p: read_pcid_csv_set(spark, p))


# DuckDB reference SQL, built on the roll-up SQL of the classification jobs.

CLASS_EXPORT_SQL = f"""
SELECT CAST(frequency AS INTEGER) AS frequency, CAST(duration AS FLOAT) AS duration,
       {PCID_OF_CLS_SQL.format(c='cls')} AS pcid
FROM ({BY_CLASS_SQL})
"""

SHAPE_EXPORT_SQL = f"""
SELECT CAST(frequency AS INTEGER) AS frequency, CAST(duration AS FLOAT) AS duration, pcid, digest FROM (
  SELECT frequency, duration, {PCID_OF_CLS_SQL.format(c='cls')} AS pcid,
         CASE WHEN len(rel) <= 1 THEN '' ELSE {DIGEST_OF_REL_SQL} END AS digest
  FROM ({BY_SHAPE_SQL}) WHERE len(list_filter({GAPS_OF_REL_SQL}, lambda g: g NOT BETWEEN 1 AND 66)) = 0)
"""

PCID_EXPORT_SQL = f"""
WITH p AS (SELECT * FROM ({SHAPE_EXPORT_SQL}) WHERE frequency >= 5),
     n AS (SELECT pcid, count(*) AS rows FROM p GROUP BY pcid),
     k AS (SELECT p.* FROM p JOIN n ON p.pcid = n.pcid WHERE n.rows <= 10000 OR p.frequency >= 10)
SELECT pcid, frequency, duration, digest FROM (SELECT *, {DECODE_AS_WRITTEN_SQL} AS rel FROM k)
WHERE {PLAYABLE_SQL.format(rel='rel')}
"""

EXPORT_CHANGES_SQL = f"""
WITH new AS ({PCID_EXPORT_SQL}),
old AS (SELECT DISTINCT ON (digest) * FROM ({CLEAN_CODES_SQL}) ORDER BY digest, frequency DESC, duration DESC)
SELECT coalesce(new.pcid, old.pcid) AS pcid, coalesce(new.digest, old.digest) AS digest,
       CASE WHEN old.digest IS NULL THEN 'added' WHEN new.digest IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old.frequency AS old_frequency, new.frequency AS new_frequency,
       old.duration AS old_duration, new.duration AS new_duration
FROM old FULL JOIN new ON old.digest = new.digest
WHERE old.digest IS NULL OR new.digest IS NULL OR old.frequency <> new.frequency OR old.duration <> new.duration
"""

CORPUS_END_TO_END_SQL = PCID_EXPORT_SQL.replace(
    "FROM voicing_fragments", f"FROM ({EXTRACT_FRAGMENTS_SQL}) AS voicing_fragments")
