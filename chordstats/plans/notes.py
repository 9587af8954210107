"""Jobs over note events (table ``note_events``) and the file catalog (``pieces``).

These jobs run the sweep (``operators.sweep``): valid pieces are cut into segments of constant
sounding pitch set; pieces with a broken row (null pitch, pitch outside 0..127, end before
start) are quarantined and contribute one null-notes row where a job says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chordstats.functions.codes import note_names
from chordstats.operators import dictionary as D
from chordstats.operators import sweep as S
from chordstats.operators.joins import checked_join
from chordstats.operators.ranking import positions_within
from chordstats.operators.tempo import chord_times
from chordstats.schema import FRAGMENTS
from chordstats.session import checkpointed, work_dir
from chordstats.sources.sinks import write_parquet, write_partitioned
from chordstats.sources.tables import read_note_events, read_pieces, read_table

# Catalog and per-piece tables are broadcast only up to this many rows, else shuffle-joined.
PIECE_BROADCAST_ROWS = 2_000_000


def note_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pieces with broken note rows and counts of each kind; their rows go to a quarantine table."""
    notes = read_note_events(spark, data_dir)
    counts = checkpointed(S.quarantine_counts(notes))
    bad_rows = checked_join(notes, counts.select("piece_id"), "piece_id", "left_semi",
                            max_broadcast_rows=PIECE_BROADCAST_ROWS)
    bad_rows.write.parquet(out_dir or work_dir(spark, "note_quarantine"))
    return counts


def note_onoff_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-pitch on/off state per tick of valid pieces (state 1 when any on falls there)."""
    return S.onoff_events(read_note_events(spark, data_dir))


def sounding_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of constant sounding pitch set of every valid piece, any size."""
    return S.sounding_segments(read_note_events(spark, data_dir))


def chord_segments(spark: SparkSession, data_dir: str, min_notes: int = 3) -> DataFrame:
    """Segments in which at least three pitches sound together."""
    return S.chord_segments(read_note_events(spark, data_dir), min_notes)


def piece_voicing_totals(spark: SparkSession, data_dir: str,
                         settings: S.SweepSettings | None = None) -> DataFrame:
    """Per piece: total ticks of each voicing of at least three pitches and its rank in the piece.

    A piece with at most ``settings.hot_rows`` note rows has at most twice as many chords,
    so its rank is a window per piece.  Only longer pieces are numbered in a range-partitioned
    order, which spreads each of them over several tasks.
    """
    settings = settings or S.SweepSettings()
    notes = read_note_events(spark, data_dir)
    profile = checkpointed(S.piece_profile(notes))
    totals = S.piece_chord_totals(notes, 3, settings, profile)
    order = [F.desc("duration"), F.asc("notes")]
    window = F.row_number().over(Window.partitionBy("piece_id").orderBy(*order)).cast("int")
    long_pieces = profile.filter(F.col("n_rows") > settings.hot_rows).select("piece_id")
    if long_pieces.isEmpty():
        return totals.withColumn("position", window)
    totals = checkpointed(totals)
    long, short = (checked_join(totals, long_pieces, "piece_id", how, max_broadcast_rows=PIECE_BROADCAST_ROWS)
                   for how in ("left_semi", "left_anti"))
    ranked = positions_within(long, ["piece_id"], order, "position", max_broadcast_groups=PIECE_BROADCAST_ROWS)
    return short.withColumn("position", window).unionByName(
        ranked.withColumn("position", F.col("position").cast("int")))


def _catalog(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_pieces(spark, data_dir).select("piece_id", *cols)


def collection_voicing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collection and voicing: total ticks and number of pieces; no catalog row: null."""
    totals = S.piece_chord_totals(read_note_events(spark, data_dir))
    joined = checked_join(totals, _catalog(spark, data_dir, "collection"), "piece_id", "left",
                          max_broadcast_rows=PIECE_BROADCAST_ROWS)
    return (joined.groupBy("collection", "notes")
            .agg(F.sum("duration").cast("bigint").alias("duration"),
                 F.count(F.lit(1)).cast("bigint").alias("pieces")))


def quarter_note_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary with durations in quarter notes: each piece's ticks over its ticks_per_quarter.

    Pieces without a usable resolution (null or not positive) are left out.
    """
    totals = S.piece_chord_totals(read_note_events(spark, data_dir))
    tpq = _catalog(spark, data_dir, "ticks_per_quarter").filter(F.col("ticks_per_quarter") > 0)
    joined = checked_join(totals, tpq, "piece_id", "inner", max_broadcast_rows=PIECE_BROADCAST_ROWS)
    return (joined.groupBy("notes")
            .agg(F.sum(F.col("duration") / F.col("ticks_per_quarter")).cast("double").alias("quarters"),
                 F.count(F.lit(1)).cast("bigint").alias("frequency")))


def seconds_dictionary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For how many seconds each chord sounds, by every tempo change of every piece, and in how many pieces.

    Written as parquet, longest first.  Pieces without a usable resolution are left out.
    """
    times = chord_times(read_note_events(spark, data_dir), read_table(spark, data_dir, "tempo_events"))
    resolution = _catalog(spark, data_dir, "ticks_per_quarter").filter(F.col("ticks_per_quarter") >= 1)
    joined = checked_join(times, resolution, "piece_id", "inner", max_broadcast_rows=PIECE_BROADCAST_ROWS)
    totals = joined.groupBy("m0", "m1", "m2").agg(
        (F.sum(F.col("tempo_ticks") / F.col("ticks_per_quarter")) / 1_000_000).alias("seconds"),
        F.count(F.lit(1)).alias("frequency"))
    path = write_parquet(totals.select(S.decode_masks().alias("notes"), "seconds", "frequency"),
                         out_dir or work_dir(spark, "seconds_dictionary"), [F.desc("seconds"), F.asc("notes")])
    return spark.read.parquet(path)


def distinct_note_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Note rows with re-delivered copies dropped (all columns compared, nulls equal)."""
    return read_note_events(spark, data_dir).distinct()


def late_note_rows(spark: SparkSession, data_dir: str, threshold_hours: float = 24.0) -> DataFrame:
    """Note rows that arrived more than ``threshold_hours`` after the first row of their piece.

    The first arrival per piece is an aggregate joined back, so one very long piece is never a
    single window task.
    """
    notes = read_note_events(spark, data_dir).select("piece_id", "start_tick", "pitch", "loaded_at")
    firsts = checkpointed(notes.groupBy("piece_id").agg(F.min("loaded_at").alias("first_loaded")))
    joined = checked_join(notes, firsts, "piece_id", "inner", max_broadcast_rows=PIECE_BROADCAST_ROWS)
    delay_us = F.unix_micros("loaded_at") - F.unix_micros("first_loaded")
    return (joined.filter(delay_us > F.lit(int(threshold_hours * 3600 * 1_000_000)))
            .select("piece_id", "start_tick", "pitch", "loaded_at", "first_loaded",
                    F.floor(delay_us / 1_000_000).cast("bigint").alias("delay_seconds")))


def fragment_rows(notes: DataFrame, settings: S.SweepSettings | None = None, profile: DataFrame | None = None) -> DataFrame:
    """Per valid piece and chord of at least 3 notes, total ticks; one null row per bad piece.

    Columns ``piece_id, notes, duration`` (duration double, null for bad pieces).  ``profile`` has the number of
    rows of each piece (``piece_id, n_rows``), if it is known, which saves counting them.
    """
    chords = S.piece_chord_totals(notes, 3, settings, profile, with_bad=True)
    return chords.select("piece_id", "notes", F.col("duration").cast("double").alias("duration"))


def extract_fragments_frame(spark: SparkSession, notes: DataFrame, pieces: DataFrame,
                            settings: S.SweepSettings | None = None) -> DataFrame:
    """Voicing fragments of note events: ``fragment_id`` is the piece's extraction batch."""
    rows = fragment_rows(notes, settings)
    batches = pieces.select("piece_id", F.col("batch_id").alias("fragment_id"))
    joined = checked_join(rows, batches, "piece_id", "left", max_broadcast_rows=PIECE_BROADCAST_ROWS)
    return joined.select("fragment_id", "piece_id", "notes", "duration")


def write_fragments(fragments: DataFrame, path: str, batches: list[int] | None = None) -> str:
    """Write fragments partitioned by fragment_id; a rerun replaces only the batches it holds.

    ``batches`` names the batches of a rerun, so that one which has lost all its rows is
    emptied too.  They are staged first, and an existing batch is only touched once all are ready.
    """
    if batches is not None:
        spark, staged = fragments.sparkSession, work_dir(fragments.sparkSession, "staged_fragments")
        fragments.write.parquet(staged)
        fragments = spark.read.schema(fragments.schema).parquet(staged)
        filled = {row[0] for row in fragments.select("fragment_id").distinct().collect()}
        for batch in set(batches) - filled:
            fragments.limit(0).drop("fragment_id").write.mode("overwrite").parquet(f"{path}/fragment_id={batch}")
    return write_partitioned(fragments, path, "fragment_id")


def read_fragment_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a fragment folder (partitioned by fragment_id) with the fixed fragment schema."""
    return spark.read.schema(FRAGMENTS).parquet(path).select(*FRAGMENTS.fieldNames())


def extract_fragments(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      batches: list[int] | None = None) -> DataFrame:
    """Note events to per-batch voicing fragments, written partitioned by fragment_id.

    ``batches`` limits a rerun to some extraction batches; only their partitions are replaced.
    """
    notes = read_note_events(spark, data_dir)
    pieces = read_pieces(spark, data_dir)
    if batches is not None:
        pieces = pieces.filter(F.col("batch_id").isin(batches))
        notes = checked_join(notes, pieces.select("piece_id"), "piece_id", "left_semi",
                             max_broadcast_rows=PIECE_BROADCAST_ROWS)
    path = write_fragments(extract_fragments_frame(spark, notes, pieces),
                           out_dir or work_dir(spark, "extract_fragments"), batches)
    return read_fragment_folder(spark, path)


def notes_dictionary_frame(notes: DataFrame, settings: S.SweepSettings | None = None) -> DataFrame:
    """Dictionary straight from note events; null notes row counts the bad pieces.

    Chords are added up as masks, of which each piece has one row, and named once all pieces are in.
    """
    masks = ["m0", "m1", "m2"]
    chords = S.piece_mask_totals(notes, 3, settings, with_bad=True).select(
        *masks, F.col("duration").cast("double").alias("duration"), F.lit(1).alias("frequency"))
    return D.sum_totals(chords, masks).select(S.decode_masks().alias("notes"), "duration", "frequency")


def notes_dictionary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full voicing dictionary from note events, no minimum, written as parquet."""
    dictionary = notes_dictionary_frame(read_note_events(spark, data_dir))
    path = write_parquet(dictionary, out_dir or work_dir(spark, "notes_dictionary"))
    return spark.read.parquet(path)


def entry_top_chords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` chords of at least three pitches that sound longest, with names and piece counts."""
    dictionary = notes_dictionary_frame(read_note_events(spark, data_dir))
    top = (dictionary.filter(F.col("notes").isNotNull())
           .orderBy(F.desc("duration"), F.asc("notes")).limit(k))
    return top.select("notes", note_names("notes").alias("notes_str"), "duration", "frequency")


# DuckDB reference SQL: an interval join over per-pitch on-intervals, independent of the
# running-bitmask plan above.
_VALID_NOTES = """
bad AS (SELECT DISTINCT piece_id FROM note_events
        WHERE pitch IS NULL OR pitch < 0 OR pitch > 127 OR end_tick < start_tick),
valid AS (SELECT * FROM note_events WHERE piece_id NOT IN (SELECT piece_id FROM bad))"""

NOTE_ONOFF_EVENTS_SQL = f"""
WITH {_VALID_NOTES}
SELECT piece_id, pitch, tick, CAST(max(state) AS INTEGER) AS state FROM (
  SELECT piece_id, pitch, start_tick AS tick, 1 AS state FROM valid
  UNION ALL SELECT piece_id, pitch, end_tick AS tick, 0 AS state FROM valid)
GROUP BY piece_id, pitch, tick
"""

SOUNDING_SEGMENTS_SQL = f"""
WITH ev AS ({NOTE_ONOFF_EVENTS_SQL}),
iv AS (SELECT piece_id, pitch, tick AS s, state,
              lead(tick) OVER (PARTITION BY piece_id, pitch ORDER BY tick) AS e FROM ev),
ticks AS (SELECT piece_id, tick, lead(tick) OVER (PARTITION BY piece_id ORDER BY tick) AS nxt
          FROM (SELECT DISTINCT piece_id, tick FROM ev))
SELECT t.piece_id, t.tick AS at_tick, CAST(coalesce(t.nxt - t.tick, 0) AS BIGINT) AS duration,
       CAST(list_sort(list(iv.pitch)) AS INTEGER[]) AS notes
FROM ticks t JOIN iv ON iv.piece_id = t.piece_id AND iv.state = 1 AND iv.s <= t.tick
                     AND (iv.e IS NULL OR t.tick < iv.e)
GROUP BY t.piece_id, t.tick, t.nxt
"""

CHORD_SEGMENTS_SQL = f"""
SELECT * FROM ({SOUNDING_SEGMENTS_SQL}) WHERE len(notes) >= 3
"""

PIECE_VOICING_TOTALS_SQL = f"""
SELECT piece_id, notes, duration,
       CAST(row_number() OVER (PARTITION BY piece_id ORDER BY duration DESC, notes ASC) AS INTEGER) AS position
FROM (SELECT piece_id, notes, CAST(sum(duration) AS BIGINT) AS duration
      FROM ({CHORD_SEGMENTS_SQL}) GROUP BY piece_id, notes)
"""

_PIECE_TOTALS = f"""(SELECT piece_id, notes, CAST(sum(duration) AS BIGINT) AS duration
      FROM ({CHORD_SEGMENTS_SQL}) GROUP BY piece_id, notes)"""

COLLECTION_VOICING_TOTALS_SQL = f"""
SELECT p.collection, t.notes, CAST(sum(t.duration) AS BIGINT) AS duration,
       CAST(count(DISTINCT t.piece_id) AS BIGINT) AS pieces
FROM {_PIECE_TOTALS} t LEFT JOIN pieces p ON p.piece_id = t.piece_id
GROUP BY p.collection, t.notes
"""

QUARTER_NOTE_DICTIONARY_SQL = f"""
SELECT t.notes, CAST(sum(t.duration / p.ticks_per_quarter) AS DOUBLE) AS quarters,
       CAST(count(DISTINCT t.piece_id) AS BIGINT) AS frequency
FROM {_PIECE_TOTALS} t JOIN pieces p ON p.piece_id = t.piece_id
WHERE p.ticks_per_quarter > 0
GROUP BY t.notes
"""

SECONDS_DICTIONARY_SQL = f"""
WITH changes AS (SELECT piece_id, tick, max(us_per_quarter) AS us FROM tempo_events
                 WHERE us_per_quarter >= 1 GROUP BY piece_id, tick),
spans AS (
  SELECT piece_id, tick AS s, lead(tick) OVER (PARTITION BY piece_id ORDER BY tick) AS e, us FROM changes
  UNION ALL
  SELECT p.piece_id, NULL, min(c.tick), 500000 FROM pieces p LEFT JOIN changes c ON c.piece_id = p.piece_id
  GROUP BY p.piece_id),
parts AS (
  SELECT g.piece_id, g.notes, p.ticks_per_quarter AS tpq, t.us,
         greatest(0, least(g.at_tick + g.duration, t.e) - greatest(g.at_tick, t.s)) AS ticks
  FROM ({CHORD_SEGMENTS_SQL}) g JOIN pieces p ON p.piece_id = g.piece_id JOIN spans t ON t.piece_id = g.piece_id
  WHERE p.ticks_per_quarter >= 1)
SELECT notes, CAST(sum(quarter_times) / 1000000 AS DOUBLE) AS seconds, CAST(count(*) AS BIGINT) AS frequency
FROM (SELECT notes, sum(ticks * us) / tpq AS quarter_times FROM parts GROUP BY piece_id, notes, tpq)
GROUP BY notes
"""

DISTINCT_NOTE_EVENTS_SQL = """
SELECT DISTINCT piece_id, track, pitch, velocity, start_tick, end_tick, loaded_at FROM note_events
"""

LATE_NOTE_ROWS_SQL = """
SELECT piece_id, start_tick, pitch, loaded_at, first_loaded,
       CAST(floor(epoch_us(loaded_at - first_loaded) / 1000000) AS BIGINT) AS delay_seconds
FROM (SELECT piece_id, start_tick, pitch, loaded_at,
             min(loaded_at) OVER (PARTITION BY piece_id) AS first_loaded FROM note_events)
WHERE loaded_at - first_loaded > INTERVAL 24 HOUR
"""

NOTE_QUARANTINE_SQL = """
SELECT piece_id,
       CAST(count(*) FILTER (WHERE pitch IS NULL) AS BIGINT) AS null_pitch,
       CAST(count(*) FILTER (WHERE pitch < 0 OR pitch > 127) AS BIGINT) AS pitch_out_of_range,
       CAST(count(*) FILTER (WHERE end_tick < start_tick) AS BIGINT) AS reversed,
       CAST(count(*) FILTER (WHERE pitch IS NULL OR pitch < 0 OR pitch > 127 OR end_tick < start_tick) AS BIGINT)
         AS bad_rows
FROM note_events GROUP BY piece_id
HAVING count(*) FILTER (WHERE pitch IS NULL OR pitch < 0 OR pitch > 127 OR end_tick < start_tick) > 0
"""

_FRAGMENT_ROWS = f"""
  SELECT piece_id, notes, CAST(duration AS DOUBLE) AS duration FROM {_PIECE_TOTALS}
  UNION ALL
  SELECT DISTINCT piece_id, NULL::INTEGER[] AS notes, NULL::DOUBLE AS duration FROM note_events
  WHERE pitch IS NULL OR pitch < 0 OR pitch > 127 OR end_tick < start_tick"""

EXTRACT_FRAGMENTS_SQL = f"""
SELECT p.batch_id AS fragment_id, f.piece_id, f.notes, f.duration
FROM ({_FRAGMENT_ROWS}) f LEFT JOIN pieces p ON p.piece_id = f.piece_id
"""

NOTES_DICTIONARY_SQL = f"""
SELECT notes, CAST(coalesce(sum(duration), 0) AS DOUBLE) AS duration,
       CAST(count(DISTINCT piece_id) AS BIGINT) AS frequency
FROM ({_FRAGMENT_ROWS}) GROUP BY notes
"""

_NAMES = ("array_to_string(list_transform(notes, lambda n: "
          "['C','Db','D','Eb','E','F','Gb','G','Ab','A','Bb','B'][n % 12 + 1] || "
          "CASE WHEN n >= 12 THEN CAST(n // 12 AS VARCHAR) ELSE '' END), ' ')")

ENTRY_TOP_CHORDS_SQL = f"""
SELECT notes, {_NAMES} AS notes_str, duration, frequency
FROM ({NOTES_DICTIONARY_SQL}) WHERE notes IS NOT NULL
ORDER BY duration DESC, notes ASC LIMIT 10
"""
