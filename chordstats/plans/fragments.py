"""Jobs over the voicing fragments of an extraction run (table ``voicing_fragments``).

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds ``<table>.parquet`` folders, and
returns a DataFrame.  Jobs that publish a table also write it under ``out_dir`` (a fresh
folder under the session's checkpoint folder by default) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chordstats.operators import dictionary as D
from chordstats.operators.ranking import global_positions
from chordstats.operators.staged import staged_dictionary
from chordstats.session import checkpointed, work_dir
from chordstats.sources.sinks import write_parquet
from chordstats.sources.tables import read_fragments


def by_duration():
    """Published order of dictionaries: duration descending, ties by notes (element by element)."""
    return [F.desc("duration"), F.asc("notes")]


def _published(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None,
               order=None) -> DataFrame:
    path = write_parquet(df, out_dir or work_dir(spark, name), order)
    return spark.read.parquet(path)


def fragment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fragment and voicing: total ticks and distinct pieces inside that fragment."""
    return D.fragment_summary(read_fragments(spark, data_dir))


def fragment_prune_split(spark: SparkSession, data_dir: str, min_frequency: int = 2) -> DataFrame:
    """Fragment summary rows flagged good when frequent inside their fragment."""
    return D.prune_split(fragment_summary(spark, data_dir), min_frequency)


def tournament_summary(spark: SparkSession, data_dir: str, min_frequency: int = 2,
                       out_dir: str | None = None) -> DataFrame:
    """Merge of the locally frequent rows of all fragments, written ordered by total ticks."""
    summary = D.tournament_summary(fragment_prune_split(spark, data_dir, min_frequency))
    return _published(spark, summary, "tournament_summary", out_dir, by_duration())


def dictionary_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass dictionary over all fragments, no minimum, null notes as their own row."""
    return D.dictionary_exact(read_fragments(spark, data_dir))


def refuse_rescued(spark: SparkSession, data_dir: str, min_frequency: int = 2,
                   out_dir: str | None = None) -> DataFrame:
    """Fragment-rare rows whose voicing is frequent in some other fragment.

    The split is read twice (rare rows and frequent keys), so it is checkpointed once instead
    of summarising the fragments twice.
    """
    split = checkpointed(fragment_prune_split(spark, data_dir, min_frequency))
    rescued = D.refuse_rescued(split)
    return _published(spark, rescued, "refuse_rescued", out_dir)


def refuse_rare(spark: SparkSession, data_dir: str, min_frequency: int = 2,
                out_dir: str | None = None) -> DataFrame:
    """Totals of chords rare in every fragment where they occur, ordered by total ticks.

    The split is checkpointed once, as in ``refuse_rescued``.
    """
    split = checkpointed(fragment_prune_split(spark, data_dir, min_frequency))
    rare = D.refuse_rare(split)
    return _published(spark, rare, "refuse_rare", out_dir, by_duration())


def distinct_chords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null chords of all fragments with their number of notes."""
    notes = read_fragments(spark, data_dir).select("notes").filter(F.col("notes").isNotNull())
    return notes.distinct().select("notes", F.size("notes").cast("int").alias("n_notes"))


def build_dictionary(spark: SparkSession, data_dir: str, min_frequency: int = 2,
                     out_dir: str | None = None) -> DataFrame:
    """The voicing dictionary: chords in at least ``min_frequency`` pieces, written ordered
    by duration descending, ties by notes."""
    dictionary = D.build_dictionary(read_fragments(spark, data_dir), min_frequency)
    return _published(spark, dictionary, "build_dictionary", out_dir, by_duration())


def dictionary_frame(spark: SparkSession, data_dir: str, min_frequency: int = 2) -> DataFrame:
    """The voicing dictionary without writing it (input of the classification jobs)."""
    return D.build_dictionary(read_fragments(spark, data_dir), min_frequency)


def dictionary_staged_as_written(spark: SparkSession, data_dir: str, min_frequency: int = 2) -> DataFrame:
    """The dictionary as a staged merge produces it: notes rescued from one fragment only are lost."""
    return staged_dictionary(read_fragments(spark, data_dir), min_frequency)


def ranked_dictionary(spark: SparkSession, data_dir: str, min_frequency: int = 2) -> DataFrame:
    """The dictionary with its published position: by duration descending, ties by notes."""
    return global_positions(dictionary_frame(spark, data_dir, min_frequency), by_duration())


FRAGMENT_SUMMARY_SQL = """
SELECT fragment_id, notes,
       CAST(coalesce(sum(duration), 0) AS DOUBLE) AS duration,
       CAST(count(DISTINCT piece_id) AS BIGINT) AS frequency
FROM voicing_fragments GROUP BY fragment_id, notes
"""

FRAGMENT_PRUNE_SPLIT_SQL = f"""
SELECT *, frequency >= 2 AS good FROM ({FRAGMENT_SUMMARY_SQL})
"""

TOURNAMENT_SUMMARY_SQL = f"""
SELECT notes, CAST(sum(duration) AS DOUBLE) AS duration, CAST(sum(frequency) AS BIGINT) AS frequency
FROM ({FRAGMENT_PRUNE_SPLIT_SQL}) WHERE good GROUP BY notes
"""

DICTIONARY_EXACT_SQL = """
SELECT notes, CAST(coalesce(sum(duration), 0) AS DOUBLE) AS duration,
       CAST(count(DISTINCT piece_id) AS BIGINT) AS frequency
FROM voicing_fragments GROUP BY notes
"""

REFUSE_RESCUED_SQL = f"""
WITH s AS ({FRAGMENT_PRUNE_SPLIT_SQL})
SELECT fragment_id, notes, duration, frequency FROM s
WHERE NOT good AND notes IN (SELECT notes FROM s WHERE good AND notes IS NOT NULL)
"""

REFUSE_RARE_SQL = f"""
WITH s AS ({FRAGMENT_PRUNE_SPLIT_SQL})
SELECT notes, CAST(sum(duration) AS DOUBLE) AS duration, CAST(sum(frequency) AS BIGINT) AS frequency
FROM s
WHERE NOT good AND (notes IS NULL OR notes NOT IN (SELECT notes FROM s WHERE good AND notes IS NOT NULL))
GROUP BY notes
"""

DISTINCT_CHORDS_SQL = """
SELECT DISTINCT notes, CAST(len(notes) AS INTEGER) AS n_notes
FROM voicing_fragments WHERE notes IS NOT NULL
"""

BUILD_DICTIONARY_SQL = """
SELECT notes, CAST(sum(duration) AS DOUBLE) AS duration,
       CAST(count(DISTINCT piece_id) AS BIGINT) AS frequency
FROM voicing_fragments WHERE notes IS NOT NULL
GROUP BY notes HAVING count(DISTINCT piece_id) >= 2
"""

RANKED_DICTIONARY_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY duration DESC, notes ASC) AS BIGINT) AS position
FROM ({BUILD_DICTIONARY_SQL})
"""


def approx_voicing_frequency(spark: SparkSession, data_dir: str, lg_config_k: int = 12) -> DataFrame:
    """Per voicing: exact total ticks and an estimate of the number of distinct pieces.

    The estimate comes from a mergeable HLL sketch per voicing (``hll_sketch_agg``): a voicing
    in few pieces keeps a short list, a voicing in very many pieces at most 2^lg_config_k
    registers, so memory does not grow with the number of pieces per voicing.
    """
    rows = read_fragments(spark, data_dir).filter(F.col("notes").isNotNull())
    return (rows.groupBy("notes")
            .agg(F.sum("duration").cast("double").alias("duration"),
                 F.hll_sketch_agg("piece_id", lg_config_k).alias("_sketch"))
            .select("notes", "duration",
                    F.greatest(F.hll_sketch_estimate("_sketch"), F.lit(1)).cast("bigint").alias("est_frequency")))


def approx_distinct_chords(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """One row: estimated number of distinct chords (HLL over a 64-bit hash), exact row count."""
    rows = read_fragments(spark, data_dir).filter(F.col("notes").isNotNull())
    return rows.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("notes"), lg_config_k)).cast("bigint").alias("n_chords"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def approx_top_chords(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` chords with the most total ticks.

    One aggregation with map-side partial sums (memory bounded by spilling, never by the
    number of rows of a voicing) and a distributed top-k; the totals are exact.
    """
    rows = read_fragments(spark, data_dir).filter(F.col("notes").isNotNull())
    totals = rows.groupBy("notes").agg(F.sum("duration").cast("double").alias("est_duration"))
    return totals.orderBy(F.desc("est_duration"), F.asc("notes")).limit(k)
