"""Jobs over partial voicing totals left by earlier merge stages (table ``partial_totals``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chordstats.operators import dictionary as D
from chordstats.session import work_dir
from chordstats.sources.sinks import write_parquet
from chordstats.sources.tables import read_partial_totals


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of every voicing that occurs in more than one row, stage ignored."""
    return D.repeated_keys(read_partial_totals(spark, data_dir))


def remainder_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose voicing occurs only once, plus null-notes rows, unchanged."""
    return D.remainder_keys(read_partial_totals(spark, data_dir))


def partial_duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with ``repeated``: its voicing occurs in another row too."""
    return D.duplicate_flags(read_partial_totals(spark, data_dir))


def final_union_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       stages: tuple[str, ...] = D.FINAL_UNION_STAGES) -> DataFrame:
    """Final dictionary from the rows of some merge stages, written ordered by total ticks."""
    totals = D.final_union_totals(read_partial_totals(spark, data_dir), stages)
    path = write_parquet(totals, out_dir or work_dir(spark, "final_union_totals"),
                         [F.desc("duration"), F.asc("notes")])
    return spark.read.parquet(path)


def summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ready summaries (stage ``summary``) into one."""
    partials = read_partial_totals(spark, data_dir)
    return D.merge_summaries(partials.filter(F.col("stage") == "summary"))


def frequency_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rare and remainder rows that claim more than one piece (empty result: check passed)."""
    return D.frequency_exceptions(read_partial_totals(spark, data_dir))


REPEATED_KEYS_SQL = """
SELECT notes, CAST(sum(duration) AS DOUBLE) AS duration, CAST(sum(frequency) AS BIGINT) AS frequency
FROM partial_totals WHERE notes IS NOT NULL GROUP BY notes HAVING count(*) >= 2
"""

REMAINDER_KEYS_SQL = """
SELECT stage, notes, duration, frequency FROM partial_totals
WHERE notes IS NULL
   OR notes IN (SELECT notes FROM partial_totals WHERE notes IS NOT NULL GROUP BY notes HAVING count(*) = 1)
"""

PARTIAL_DUPLICATE_FLAGS_SQL = """
SELECT p.stage, p.notes, p.duration, p.frequency, coalesce(c.n >= 2, false) AS repeated
FROM partial_totals p
LEFT JOIN (SELECT notes, count(*) AS n FROM partial_totals WHERE notes IS NOT NULL GROUP BY notes) c
  ON p.notes = c.notes
"""

FINAL_UNION_TOTALS_SQL = """
SELECT notes, CAST(sum(duration) AS DOUBLE) AS duration, CAST(sum(frequency) AS BIGINT) AS frequency
FROM partial_totals
WHERE stage IN ('summary', 'rare', 'agg_step_0', 'agg_step_1', 'agg_step_2')
GROUP BY notes
"""

SUMMARY_MERGE_SQL = """
SELECT notes, CAST(sum(duration) AS DOUBLE) AS duration, CAST(sum(frequency) AS BIGINT) AS frequency
FROM partial_totals WHERE stage = 'summary' GROUP BY notes
"""

FREQUENCY_EXCEPTIONS_SQL = """
SELECT stage, notes, duration, frequency FROM partial_totals
WHERE stage IN ('rare', 'remainder_0') AND frequency > 1
"""
