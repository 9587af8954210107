"""Voicing dictionaries: per-fragment summaries, pruning, refuse split, global totals.

A dictionary row is ``notes, duration, frequency``: total ticks a voicing sounded and the
number of distinct pieces it sounded in.  Every distinct count is computed in two levels,
first per ``(key, piece_id)`` and then per key, so a voicing that occurs in most pieces never
sends all its pieces to one task: the first level shuffles on the pair, the second level
aggregates map-side before it shuffles on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _zero_sum(c: str):
    """Sum that is 0, not null, when all inputs are null."""
    return F.coalesce(F.sum(c), F.lit(0.0)).cast("double")


def voicing_totals(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per ``keys`` (default ``notes``): total duration and number of distinct pieces.

    ``rows`` needs ``piece_id``, ``duration`` and the key columns.  Null keys form one group.
    Exact copies add to duration but not to frequency.
    """
    keys = keys or ["notes"]
    per_piece = rows.groupBy(*keys, "piece_id").agg(F.sum("duration").alias("duration"))
    return (per_piece.groupBy(*keys)
            .agg(_zero_sum("duration").alias("duration"),
                 F.count(F.lit(1)).cast("bigint").alias("frequency")))


def sum_totals(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Re-aggregate dictionary rows: durations and frequencies add up.  Null keys form one group."""
    keys = keys or ["notes"]
    return (rows.groupBy(*keys)
            .agg(_zero_sum("duration").alias("duration"),
                 F.coalesce(F.sum("frequency"), F.lit(0)).cast("bigint").alias("frequency")))


def dictionary_exact(fragments: DataFrame) -> DataFrame:
    """Global dictionary over all fragment rows, no minimum, null notes as their own row."""
    return voicing_totals(fragments.select("piece_id", "notes", "duration"))


def build_dictionary(fragments: DataFrame, min_frequency: int = 2) -> DataFrame:
    """Dictionary of chords found in at least ``min_frequency`` pieces; null notes left out.

    The result does not depend on how pieces are spread over fragments.
    """
    if min_frequency < 1:
        raise ValueError("min_frequency must be at least 1")
    rows = fragments.filter(F.col("notes").isNotNull()).select("piece_id", "notes", "duration")
    return voicing_totals(rows).filter(F.col("frequency") >= min_frequency)


def fragment_summary(fragments: DataFrame) -> DataFrame:
    """Per fragment and voicing: total duration and distinct pieces inside that fragment."""
    totals = voicing_totals(fragments.select("fragment_id", "piece_id", "notes", "duration"),
                            ["fragment_id", "notes"])
    return totals.select("fragment_id", "notes", "duration", "frequency")


def prune_split(summary: DataFrame, min_frequency: int = 2) -> DataFrame:
    """Flag each fragment summary row as good (frequent inside its fragment) or not."""
    if min_frequency < 1:
        raise ValueError("min_frequency must be at least 1")
    return summary.withColumn("good", F.col("frequency") >= min_frequency)


def tournament_summary(split: DataFrame) -> DataFrame:
    """Merge the good rows of all fragments: one row per voicing, null notes one group."""
    return sum_totals(split.filter(F.col("good")))


def _good_keys(split: DataFrame) -> DataFrame:
    return split.filter(F.col("good") & F.col("notes").isNotNull()).select("notes").distinct()


def refuse_rescued(split: DataFrame) -> DataFrame:
    """Rare-in-fragment rows whose voicing is good in some fragment (null never matches)."""
    bad = split.filter(~F.col("good"))
    return (bad.join(_good_keys(split), "notes", "left_semi")
            .select("fragment_id", "notes", "duration", "frequency"))


def refuse_rare(split: DataFrame) -> DataFrame:
    """Chords rare in every fragment where they occur, totalled; null notes always here."""
    bad = split.filter(~F.col("good"))
    return sum_totals(bad.join(_good_keys(split), "notes", "left_anti"))


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge ready summaries without rereading fragments; associative, so any order works."""
    if not summaries:
        raise ValueError("nothing to merge")
    rows = summaries[0].select("notes", "duration", "frequency")
    for more in summaries[1:]:
        rows = rows.unionByName(more.select("notes", "duration", "frequency"))
    return sum_totals(rows)


FINAL_UNION_STAGES = ("summary", "rare", "agg_step_0", "agg_step_1", "agg_step_2")


def final_union_totals(partials: DataFrame, stages=FINAL_UNION_STAGES) -> DataFrame:
    """Final dictionary over the stage outputs of the staged merge; copies count each time."""
    return sum_totals(partials.filter(F.col("stage").isin(list(stages))))


def frequency_exceptions(partials: DataFrame, stages=("rare", "remainder_0")) -> DataFrame:
    """Refuse rows that claim more than one piece; empty means the check passed."""
    return (partials.filter(F.col("stage").isin(list(stages)) & (F.col("frequency") > 1))
            .select("stage", "notes", "duration", "frequency"))


def key_counts(rows: DataFrame, key: str = "notes") -> DataFrame:
    """Rows per non-null key, aggregated map-side before the shuffle."""
    return (rows.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("rows"),
                 _zero_sum("duration").alias("duration"),
                 F.coalesce(F.sum("frequency"), F.lit(0)).cast("bigint").alias("frequency")))


def duplicate_flags(rows: DataFrame) -> DataFrame:
    """Each row with ``repeated`` = its non-null notes occur in at least two rows."""
    repeated = key_counts(rows).filter(F.col("rows") >= 2).select("notes", F.lit(True).alias("hit"))
    flagged = rows.join(repeated, "notes", "left")
    return flagged.select(*rows.columns, F.coalesce(F.col("hit"), F.lit(False)).alias("repeated"))


def repeated_keys(rows: DataFrame) -> DataFrame:
    """Totals of every non-null voicing that occurs in at least two rows (copies count)."""
    return key_counts(rows).filter(F.col("rows") >= 2).select("notes", "duration", "frequency")


def remainder_keys(rows: DataFrame) -> DataFrame:
    """Rows whose voicing occurs in exactly one row, plus every null-notes row, unchanged."""
    return duplicate_flags(rows).filter(~F.col("repeated")).drop("repeated")
