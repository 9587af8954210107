"""Jobs about keys: where a piece changes its key, and which chords belong to which degree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chordstats.operators.keys import CHANGE_COST, chord_keys
from chordstats.operators.sequence import chord_changes, pitch_classes_of
from chordstats.session import checkpointed, work_dir
from chordstats.sources.sinks import write_parquet
from chordstats.sources.tables import read_note_events


def _mode() -> Column:
    return F.when(F.col("key") < 12, "major").otherwise("minor")


def key_stretches(spark: SparkSession, data_dir: str, change_cost: int = CHANGE_COST) -> DataFrame:
    """In which key each stretch of a piece stands, from which tick on and for how many chords."""
    keyed = checkpointed(chord_keys(chord_changes(read_note_events(spark, data_dir), placed=True), change_cost))
    ends = keyed.groupBy("piece_id").agg(F.max("place").alias("last_place"))
    following = F.lead("place").over(Window.partitionBy("piece_id").orderBy("place"))
    return keyed.filter("starts").withColumn("next_place", following).join(ends, "piece_id").select(
        "piece_id", F.col("at_tick").alias("from_tick"), (F.col("key") % 12).cast("int").alias("tonic"), _mode().alias("mode"),
        (F.coalesce("next_place", F.col("last_place") + 1) - F.col("place")).alias("chords"))


def chords_in_key(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How often each chord stands on each degree of its key, written as parquet.

    ``degree`` counts semitones from the tonic to the bass; ``share`` is relative to all chords of the mode.
    """
    keyed = chord_keys(chord_changes(read_note_events(spark, data_dir), placed=True))
    degree = F.pmod(F.col("bass") - F.col("key") % 12, F.lit(12)).cast("int")
    group = ["mode", "degree", "chord"]
    counted = (keyed.groupBy(_mode().alias("mode"), degree.alias("degree"), "chord", "piece_id").agg(F.count("*").alias("times"))
               .groupBy(*group).agg(F.sum("times").alias("times"), F.count("*").alias("pieces")))
    # at most 12 degrees of 2,048 sets of pitch classes per mode
    shares = counted.select("mode", "degree", pitch_classes_of("chord").alias("cls"), "times", "pieces",
                            (F.col("times") / F.sum("times").over(Window.partitionBy("mode"))).alias("share"))
    return spark.read.parquet(write_parquet(shares, out_dir or work_dir(spark, "chords_in_key")))
