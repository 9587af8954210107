"""Broken note rows to a quarantine sink as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chordstats.operators.sweep import bad_note_row, quarantine_counts
from chordstats.schema import NOTE_EVENTS


def start_quarantine_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Stream note-event files from ``source_dir`` and append every broken row to ``sink_dir``.

    The parquet file sink commits each micro-batch through its own log next to the data, and
    the checkpoint records the files read, so a restart neither loses nor repeats rows.
    """
    rows = (spark.readStream.schema(NOTE_EVENTS)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))
    writer = (rows.filter(bad_note_row()).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(sink_dir)


def quarantined_pieces(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Per piece in the quarantine sink: counts of each kind of broken row."""
    return quarantine_counts(spark.read.schema(NOTE_EVENTS).parquet(sink_dir))
