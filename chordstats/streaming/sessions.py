"""How the notes of each piece are delivered: sessions of rows that arrive close together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chordstats.schema import NOTE_EVENTS

_SESSIONS = "piece_id bigint, first_loaded timestamp, last_loaded timestamp, n_rows bigint"


def start_delivery_sessions_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, gap_hours: float = 24.0,
                                   late_days: int = 30, max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Append each session of a piece to ``sink_dir`` once no late row can change it any more.

    A row begins a new session if it was loaded more than ``gap_hours`` after the row before it.  Rows may
    come up to ``late_days`` late, and can join two sessions into one.  Open sessions are kept in the
    checkpoint, as Spark's own state; ``delivery_sessions`` returns them too.
    """
    gap = f"{int(gap_hours * 3_600_000_000)} microseconds"
    rows = spark.readStream.schema(NOTE_EVENTS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    sessions = (rows.select("piece_id", "loaded_at").withWatermark("loaded_at", f"{late_days} days")
                .groupBy("piece_id", F.session_window("loaded_at", gap))
                .agg(F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"), F.count("*").alias("n_rows")))
    writer = sessions.drop("session_window").writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(sink_dir)


def delivery_sessions(spark: SparkSession, sink_dir: str, checkpoint_dir: str) -> DataFrame:
    """``piece_id, first_loaded, last_loaded, n_rows`` of all sessions so far, complete or still open."""
    complete = spark.read.schema(_SESSIONS).parquet(sink_dir)
    still_open = spark.read.format("statestore").load(checkpoint_dir).select(
        "value.piece_id", F.col("value.min").alias("first_loaded"), F.col("value.max").alias("last_loaded"),
        F.col("value.count").alias("n_rows"))
    return complete.unionByName(still_open)
