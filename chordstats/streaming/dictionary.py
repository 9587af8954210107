"""Voicing dictionaries kept current by streams.

Both streams only ever add files to plain tables, and the dictionary is derived from the newest rows of
each piece or fragment.  A micro-batch that runs again adds rows that replace its earlier ones, so nothing
is lost or counted twice after a stop, and not even after starting over with a new checkpoint.

Note stream: note-event files arrive in load order; rows of a piece may arrive late.  Each micro-batch
stores its rows and sweeps the pieces it touches again, from all their rows so far; a table of the folders
that hold rows of each piece leads to them.  Copies of note rows change nothing, so storing rows again does
no harm.

Fragment stream: files hold rows of extraction batches (``fragment_id``).  Files of one write belong
together, so a fragment may arrive in several files and micro-batches; a later write replaces an earlier
one.  Each file is summed up once, and its rows are told by its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chordstats.operators.dictionary import voicing_totals
from chordstats.operators.joins import checked_join
from chordstats.operators.sweep import SweepSettings
from chordstats.plans.notes import fragment_rows
from chordstats.schema import FRAGMENTS, NOTE_EVENTS
from chordstats.session import checkpointed

# Touched pieces are broadcast to the stored-row scan up to this many ids, else shuffle-joined.
TOUCHED_BROADCAST_ROWS = 1_000_000

# Folders over which the stored note rows of a micro-batch are spread by piece.
ROW_SHARDS = 64

#: Finds in a file name what the files of one write have in common; this one suits files written by Spark.
SPARK_WRITE = r"^part-[0-9]+-([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})"

_PIECE_CHORDS = "piece_id bigint, notes array<int>, duration double, counted boolean, swept_at timestamp"
_PIECE_FOLDERS = "piece_id bigint, folder bigint, n_rows bigint"
_FILE_CHORDS = ("fragment_id int, piece_id bigint, notes array<int>, duration double, write string, file string, "
                "written_at timestamp")


def _start(stream: DataFrame, apply, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_fragment_dictionary_stream(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
                                     max_files_per_trigger: int = 1, available_now: bool = True,
                                     write_pattern: str = SPARK_WRITE) -> StreamingQuery:
    """Fold fragment files into the tables at ``state_dir``, from which ``fragment_dictionary`` is derived.

    The first group of ``write_pattern`` tells more files of one write from a fragment written anew.  A file
    whose name does not match stops the stream.
    """
    file = F.col("_metadata.file_name")
    found = F.regexp_extract(file, write_pattern, 1)
    write = F.when(found != "", found).otherwise(F.raise_error(F.concat(F.lit("file name without a write: "), file)))
    stream = (spark.readStream.schema(FRAGMENTS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
              .select("*", write.alias("write"), file.alias("file"), F.col("_metadata.file_modification_time").alias("written_at")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        keys = ["fragment_id", "piece_id", "notes", "write", "file", "written_at"]
        batch.groupBy(*keys).agg(F.sum("duration").alias("duration")).write.mode("append").parquet(f"{state_dir}/file_chords")

    return _start(stream, apply, checkpoint_dir, available_now)


def fragment_dictionary(spark: SparkSession, state_dir: str) -> DataFrame:
    """The dictionary of all fragments that have arrived, each as it was last written."""
    rows = spark.read.schema(_FILE_CHORDS).parquet(f"{state_dir}/file_chords").dropDuplicates(["file", "fragment_id", "piece_id", "notes"])
    latest = rows.groupBy("fragment_id").agg(F.max_by("write", F.struct("written_at", "write")).alias("write"))
    return voicing_totals(rows.join(latest, ["fragment_id", "write"]))


def start_note_dictionary_stream(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
                                 max_files_per_trigger: int = 1, available_now: bool = True,
                                 settings: SweepSettings | None = None) -> StreamingQuery:
    """Keep the chords of every piece current at ``state_dir`` as note files arrive; see ``note_dictionary``.

    A micro-batch reads its own rows, and of earlier ones the folders that hold rows of its pieces.
    """
    stream = spark.readStream.schema(NOTE_EVENTS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        session, rows_dir, folders_dir = batch.sparkSession, f"{state_dir}/note_rows", f"{state_dir}/piece_folders"
        placed = batch.withColumn("folder", F.pmod(F.xxhash64("piece_id"), F.lit(ROW_SHARDS)) + batch_id * ROW_SHARDS)
        placed.write.mode("append").partitionBy("folder").parquet(rows_dir)
        arrived = checkpointed(placed.groupBy("piece_id", "folder").agg(F.count("*").alias("n_rows")))
        if arrived.isEmpty():
            return
        arrived.write.mode("append").parquet(folders_dir)
        touched = arrived.select("piece_id")
        held = checkpointed(checked_join(session.read.schema(_PIECE_FOLDERS).parquet(folders_dir), touched, "piece_id", "left_semi",
                                         max_broadcast_rows=TOUCHED_BROADCAST_ROWS))
        folders = held.select("folder").union(arrived.select("folder")).distinct().collect()
        stored = session.read.schema(NOTE_EVENTS).parquet(*[f"{rows_dir}/folder={row.folder}" for row in folders])
        rows = checked_join(stored, touched, "piece_id", "left_semi", max_broadcast_rows=TOUCHED_BROADCAST_ROWS)
        sizes = held.groupBy("piece_id").agg(F.sum("n_rows").alias("n_rows"))
        chords = fragment_rows(rows, settings, sizes).withColumn("counted", F.lit(True))
        # a row for the piece itself replaces chords that it no longer has
        chords = chords.unionByName(touched.withColumn("counted", F.lit(False)), allowMissingColumns=True)
        now = session.range(1).select(F.current_timestamp()).first()[0]
        chords.withColumn("swept_at", F.lit(now)).write.mode("append").parquet(f"{state_dir}/piece_chords")

    return _start(stream, apply, checkpoint_dir, available_now)


def note_dictionary(spark: SparkSession, state_dir: str) -> DataFrame:
    """The dictionary of all note rows that have arrived."""
    rows = spark.read.schema(_PIECE_CHORDS).parquet(f"{state_dir}/piece_chords")
    latest = checkpointed(rows.where("not counted").groupBy("piece_id").agg(F.max("swept_at").alias("swept_at")))
    current = checked_join(rows.where("counted"), latest, ["piece_id", "swept_at"], "left_semi", max_broadcast_rows=TOUCHED_BROADCAST_ROWS)
    return voicing_totals(current)
