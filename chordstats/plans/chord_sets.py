"""Jobs about chords as sets of pitch classes: which pieces hold them, what they lie inside, how long they last."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chordstats.functions import codes as C
from chordstats.operators.joins import checked_join
from chordstats.operators.sequence import pitch_classes_of, turned
from chordstats.plans.harmony import root_position
from chordstats.plans.notes import PIECE_BROADCAST_ROWS
from chordstats.session import checkpointed, work_dir
from chordstats.sources.sinks import write_partitioned
from chordstats.sources.tables import read_fragments, read_pieces

#: Each question asks for the pieces that hold all of its chords.
QUESTIONS = (("0.4.7", "0.3.7"), ("0.4.7", "0.4.7.11", "0.4.8"), ("0.4.7.10", "0.3.6.9", "0.4.8"))
BUCKET_BITS = 32_768

#: Size of the quantile sketches; the error in rank is about 2 / SKETCH_SIZE.
SKETCH_SIZE = 1_000
QUANTILES = {"q10": 0.1, "q50": 0.5, "q90": 0.9, "q99": 0.99}


def _bits(notes: str) -> str:
    """SQL of the pitch classes of a list of pitches, one bit each."""
    return f"aggregate({notes}, 0, (bits, note) -> bits | shiftleft(1, cast(pmod(note, 12) as int)))"


def _chords(fragments: DataFrame) -> DataFrame:
    """Fragment rows with at least three pitch classes, and ``family``: the least of all turns of their bits.

    Chords that differ in inversion, key or octave only are one family.
    """
    sounding = fragments.where("notes is not null").withColumn("bits", F.expr(_bits("notes"))).where("bit_count(bits) >= 3")
    return sounding.withColumn("family", F.expr(f"array_min(transform(sequence(0, 11), steps -> {turned('bits', 'steps')}))"))


def chords_over_bass(fragments: DataFrame) -> DataFrame:
    """Fragment rows with at least three pitch classes, and ``chord``: the bits of its pitch classes above the lowest note."""
    low = "cast(pmod(array_min(notes), 12) as int)"
    return _chords(fragments).withColumn("chord", F.expr(turned("bits", f"12 - {low}")))


def _chord_id(family: str) -> Column:
    return C.array_key(root_position(pitch_classes_of(family)))


def write_piece_index(fragments: DataFrame, path: str) -> str:
    """Write which pieces hold each chord: ``chord_id, bucket, pieces``, a bitmap per 32,768 piece ids."""
    held = _chords(fragments).select("family", "piece_id").distinct()
    index = held.groupBy("family", F.bitmap_bucket_number("piece_id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("piece_id")).alias("pieces"))
    index.select(_chord_id("family").alias("chord_id"), "bucket", "pieces").write.parquet(path)
    return path


def find_pieces(index: DataFrame, questions) -> DataFrame:
    """``question, piece_id`` for each piece that holds all chords of a question, numbered from 1."""
    asked = index.sparkSession.createDataFrame(
        [(number, chord, len(set(chords))) for number, chords in enumerate(questions, 1) for chord in set(chords)],
        "question int, chord_id string, chords int")
    both = (index.join(F.broadcast(asked), "chord_id").groupBy("question", "chords", "bucket")
            .agg(F.count("*").alias("found"), F.bitmap_and_agg("pieces").alias("pieces")).where("found = chords"))
    bytes_set = F.expr("filter(transform(sequence(0, 4095), i -> struct(i, cast(conv(hex(substring(pieces, i + 1, 1)), 16, 10) as int) as byte)),"
                       " part -> part.byte <> 0)")
    bits = both.select("question", "bucket", F.explode(bytes_set).alias("part")).select(
        "question", "bucket", F.expr("explode(transform(filter(sequence(0, 7), b -> getbit(part.byte, b) = 1), b -> part.i * 8 + b))").alias("bit"))
    # the inverse of how Spark numbers buckets and bits of positive and other ids
    piece = F.expr(f"if(bucket > 0, (bucket - 1) * {BUCKET_BITS} + bit + 1, bucket * {BUCKET_BITS} - bit)")
    return bits.select("question", piece.cast("bigint").alias("piece_id"))


def pieces_with_chords(spark: SparkSession, data_dir: str, questions=QUESTIONS, index_dir: str | None = None) -> DataFrame:
    """The pieces that hold all chords of each question, from an index that answers later ones too."""
    path = write_piece_index(read_fragments(spark, data_dir), index_dir or work_dir(spark, "piece_index"))
    return find_pieces(spark.read.parquet(path), questions)


def chords_in_larger_chords(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each chord sounds by itself and inside larger ones, and in how many pieces it does either."""
    rows = _chords(read_fragments(spark, data_dir))
    held = checkpointed(rows.groupBy("family", "piece_id").agg(F.sum(F.coalesce("duration", F.lit(0.0))).alias("duration")))
    # there are 352 families at most, so what lies inside them is a small table
    families = held.select("family").distinct()
    parts = families.select("family", F.expr("explode(sequence(1, family - 1))").alias("part")).where(
        "part & family = part and bit_count(part) >= 3")
    inside = parts.select("family", F.expr(f"array_min(transform(sequence(0, 11), steps -> {turned('part', 'steps')}))").alias("inner")).distinct()
    inside = checkpointed(inside.join(families.withColumnRenamed("family", "inner"), "inner").where("inner <> family"))
    around = held.join(F.broadcast(inside), "family").groupBy("inner", "piece_id").agg(F.sum("duration").alias("inside"))
    either = held.select("family", "piece_id", "duration", F.lit(0.0).alias("inside")).unionByName(
        around.select(F.col("inner").alias("family"), "piece_id", F.lit(0.0).alias("duration"), "inside"))
    totals = (either.groupBy("family", "piece_id").agg(F.sum("duration").alias("duration"), F.sum("inside").alias("inside"))
              .groupBy("family").agg(F.sum("duration").alias("own_duration"), F.sum("inside").alias("inside_duration"),
                                     F.count("*").alias("pieces")))
    return totals.select(_chord_id("family").alias("chord_id"), "own_duration", "inside_duration", "pieces")


def write_length_summaries(fragments: DataFrame, pieces: DataFrame, path: str) -> str:
    """Write a sketch of chord lengths per fragment and chord; a fragment written again replaces its own.

    Lengths are in quarter notes.  Rows without a length, and pieces without a usable resolution, are left out.
    """
    resolution = pieces.where("ticks_per_quarter >= 1").select("piece_id", "ticks_per_quarter")
    rows = chords_over_bass(fragments.where("duration is not null"))
    placed = checked_join(rows.select("fragment_id", "piece_id", "duration", "chord"),
                          resolution, "piece_id", "inner", max_broadcast_rows=PIECE_BROADCAST_ROWS)
    length = F.col("duration") / F.col("ticks_per_quarter")
    summaries = placed.groupBy("fragment_id", "chord").agg(
        F.count("*").alias("lengths"), F.kll_sketch_agg_double(length, F.lit(SKETCH_SIZE)).alias("sketch"))
    return write_partitioned(summaries, path, "fragment_id")


def merged_length_quantiles(summaries: DataFrame) -> DataFrame:
    """``cls, lengths`` and quantiles of each chord over all fragments."""
    merged = summaries.groupBy("chord").agg(F.sum("lengths").alias("lengths"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select(pitch_classes_of("chord").alias("cls"), "lengths",
                         *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])


def chord_length_quantiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How long chords of each set of pitch classes are held, in quarter notes, from summaries per fragment."""
    path = write_length_summaries(read_fragments(spark, data_dir), read_pieces(spark, data_dir),
                                  out_dir or work_dir(spark, "chord_lengths"))
    return merged_length_quantiles(spark.read.parquet(path))
