"""Fixed schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

NOTES = T.ArrayType(T.IntegerType())
LONGS = T.ArrayType(T.LongType())

PIECES = T.StructType([
    T.StructField("piece_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("collection", T.StringType()),
    T.StructField("ticks_per_quarter", T.IntegerType()),
    T.StructField("n_tracks", T.IntegerType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("batch_id", T.IntegerType()),
])

NOTE_EVENTS = T.StructType([
    T.StructField("piece_id", T.LongType()),
    T.StructField("track", T.IntegerType()),
    T.StructField("pitch", T.IntegerType()),
    T.StructField("velocity", T.IntegerType()),
    T.StructField("start_tick", T.LongType()),
    T.StructField("end_tick", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

TEMPO_EVENTS = T.StructType([
    T.StructField("piece_id", T.LongType()),
    T.StructField("tick", T.LongType()),
    T.StructField("us_per_quarter", T.IntegerType()),
])

FRAGMENTS = T.StructType([
    T.StructField("fragment_id", T.IntegerType()),
    T.StructField("piece_id", T.LongType()),
    T.StructField("notes", NOTES),
    T.StructField("duration", T.DoubleType()),
])

PARTIAL_TOTALS = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("notes", NOTES),
    T.StructField("duration", T.DoubleType()),
    T.StructField("frequency", T.LongType()),
])

SHAPE_CODES = T.StructType([
    T.StructField("pcid", T.ShortType()),
    T.StructField("digest", T.StringType()),
    T.StructField("frequency", T.IntegerType()),
    T.StructField("duration", T.FloatType()),
])

DICTIONARY = T.StructType([
    T.StructField("notes", NOTES),
    T.StructField("duration", T.DoubleType()),
    T.StructField("frequency", T.LongType()),
])

CLASS_EXPORT = T.StructType([
    T.StructField("frequency", T.IntegerType()),
    T.StructField("duration", T.FloatType()),
    T.StructField("pcid", T.ShortType()),
])

SHAPE_EXPORT = T.StructType([
    T.StructField("frequency", T.IntegerType()),
    T.StructField("duration", T.FloatType()),
    T.StructField("pcid", T.ShortType()),
    T.StructField("digest", T.StringType()),
])

PCID_FILE = T.StructType([
    T.StructField("frequency", T.IntegerType()),
    T.StructField("duration", T.FloatType()),
    T.StructField("digest", T.StringType()),
])

TABLES = {
    "pieces": PIECES,
    "note_events": NOTE_EVENTS,
    "second_note_events": NOTE_EVENTS,
    "tempo_events": TEMPO_EVENTS,
    "voicing_fragments": FRAGMENTS,
    "partial_totals": PARTIAL_TOTALS,
    "shape_codes": SHAPE_CODES,
}
