"""Jobs over an exported code table read back from CSV (table ``shape_codes``).

Rows hold ``pcid`` (11-bit pitch-class id), ``digest`` (gap letters of a voicing shape),
``frequency`` and ``duration``.  These jobs decode, validate and serve the codes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chordstats.functions import codes as C
from chordstats.operators.ranking import global_positions
from chordstats.session import work_dir
from chordstats.sources.tables import read_shape_codes

# Per-class-id counts have at most one row per smallint value, so they are safe to broadcast.
SMALLINT_VALUES = 1 << 16


def _decoded(codes: DataFrame, mode: str) -> DataFrame:
    digests = codes.select("digest").filter(F.col("digest").isNotNull()).distinct()
    return digests.select("digest", C.decode_digest("digest", mode).alias("rel"),
                          C.digest_readable("digest").alias("ok"))


def digest_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct digest decoded into its shape (true inverse of the encoding)."""
    return _decoded(read_shape_codes(spark, data_dir), "exact")


def digest_decode_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct digest decoded with every gap two smaller, as the original export filter did."""
    return _decoded(read_shape_codes(spark, data_dir), "as_written")


def pcid_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct class id decoded into its pitch-class set; ids outside 0..2047 flagged."""
    ids = read_shape_codes(spark, data_dir).select("pcid").distinct()
    in_range = F.col("pcid").between(0, C.MAX_PCID)
    return ids.select("pcid", C.classes_of_id("pcid").alias("cls"), in_range.alias("ok"))


def implied_pcid(digest: Column | str) -> Column:
    """Class id of the exactly decoded digest (null for unreadable digests)."""
    rel = C.decode_digest(digest, "exact")
    return F.when(rel.isNotNull(), C.class_id(C.pitch_classes(rel))).cast("smallint")


def code_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (pcid, digest) pairs whose class id disagrees with the digest's classes."""
    pairs = (read_shape_codes(spark, data_dir)
             .filter(F.col("digest").isNotNull() & C.digest_readable("digest")
                     & F.col("pcid").between(0, C.MAX_PCID))
             .select("pcid", "digest").distinct())
    return (pairs.select("pcid", "digest", implied_pcid("digest").alias("expected_pcid"))
            .filter(F.col("pcid") != F.col("expected_pcid")))


def quarantine_reason() -> Column:
    """First failing rule of a code row, or null when the row is clean."""
    digest = F.col("digest")
    return (F.when(digest.isNull(), F.lit("null_digest"))
            .when(~C.digest_readable(digest), F.lit("bad_letter"))
            .when(~F.col("pcid").between(0, C.MAX_PCID), F.lit("pcid_out_of_range"))
            .when(F.col("pcid") != implied_pcid(digest), F.lit("pcid_mismatch")))


def split_codes(codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, failing rows with ``reason``)."""
    tagged = codes.withColumn("reason", quarantine_reason())
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def shape_codes_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every failing code row with its first failing reason.

    Writes the clean rows to ``<out>/clean`` and the failing rows to ``<out>/quarantine``.
    """
    out = out_dir or work_dir(spark, "shape_codes_quarantine")
    clean, bad = split_codes(read_shape_codes(spark, data_dir))
    clean.write.parquet(f"{out}/clean")
    bad.select("pcid", "digest", "frequency", "duration", "reason").write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def _playable(codes: DataFrame, mode: str, span: int) -> DataFrame:
    digests = (codes.select("digest")
               .filter(F.col("digest").isNotNull() & C.digest_readable("digest")).distinct())
    return digests.select("digest", C.playable(C.decode_digest("digest", mode), span).alias("playable"))


def playable_codes(spark: SparkSession, data_dir: str, span: int = 17) -> DataFrame:
    """Whether two hands can play the voicing of each readable digest."""
    return _playable(read_shape_codes(spark, data_dir), "exact", span)


def melodic_codes(spark: SparkSession, data_dir: str, span: int = 17) -> DataFrame:
    """Whether each readable digest is one melody note far above a left-hand chord.

    ``melodic_as_written`` judges the shrunken decode that the original export filter used.
    """
    codes = read_shape_codes(spark, data_dir).select("digest")
    digests = codes.filter(F.col("digest").isNotNull() & C.digest_readable("digest")).distinct()

    def verdict(mode):
        notes = C.decode_digest("digest", mode)
        return C.melodic(notes, span) & (F.element_at(notes, -1) > span)

    return digests.select("digest", verdict("exact").alias("melodic"), verdict("as_written").alias("melodic_as_written"))


def playable_codes_as_written(spark: SparkSession, data_dir: str, span: int = 17) -> DataFrame:
    """The playability verdict on the shrunken decode that the original export filter used."""
    return _playable(read_shape_codes(spark, data_dir), "as_written", span)


def adaptive_threshold_rows(codes: DataFrame, min_frequency: int = 5, strict_frequency: int = 10,
                            tighten_above: int = 10_000) -> DataFrame:
    """Keep popular rows per class id: frequency >= ``min_frequency``; where more than
    ``tighten_above`` rows of a class id remain, frequency >= ``strict_frequency``.

    The per-class counts are one aggregate (map-side partial counts), broadcast back: it has
    at most one row per smallint value, so a class holding most rows never meets one task.
    """
    popular = codes.filter(F.col("frequency") >= min_frequency)
    sizes = popular.groupBy("pcid").agg(F.count(F.lit(1)).alias("_rows"))
    sized = popular.join(F.broadcast(sizes), popular["pcid"].eqNullSafe(sizes["pcid"])).drop(sizes["pcid"])
    keep = (F.col("_rows") <= tighten_above) | (F.col("frequency") >= strict_frequency)
    return sized.filter(keep).drop("_rows")


def adaptive_threshold(spark: SparkSession, data_dir: str, tighten_above: int = 10_000) -> DataFrame:
    """Popular exported shapes per class id with a stricter threshold for crowded class ids."""
    rows = adaptive_threshold_rows(read_shape_codes(spark, data_dir), tighten_above=tighten_above)
    return rows.select("pcid", "digest", "frequency", "duration")


def shapes_for_class(spark: SparkSession, data_dir: str, pcid: int = 144) -> DataFrame:
    """Clean shapes of one class id, copies merged, most widespread first, with positions."""
    clean, _ = split_codes(read_shape_codes(spark, data_dir).filter(F.col("pcid") == pcid))
    rows = clean.select("digest", "frequency", "duration").distinct()
    ranked = global_positions(rows, [F.desc("frequency"), F.asc("digest"), F.asc("duration")])
    return ranked.select("digest", "frequency", "duration", F.col("position").cast("int"))


# DuckDB reference SQL.  READABLE tests the 66-letter alphabet; DECODE builds the exact shape.
_READABLE = "regexp_full_match(digest, '[0-9A-Za-z._~-]*')"
_STEPS = ("list_transform(list_filter(string_split(digest, ''), lambda c: c <> ''), lambda c: "
          "instr('1234567890ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-._~', c) + {off})")
_DECODE = ("CASE WHEN " + _READABLE + " THEN list_concat([0::BIGINT], "
           "list_transform(list_transform(range(1, len({steps}) + 1), lambda i: list_sum(({steps})[1:i])), lambda x: x::BIGINT)) END")
_EXACT = _DECODE.format(steps=_STEPS.format(off=0))
DECODE_AS_WRITTEN_SQL = _DECODE.format(steps=_STEPS.format(off=-2))
_PCID_OF = ("CAST(list_sum(list_transform(list_distinct(list_transform({rel}, lambda x: x % 12)), "
            "lambda c: CASE WHEN c = 0 THEN 0 ELSE 1 << (11 - c) END)) AS SMALLINT)")
PLAYABLE_SQL = ("list_bool_and(list_transform({rel}, lambda n: (n >= {rel}[1] AND n <= {rel}[1] + 17) "
             "OR (n >= {rel}[-1] - 17 AND n <= {rel}[-1])))")

DIGEST_DECODE_SQL = f"""
SELECT digest, {_EXACT} AS rel, {_READABLE} AS ok
FROM (SELECT DISTINCT digest FROM shape_codes WHERE digest IS NOT NULL)
"""

DIGEST_DECODE_AS_WRITTEN_SQL = f"""
SELECT digest, {DECODE_AS_WRITTEN_SQL} AS rel, {_READABLE} AS ok
FROM (SELECT DISTINCT digest FROM shape_codes WHERE digest IS NOT NULL)
"""

PCID_DECODE_SQL = """
SELECT pcid,
       CASE WHEN pcid BETWEEN 0 AND 2047 THEN list_concat([0::BIGINT],
            list_filter(range(1::BIGINT, 12::BIGINT), lambda i: (pcid::BIGINT & (1 << (11 - i))) <> 0)) END AS cls,
       pcid BETWEEN 0 AND 2047 AS ok
FROM (SELECT DISTINCT pcid FROM shape_codes)
"""

CODE_CONSISTENCY_SQL = f"""
SELECT pcid, digest, expected_pcid FROM (
  SELECT pcid, digest, {_PCID_OF.format(rel=_EXACT)} AS expected_pcid
  FROM (SELECT DISTINCT pcid, digest FROM shape_codes
        WHERE digest IS NOT NULL AND {_READABLE} AND pcid BETWEEN 0 AND 2047))
WHERE pcid <> expected_pcid
"""

SHAPE_CODES_QUARANTINE_SQL = f"""
SELECT pcid, digest, frequency, duration, reason FROM (
  SELECT *, CASE WHEN digest IS NULL THEN 'null_digest'
                 WHEN NOT {_READABLE} THEN 'bad_letter'
                 WHEN pcid NOT BETWEEN 0 AND 2047 THEN 'pcid_out_of_range'
                 WHEN pcid <> {_PCID_OF.format(rel=_EXACT)} THEN 'pcid_mismatch' END AS reason
  FROM shape_codes)
WHERE reason IS NOT NULL
"""

CLEAN_CODES_SQL = f"""
SELECT * FROM shape_codes
WHERE digest IS NOT NULL AND {_READABLE} AND pcid BETWEEN 0 AND 2047 AND pcid = {_PCID_OF.format(rel=_EXACT)}
"""

PLAYABLE_CODES_SQL = f"""
SELECT digest, {PLAYABLE_SQL.format(rel='rel')} AS playable FROM (
  SELECT digest, {_EXACT} AS rel
  FROM (SELECT DISTINCT digest FROM shape_codes WHERE digest IS NOT NULL AND {_READABLE}))
"""

PLAYABLE_CODES_AS_WRITTEN_SQL = f"""
SELECT digest, {PLAYABLE_SQL.format(rel='rel')} AS playable FROM (
  SELECT digest, {DECODE_AS_WRITTEN_SQL} AS rel
  FROM (SELECT DISTINCT digest FROM shape_codes WHERE digest IS NOT NULL AND {_READABLE}))
"""

ADAPTIVE_THRESHOLD_SQL = """
WITH p AS (SELECT * FROM shape_codes WHERE frequency >= 5),
     n AS (SELECT pcid, count(*) AS rows FROM p GROUP BY pcid)
SELECT p.pcid, p.digest, p.frequency, p.duration
FROM p JOIN n ON p.pcid IS NOT DISTINCT FROM n.pcid
WHERE n.rows <= 10000 OR p.frequency >= 10
"""

SHAPES_FOR_CLASS_SQL = f"""
WITH c AS (SELECT DISTINCT digest, frequency, duration FROM shape_codes
           WHERE pcid = 144 AND digest IS NOT NULL AND {_READABLE}
             AND pcid = {_PCID_OF.format(rel=_EXACT)})
SELECT digest, frequency, duration,
       CAST(row_number() OVER (ORDER BY frequency DESC, digest ASC, duration ASC) AS INTEGER) AS position
FROM c
"""
