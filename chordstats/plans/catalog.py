"""Jobs over the file catalog (table ``pieces``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chordstats.sources.tables import read_pieces


def catalog_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows that cannot be used as they stand, with reasons in a fixed order.

    not_ok: status other than 'ok'; no_resolution: ticks_per_quarter null or not positive;
    duplicate_path: the exact same path is also held by a smaller piece_id.

    The smallest id per path is a map-side partial aggregate joined back on the path, so a
    path held by very many ids is split by adaptive skew handling instead of one window task.
    """
    pieces = read_pieces(spark, data_dir).select("piece_id", "path", "status", "ticks_per_quarter")
    first_ids = pieces.groupBy("path").agg(F.min("piece_id").alias("_first"))
    flagged = pieces.join(first_ids, "path", "left")
    tpq = F.col("ticks_per_quarter")
    reasons = F.concat_ws(",",
                          F.when(F.col("status") != "ok", F.lit("not_ok")),
                          F.when(tpq.isNull() | (tpq <= 0), F.lit("no_resolution")),
                          F.when(F.col("_first") < F.col("piece_id"), F.lit("duplicate_path")))
    return flagged.select("piece_id", "path", reasons.alias("reasons")).filter(F.col("reasons") != "")


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths held by at least two piece ids, with the ids ascending and the one to keep."""
    pieces = read_pieces(spark, data_dir).select("path", "piece_id")
    return (pieces.groupBy("path")
            .agg(F.count(F.lit(1)).alias("n_pieces"),
                 F.sort_array(F.collect_list("piece_id")).alias("piece_ids"),
                 F.min("piece_id").alias("keep_id"))
            .filter(F.col("n_pieces") >= 2))


CATALOG_VALIDATION_SQL = """
SELECT piece_id, path, reasons FROM (
  SELECT piece_id, path,
         concat_ws(',',
           CASE WHEN status <> 'ok' THEN 'not_ok' END,
           CASE WHEN ticks_per_quarter IS NULL OR ticks_per_quarter <= 0 THEN 'no_resolution' END,
           CASE WHEN min(piece_id) OVER (PARTITION BY path) < piece_id THEN 'duplicate_path' END) AS reasons
  FROM pieces)
WHERE reasons <> ''
"""

DUPLICATE_FILES_SQL = """
SELECT path, CAST(count(*) AS BIGINT) AS n_pieces, list_sort(list(piece_id)) AS piece_ids, min(piece_id) AS keep_id
FROM pieces GROUP BY path HAVING count(*) >= 2
"""
