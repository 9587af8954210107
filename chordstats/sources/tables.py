"""Fixed-schema table readers.

Every table is read with the schema of ``chordstats.schema`` instead of the one stored in
the files, so a change of file layout fails loudly and every scan prunes columns and pushes
filters into the parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chordstats.schema import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pieces")


def read_note_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "note_events")


def read_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "voicing_fragments")


def read_partial_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "partial_totals")


def read_shape_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shape_codes")
