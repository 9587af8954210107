"""Writers: sorted parquet tables, CSV with header, one CSV per class id, partitioned fragments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chordstats.schema import PCID_FILE


def write_parquet(df: DataFrame, path: str, order: list[Column] | None = None) -> str:
    """Write ``df`` as parquet, globally ordered by ``order`` if given (range-partitioned sort).

    Like every writer here except ``write_partitioned``, it stops if ``path`` exists instead
    of replacing what is there.
    """
    out = df.orderBy(*order) if order else df
    out.write.parquet(path)
    return path


# Number of distinct 11-bit class ids.
PCID_VALUES = 2048

# Marker written for null values in CSV files, so that null and the empty text stay distinct.
CSV_NULL = "\\N"


def write_csv(df: DataFrame, path: str) -> str:
    """Write CSV with a header; empty text is written quoted and null as the marker."""
    (df.write.option("header", True)
       .option("emptyValue", '""').option("nullValue", CSV_NULL).csv(path))
    return path


def write_partitioned(df: DataFrame, path: str, column: str) -> str:
    """Write parquet partitioned by ``column``; a rerun replaces only the partitions it writes.

    Rows are rebalanced on ``column`` first, so each value is written by one task as one file
    (not one file per task and value), while adaptive execution splits a value holding a
    large share of the rows over several tasks.
    """
    (df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(column).parquet(path))
    return path


def write_pcid_csv_set(df: DataFrame, path: str, replace: bool = False) -> str:
    """One CSV per class id, ``<path>/pcid=<id>/<id>.csv``, without the pcid column in the file.

    Rows of a class go to one task and are written in frequency-descending order (ties by
    digest).
    The number of write tasks is fixed to the shuffle partitions (at most one per class id):
    left to adaptive coalescing, a small export would write every class file from one task.
    With ``replace`` the files of the classes in ``df`` are written anew in an existing set.
    """
    tasks = min(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), PCID_VALUES)
    ordered = (df.repartition(tasks, "pcid")
               .sortWithinPartitions("pcid", F.desc("frequency"), "digest")
               .select("pcid", "frequency", "duration", "digest"))
    writer = ordered.write.option("header", True).option("emptyValue", '""').option("nullValue", CSV_NULL)
    if replace:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("pcid").csv(path)
    hadoop, spark = df.sparkSession._jvm.org.apache.hadoop.fs, df.sparkSession._jsparkSession
    written = hadoop.Path(f"{path}/pcid=*/part-*.csv")
    files = written.getFileSystem(spark.sessionState().newHadoopConf())
    for status in files.globStatus(written) or ():  # at most one per class id
        folder = status.getPath().getParent()
        files.rename(status.getPath(), hadoop.Path(folder, folder.getName().removeprefix("pcid=") + ".csv"))
    return path


def write_empty_pcid_csv(spark: SparkSession, path: str, pcid: int) -> None:
    """Write the file of a class that has lost all its rows: the header alone."""
    target = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/pcid={pcid}/{pcid}.csv")
    out = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).create(target, True)
    try:
        out.write(bytearray((",".join(PCID_FILE.fieldNames()) + "\n").encode()))
    finally:
        out.close()


def read_pcid_csv_set(spark: SparkSession, path: str) -> DataFrame:
    """Read a per-class CSV set back with an explicit schema; pcid comes from the folder name.

    The digest is always text ('000' stays '000'); a quoted empty digest stays empty, not null.
    """
    schema = T.StructType(PCID_FILE.fields + [T.StructField("pcid", T.ShortType())])
    return (spark.read.schema(schema).option("header", True)
            .option("emptyValue", "").option("nullValue", CSV_NULL).csv(path)
            .select("pcid", "frequency", "duration", "digest"))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV written by ``write_csv`` with an explicit schema."""
    return (spark.read.schema(schema).option("header", True)
            .option("emptyValue", "").option("nullValue", CSV_NULL).csv(path))
