"""Exact deduplication of documents as a stream with keyed state on disk.

The stream keeps, for every digest of a text without its white space, which document stays and
where its text lies.  The state never expires and lives in RocksDB, so it may outgrow memory,
and a restart goes on where the last run stopped.  Texts that hit a known digest are then
compared in full, so two different texts are never taken for copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chordstats.llm.common import stored, table
from chordstats.session import work_dir

#: Many small stores share an executor, so they share a bounded cache and reserve no disk ahead.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def normalised(text):
    """The text without blanks, tabs, line breaks, vertical tabs and form feeds; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for space in " \t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def text_digest(text):
    return F.sha2(normalised(text), 256)


def _identified(documents: DataFrame, digest) -> DataFrame:
    """Digest, and what decides which copy stays: most code points, then smallest id."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(digest(F.col("text")).alias("digest"), F.struct(
        (-F.length(text)).alias("shortness"), F.col("doc_id").cast("long").alias("doc_id"),
        F.col("locator")).alias("copy"))


def follow_documents(spark: SparkSession, folder: str, schema, state_dir: str, digest=text_digest) -> DataFrame:
    """Take in all files of ``folder`` that the state in ``state_dir`` has not seen yet.

    Returns the groups known so far: ``digest``, ``copy`` (the document that stays, with the
    file that holds it) and ``copies``.  Every micro-batch appends the groups it changed.
    """
    arriving = spark.readStream.schema(schema).parquet(folder).withColumn("locator", F.col("_metadata.file_path"))
    groups = _identified(arriving, digest).groupBy("digest").agg(F.min("copy").alias("copy"), F.count("*").alias("copies"))
    changes = f"{state_dir}/groups"

    def append(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch={number}")

    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    try:
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(name, value)
        query = groups.writeStream.outputMode("update").foreachBatch(append).trigger(availableNow=True).option(
            "checkpointLocation", f"{state_dir}/checkpoint").start()
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    return spark.read.parquet(changes).groupBy("digest").agg(
        F.max_by(F.struct("copy", "copies"), "batch").alias("latest")).select("digest", "latest.*")


def _texts_of(documents: DataFrame, digests: DataFrame, digest) -> DataFrame:
    """Normalised texts of the documents with one of the ``digests``.

    Most other texts are left out before the shuffle, by the first five digits of the digest:
    there are at most 16^5 of these, so they may be broadcast.
    """
    start = F.substring("digest", 1, 5)
    texts = documents.select("doc_id", "text", digest(F.col("text")).alias("digest"))
    texts = texts.join(F.broadcast(digests.select(start.alias("start")).distinct()), start == F.col("start"), "left_semi")
    return texts.join(digests, "digest", "left_semi").select("doc_id", "text", "digest")


def deduplicate(documents: DataFrame, groups: DataFrame, digest=text_digest) -> DataFrame:
    """Say of every document which copy of its text stays, after comparing equal digests in full.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Null and blank texts are copies
    of each other.  Rows that repeat a kept document's id are marked as kept too.
    """
    identified = documents.select(F.col("doc_id").cast("long"), digest(F.col("text")).alias("digest"))
    texts = _texts_of(documents, groups.where("copies > 1").select("digest"), digest)
    texts = texts.select("doc_id", "digest", F.length(F.coalesce("text", F.lit(""))).alias("points"),
                         normalised(F.col("text")).alias("plain"))
    differing = stored(texts.groupBy("digest").agg(F.min("plain").alias("a"), F.max("plain").alias("b")).where(
        "a <> b").select("digest"), "digests_of_several_texts")
    found = identified.join(groups, "digest")
    columns = ["doc_id", F.col("copy.doc_id").alias("keep_id"), F.col("copies").alias("group_size")]
    if differing.isEmpty():
        result = found.select(*columns, F.col("digest").alias("text_sha256"))
    else:
        # Texts that share a digest without being equal are grouped by the text itself.
        apart = texts.join(differing, "digest")
        by_text = apart.groupBy("plain").agg(
            F.min(F.struct((-F.col("points")).alias("shortness"), "doc_id")).alias("copy"), F.count("*").alias("copies"))
        result = found.join(differing, "digest", "left_anti").select(*columns, F.col("digest").alias("text_sha256")).union(
            apart.join(by_text, "plain").select(*columns, F.sha2("plain", 256)))
    return result.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                         "text_sha256")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents, white space aside."""
    documents = table(spark, data_dir, "documents")
    # The bracket makes the name a pattern, which a stream takes for a file as well as for a folder.
    groups = follow_documents(spark, f"{data_dir}/documents.parque[t]", documents.schema, work_dir(spark, "exact"))
    return deduplicate(documents, stored(groups, "exact_groups"))


EXACT_DUPLICATES_SQL = r"""
WITH plain AS (
  SELECT doc_id, length(coalesce(text, '')) AS points,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS plain
  FROM documents
), kept AS (
  SELECT *, first_value(doc_id) OVER (PARTITION BY plain ORDER BY points DESC, doc_id) AS keep_id,
         count(*) OVER (PARTITION BY plain) AS group_size
  FROM plain
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(plain) AS text_sha256 FROM kept
"""
