"""From raw documents to packed training sequences, in five stages.

``run(spark, data_dir)`` applies ``STAGES`` to the ``documents`` table of a corpus folder.  Each
stage takes the documents that the one before left, and its result is written to the shared work
folder before the next one starts.  The folder's tables ``labels`` (for the quality model) and
``benchmark`` (for decontamination) are read as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chordstats.llm.common import stored, table
from chordstats.llm.contamination import drop_leaks
from chordstats.llm.lines import LineIndex, drop_repeated_lines
from chordstats.llm.packing import pack_documents
from chordstats.llm.quality import fit_from_labels, keep_good
from chordstats.llm.simhash import one_per_group


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good(docs, fit_from_labels(docs, table(spark, data_dir, "labels")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave each line that documents share only in the first of them."""
    left = drop_repeated_lines(docs, LineIndex.empty(spark).add(docs))
    changed = {"text": F.when(F.col("document.text").isNotNull(), F.col("text")), "n_chars": F.length("text").cast("long")}
    return left.select(*(changed.get(name, F.col(f"document.`{name}`")).alias(name) for name in docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_per_group(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_leaks(docs, table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the remaining documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
