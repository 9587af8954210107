"""A bounded sample of labelled texts, the only rows a model is fitted on."""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chordstats.llm.common import stored

ROWS_PER_LABEL = 4_000
MAX_BYTES = 48 << 20


def remainder(column: str, modulus: int):
    """Remainder of the CRC-32 of a value written as text, by which rows are held out."""
    return F.crc32(F.col(column).cast("string")) % modulus


def _within(rows: list, max_bytes: int) -> list[tuple[int, int, float]]:
    """Choose from ``row, label, bytes, weight``, in their order: ``row, bytes to take, weight``.

    Labels share the bytes evenly, and what one does not need goes to the others.  A text that
    does not fit is passed over; if none of a label fits, the beginning of its first one is taken.
    The weights of a label's chosen rows add up to those of all its rows.
    """
    labels, chosen = defaultdict(list), []
    for row in rows:
        labels[row["label"]].append(row)
    by_need = sorted(labels.values(), key=lambda group: sum(row["bytes"] for row in group))
    for done, group in enumerate(by_need):
        budget = left = max_bytes // (len(by_need) - done)
        taken = []
        for row in group:
            if row["bytes"] <= left:
                taken.append((row["row"], row["bytes"]))
                left -= row["bytes"]
        if not taken:
            taken, left = [(group[0]["row"], budget)], 0
        weight = sum(row["weight"] for row in group) / len(taken)
        chosen += [(row, size, weight) for row, size in taken]
        max_bytes -= budget - left
    return chosen


def labelled_texts(documents: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL,
                   max_bytes: int = MAX_BYTES) -> pa.Table:
    """Texts with their label and weight: about ``rows_per_label`` of each label.

    ``labels`` has ``doc_id, label``; null labels are left out.  ``weight`` is how many labelled
    rows a sampled one stands for.  Rows are taken in the order of a hash of their id, and each label
    has its share of ``max_bytes`` of text, so the driver holds a bounded table whatever the corpus size.
    """
    labels = labels.where("label is not null and doc_id is not null")
    counts = {row["label"]: row["count"] for row in labels.groupBy("label").count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    shares = {label: min(1.0, rows_per_label / count) for label, count in counts.items()}
    chosen = F.lit(False)
    weight = F.lit(1.0)
    for label, share in shares.items():
        chosen = chosen | ((F.col("label") == label) & (place < share))
        weight = F.when(F.col("label") == label, 1 / share).otherwise(weight)
    picked = labels.where(chosen).select("doc_id", "label", weight.alias("weight"), place.alias("place"))
    texts = documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    found = texts.join(F.broadcast(picked), "doc_id").withColumn("row", F.monotonically_increasing_id())
    sample = stored(found, "labelled_sample")
    sizes = sample.select("row", "label", F.octet_length("text").alias("bytes"), "weight").orderBy("place", "bytes").collect()
    chosen = sample.sparkSession.createDataFrame(_within(sizes, max_bytes), "row long, bytes int, weight double")
    return sample.drop("weight").join(F.broadcast(chosen), "row").orderBy("place", "text", "label").select(
        "doc_id", F.expr("substring(text, 1, bytes)").alias("text"), "label", "weight").toArrow()
