"""Text quality from how well two zstandard dictionaries compress a text.

One dictionary is built from texts labelled good, the other from texts labelled bad.  A text
resembles the side whose dictionary makes it smaller.  The difference in compressed size per
byte of text becomes a probability by a logistic curve fitted on texts that neither dictionary
has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chordstats.llm.common import binary_rows, table
from chordstats.llm.samples import labelled_texts, remainder

DICTIONARY_BYTES = 112 << 10
#: Texts are compressed in pieces, so that the dictionaries count throughout a long text.
PIECE_BYTES = 512
#: Average text added to each text's evidence; keeps very short texts near the average.
PRIOR_BYTES = 32
THRESHOLD = 0.3


def _pieces(text):
    return [text[i:i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]


def _dictionary(texts: list[bytes]) -> bytes:
    """Train a dictionary, or use the text itself where there is too little to train on."""
    pieces = [piece for text in texts for piece in _pieces(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[:DICTIONARY_BYTES]


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a weighted logistic curve, by Newton steps with a small ridge."""
    design, beta = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (y - p)) - 1e-3 * beta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the curve that turns the size difference into a probability."""

    good: bytes
    bad: bytes
    average: float = 0.0
    scale: float = 1.0
    slope: float = 0.0
    intercept: float = 0.0

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for data in (self.good, self.bad):
            known = zstandard.ZstdCompressionDict(data)
            known.precompute_compress(level=3)
            made.append(zstandard.ZstdCompressor(dict_data=known, write_dict_id=False, write_content_size=False))
        return made

    def difference(self, text, compressors) -> float:
        """Bytes saved by the good dictionary over the bad one, per byte of text."""
        good, bad = (sum(len(c.compress(piece)) for piece in _pieces(text)) for c in compressors)
        return (bad - good + PRIOR_BYTES * self.average) / (len(text) + PRIOR_BYTES)

    def score(self, text, compressors) -> float:
        x = self.difference(text, compressors) / self.scale
        return float(1 / (1 + np.exp(-np.clip(self.slope * x + self.intercept, -30, 30))))


def fit_quality(sample: pa.Table) -> QualityModel:
    """Fit on a table of ``text, label, weight``; label 1 is good and every other label bad.

    Every other text of a label goes into its dictionary, the rest into the curve.  Without
    texts of both kinds every text scores the share of good ones, or one half without any.
    """
    texts = [bytes(text) for text in sample["text"].to_pylist()]
    good = np.array(sample["label"].to_pylist(), dtype=object) == 1
    weight = np.array(sample["weight"].to_pylist(), dtype=float)
    if good.all() or not good.any():
        share = good.mean() if len(good) else 0.5
        return QualityModel(b"", b"", intercept=float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    order = np.empty(len(good), int)
    for side in (good, ~good):
        order[side] = np.arange(side.sum())
    known = order % 2 == 0
    model = QualityModel(*(_dictionary([texts[i] for i in np.flatnonzero(side & known)]) for side in (good, ~good)))
    rest = np.flatnonzero(~known) if (~known & good).any() and (~known & ~good).any() else np.arange(len(good))
    compressors = model.compressors()
    raw = np.array([model.difference(texts[i], compressors) * (len(texts[i]) + PRIOR_BYTES) for i in rest])
    sizes = np.array([len(texts[i]) for i in rest])
    average = float(np.average(raw / np.maximum(sizes, 1), weights=weight[rest]))
    x = (raw + PRIOR_BYTES * average) / (sizes + PRIOR_BYTES)
    scale = float(x.std()) or 1.0
    slope, intercept = _logistic(x / scale, good[rest].astype(float), weight[rest] / weight[rest].mean())
    return QualityModel(model.good, model.bad, average, scale, slope, intercept)


def _scores(texts, model: QualityModel, compressors) -> np.ndarray:
    return np.array([model.score(b"" if text is None else text, compressors) for text in binary_rows(texts)], float)


def quality_score(model: QualityModel):
    """A column function that scores texts; only the text goes to Python.  Null counts as empty."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = model.compressors()
        for texts in batches:
            yield pa.array(_scores(texts, model, compressors))

    return lambda text: score(F.col(text).cast("binary"))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` of every document; null text counts as empty, which scores as average text."""
    return documents.select(F.col("doc_id").cast("long"), quality_score(model)("text").alias("score"))


def keep_good(documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    return documents.where(quality_score(model)("text") >= threshold)


def fit_from_labels(documents: DataFrame, labels: DataFrame, fold: int = 5) -> QualityModel:
    """Fit on labelled documents outside the held-out fold (CRC-32 of the id divisible by ``fold``)."""
    rows = labels.where(remainder("doc_id", fold) != 0).select("doc_id", F.col("quality").alias("label"))
    return fit_quality(labelled_texts(documents, rows))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with the fold that never took part in fitting marked."""
    documents = table(spark, data_dir, "documents")
    model = fit_from_labels(documents, table(spark, data_dir, "labels"))
    return score_quality(documents, model).select(
        "doc_id", F.coalesce(remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
