"""Language of a text from averaged embeddings of hashed subwords and a linear softmax.

Subwords are runs of two to four bytes of the lower-cased text, with one blank standing for
everything between words.  Embeddings and softmax are trained together by stochastic gradient
descent on stretches of labelled texts.  Texts kept out of training set the temperature of the
probabilities and the probability below which a prediction counts as unsure.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chordstats.llm.common import binary_rows, table
from chordstats.llm.samples import labelled_texts, remainder

BUCKETS = 1 << 15
DIMENSIONS = 12
STRETCH = 160
STEPS = 600
BATCH = 64
#: Share of right predictions wanted among those that are accepted.
ACCEPTED_ACCURACY = 0.99
#: Bytes of text turned into subwords at once.
TEXT_BLOCK = 1 << 20

_FOLD = np.full(256, 32, np.uint32)
for _code in range(256):
    if _code >= 128 or chr(_code).isalpha():
        _FOLD[_code] = ord(chr(_code).lower()) if _code < 128 else _code


def subwords(text) -> np.ndarray:
    """Bucket numbers of all runs of two to four bytes within words and at their edges."""
    data = _FOLD[np.frombuffer(text, np.uint8)]
    blank = data == 32
    data = np.concatenate([[32], data[~(blank & np.roll(blank, 1))], [32]]).astype(np.uint32)
    if (data == 32).all():
        return np.empty(0, np.int64)
    pair = data[:-1] * np.uint32(0x9E3779B1) + data[1:] * np.uint32(0x85EBCA77)
    triple = pair[:-1] * np.uint32(31) + data[2:] * np.uint32(0xC2B2AE3D)
    quad = triple[:-1] * np.uint32(37) + data[3:] * np.uint32(0x27D4EB2F)
    return (np.concatenate([pair, triple, quad]) >> np.uint32(17)).astype(np.int64)


def _softmax(logits: np.ndarray) -> np.ndarray:
    scaled = np.exp(logits - logits.max(-1, keepdims=True))
    return scaled / scaled.sum(-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Score of each language per subword bucket, with temperature and acceptance bound."""

    languages: tuple[str, ...]
    weights: np.ndarray
    sharpness: float = 1.0
    least_score: float = 0.0

    def logits(self, text) -> np.ndarray:
        """Mean score of the whole text's subwords, a bounded stretch of text at a time."""
        total, count = np.zeros(len(self.languages)), 0
        for start in range(0, len(text), TEXT_BLOCK):
            found = subwords(text[start:start + TEXT_BLOCK])
            total += self.weights.take(found, 0).sum(0)
            count += len(found)
        return total / max(count, 1)

    def predict(self, text) -> tuple[str, float]:
        chances = _softmax(self.logits(text) * self.sharpness)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _train(grams: list[np.ndarray], classes: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Embeddings times softmax weights, after gradient steps on random stretches of the texts."""
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    linear = rng.normal(0, 0.1, (DIMENSIONS, count))
    by_class = [np.flatnonzero(classes == c) for c in range(count)]
    for step in range(STEPS):
        rate = 4.0 * (1 - step / STEPS)
        labels = rng.integers(0, count, BATCH)
        picked = [grams[rng.choice(by_class[c])] for c in labels]
        ids = np.stack([g[rng.integers(0, len(g), STRETCH)] for g in picked])
        mean = embed[ids].mean(1)
        error = _softmax(mean @ linear)
        error[np.arange(BATCH), labels] -= 1
        error /= BATCH
        back = np.repeat(error @ linear.T, STRETCH, 0)
        linear -= rate * mean.T @ error
        for d in range(DIMENSIONS):
            embed[:, d] -= rate * np.bincount(ids.ravel(), back[:, d], BUCKETS)
    return embed @ linear


def fit_language(sample: pa.Table, seed: int = 7) -> LanguageModel:
    """Fit on a table of ``text, label``; every fifth text is kept out to calibrate the scores."""
    rows = [(subwords(text).astype(np.uint16), label) for text, label in
            zip(sample["text"].to_pylist(), sample["label"].to_pylist(), strict=True)]
    rows = [(grams, label) for grams, label in rows if len(grams)]
    languages = tuple(sorted({label for _, label in rows}))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0)))
    classes = np.array([languages.index(label) for _, label in rows])
    kept_out = np.arange(len(rows)) % 5 == 4
    for c in range(len(languages)):
        if kept_out[classes == c].all():
            kept_out[classes == c] = False
    train = np.flatnonzero(~kept_out)
    weights = _train([rows[i][0] for i in train], classes[train], len(languages), seed).astype(np.float32)
    test = np.flatnonzero(kept_out)
    if not len(test):
        return LanguageModel(languages, weights)
    logits = np.stack([weights.take(rows[i][0], 0).mean(0) for i in test]).astype(float)
    truth = classes[test]
    loss = {s: -np.log(_softmax(logits * s)[np.arange(len(test)), truth] + 1e-12).mean()
            for s in 2.0 ** np.arange(-4, 5)}
    sharpness = float(min(loss, key=loss.get))
    chances = _softmax(logits * sharpness)
    order = np.argsort(-chances.max(1))
    right = np.cumsum((chances.argmax(1) == truth)[order]) / np.arange(1, len(test) + 1)
    good = np.flatnonzero(right >= ACCEPTED_ACCURACY)
    least = 1.0 if not len(good) else 0.0 if good[-1] == len(test) - 1 else float(chances.max(1)[order][good[-1]])
    return LanguageModel(languages, weights, sharpness, least)


def identify_languages(documents: DataFrame, model: LanguageModel, unknown: str = "und") -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` of every document.

    Null texts and texts without a letter are ``unknown`` with score 0.  ``accepted`` is false
    where the score is too low for the accuracy the model was calibrated to.
    """
    def compute(batches):
        for batch in batches:
            found = [(unknown, 0.0) if text is None or not letter or not model.languages else model.predict(text)
                     for text, letter in zip(binary_rows(batch.column(1)), batch.column(2).to_pylist(), strict=True)]
            names, scores = [name for name, _ in found], np.array([score for _, score in found], float)
            accepted = (scores >= model.least_score) & np.array([name != unknown for name in names], bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores), pa.array(accepted)],
                ["doc_id", "lang_pred", "score", "accepted"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("bytes"),
                             F.col("text").rlike(r"\p{L}").alias("letter"))
    return texts.mapInArrow(compute, "doc_id long, lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    documents = table(spark, data_dir, "documents")
    labels = documents.where(remainder("doc_id", 3) != 1).select("doc_id", F.col("lang").alias("label"))
    model = fit_language(labelled_texts(documents, labels, rows_per_label=1_500))
    found = identify_languages(documents, model)
    held_out = F.coalesce(remainder("doc_id", 3) == 1, F.lit(False)).alias("held_out")
    return found.select("doc_id", held_out, "lang_pred", "score", "accepted")
