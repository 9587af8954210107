import pyarrow as pa
from pyspark.sql import functions as F

from chordstats.llm import language, quality
from chordstats.llm.samples import labelled_texts


def test_quality_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = quality.document_quality(spark, folder).where("held_out")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right = scored.join(labels, "doc_id").groupBy("quality").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")))
    share = dict(right.collect())
    assert share[1] > 0.98 and share[0] > 0.9


def test_language_of_held_out_documents(spark, sf001):
    found = language.document_languages(spark, sf001).where("held_out")
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    assert found.join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def sample(rows):
    return pa.table({"text": pa.array([t for t, _ in rows], pa.binary()), "label": [label for _, label in rows],
                     "weight": [1.0] * len(rows)})


def test_odd_texts_are_scored(spark, documents):
    rows = documents([(1, None), (2, ""), (3, "12 !?"), (4, "word " * 300_000), (4, "ein Wort"), (None, "x")])
    for labels in ([], [(b"good", 1)], [(b"good text", 1), (b"bad!!", 0)], [(b"", 1), (b"", 0)]):
        scores = quality.score_quality(rows, quality.fit_quality(sample(labels))).collect()
        assert len(scores) == 6 and all(0 <= r.score <= 1 for r in scores)
    for labels in ([], [(b"the word", "en")], [(b"the word", "en"), (b"das Wort", "de")] * 9):
        found = language.identify_languages(rows, language.fit_language(sample(labels))).collect()
        assert all(r.lang_pred == "und" and r.score == 0 for r in found if r.doc_id in (1, 2, 3))
        assert all(0 <= r.score <= 1 and (r.lang_pred != "und") == bool(labels) for r in found if r.doc_id == 4)
    empty = documents([])
    assert quality.score_quality(empty, quality.fit_quality(sample([]))).collect() == []
    assert quality.keep_good(rows, quality.fit_quality(sample([(b"good", 1)]))).count() == 6


def test_sample_is_bounded(spark, documents):
    rows = documents([(i, "x" * 100) for i in range(2_000)])
    labels = spark.createDataFrame([(i, i % 2 if i else None) for i in range(2_500)], "doc_id long, label int")
    chosen = labelled_texts(rows, labels, rows_per_label=100)
    assert 100 < len(chosen) < 300
    assert abs(sum(chosen["weight"].to_pylist()) - 2_000) < 500
    assert len(labelled_texts(rows, labels, max_bytes=5_000)) <= 50


def test_sample_of_long_texts_keeps_every_label(spark, documents):
    # Document 0 alone is larger than the sample, and "c" has no other.
    rows = documents([(i, "x" * (1_000 if i else 200_000)) for i in range(1_000)])
    labels = spark.createDataFrame([(i, ("b" if i % 20 == 1 else "a") if i else "c") for i in range(1_000)] + [(0, "a")], "doc_id long, label string")
    chosen = labelled_texts(rows, labels, rows_per_label=400, max_bytes=60_000)
    taken, stands_for = {}, {}
    for label, text, weight in zip(*(chosen[name].to_pylist() for name in ("label", "text", "weight")), strict=True):
        taken[label] = taken.get(label, 0) + len(text)
        stands_for[label] = stands_for.get(label, 0) + weight
    assert taken == {"a": 20_000, "b": 20_000, "c": 20_000}
    assert abs(stands_for["b"] - 50) < 1e-6 and abs(stands_for["a"] - 950) < 150 and stands_for["c"] == 1
