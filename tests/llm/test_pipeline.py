import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_take_effect_in_order(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, sizes = docs.schema.simpleString(), [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.schema.simpleString() == columns, name
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] == sizes[2] > sizes[3] > sizes[4]
    packed = corpus_pipeline.run(spark, sf001)
    whole = docs.select(F.sum(F.octet_length("text")), F.count("*")).first()
    tokens = packed.select(F.sum(F.octet_length("tokens"))).first()
    assert tokens + packed.select(F.explode("doc_ids")).distinct().groupBy().count().first() == whole


def test_odd_and_empty_tables(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
    none = spark.read.parquet(f"{odd_dir}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, odd_dir).count() == 0
