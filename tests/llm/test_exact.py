import duckdb
from pyspark.sql import functions as F

from chordstats.llm import exact
from chordstats.session import work_dir

ROWS = [(5, "a b c"), (3, "abc"), (4, " a b c"), (9, None), (8, ""), (7, " \n"), (1, "abd"), (6, "ab c"),
        (11, "a\x1cb"), (12, "ab"), (13, "É"), (14, "É "), (15, "x" * 70_000), (16, "x" * 70_000 + "\x0b")]


def run(spark, frames, digest=exact.text_digest):
    folder, state = work_dir(spark, "arrivals"), work_dir(spark, "state")
    for frame in frames:
        frame.write.mode("append").parquet(folder)
        groups = exact.follow_documents(spark, folder, frame.schema, state, digest)
    return exact.deduplicate(spark.read.schema(frames[0].schema).parquet(folder), groups, digest)


def expected(rows):
    plain = {i: "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r") for i, text in rows}
    text = dict(rows)
    keep = {}
    for i in plain:
        same = [j for j in plain if plain[j] == plain[i]]
        keep[i] = (min(same, key=lambda j: (-len(text[j] or ""), j)), len(same))
    return keep


def test_copies_over_several_arrivals(spark, documents):
    result = run(spark, [documents(ROWS[:5]), documents(ROWS[5:9]), documents(ROWS[9:])]).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in result} == expected(ROWS)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in result)


def test_texts_with_one_digest_are_told_apart(spark, documents):
    result = run(spark, [documents(ROWS)], lambda text: F.substring(exact.text_digest(text), 1, 1)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in result} == expected(ROWS)


def test_equals_reference_sql(spark, sf001):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS SELECT * FROM '{sf001}/documents.parquet'")
    reference = connection.sql(exact.EXACT_DUPLICATES_SQL).fetchall()
    assert sorted(map(tuple, exact.exact_duplicates(spark, sf001).collect())) == sorted(reference)


def test_empty_table(spark, documents):
    assert run(spark, [documents([])]).collect() == []
