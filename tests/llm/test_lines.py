from collections import Counter

import duckdb
import numpy as np

from chordstats.llm import lines
from chordstats.llm.cuckoo import CuckooFilter


def texts(documents, index):
    return {r.document.doc_id: r.text for r in lines.drop_repeated_lines(documents, index).collect()}


def test_filter_keeps_and_deletes_digests():
    digests = np.random.default_rng(2).integers(0, 1 << 63, (20_000, 2)).astype(np.uint64) * np.uint64(2)
    seen = CuckooFilter.for_digests(10_000)
    seen.insert(digests[:10_000])
    seen = CuckooFilter.from_bytes(seen.to_bytes())
    assert seen.contains(digests[:10_000]).all()
    assert seen.contains(digests[10_000:]).mean() < 0.01
    assert seen.delete(digests[:5_000]).all()
    assert seen.contains(digests[5_000:10_000]).all()
    assert seen.contains(digests[:5_000]).mean() < 0.01


def test_documents_can_be_added_and_taken_back(spark, documents):
    first = documents([(1, "A shared line here\nown line of one\nshort"), (2, "own line of two\nshort")])
    second = documents([(3, "  a SHARED line here \nown line of two\nshort\n"), (4, None)])
    both = first.union(second)
    start = lines.LineIndex.empty(spark, shards=4).add(first)
    index = start.add(second)
    assert texts(both, index) == {1: "A shared line here\nown line of one\nshort", 2: "own line of two\nshort",
                                  3: "short\n", 4: ""}
    less = index.remove(first.where("doc_id = 1"))
    assert texts(second, less) == {3: "  a SHARED line here \nshort\n", 4: ""}
    assert texts(first, start) == {1: "A shared line here\nown line of one\nshort", 2: "own line of two\nshort"}
    again = less.add(first.where("doc_id = 1"))
    assert texts(both, again) == texts(both, index)
    assert index.remove(both).repeated().collect() == []


def colliding_lines():
    """Pairs of lines that a small filter takes for each other."""
    seen, pairs = {}, []
    for number in range(60_000):
        line = f"line number {number}"
        digest = np.frombuffer(lines.line_key(line.encode()), np.uint64).reshape(1, 2)
        (bucket,), (tag,) = CuckooFilter.for_digests(1)._places(digest)
        if (bucket, tag) in seen:
            pairs.append((seen.pop((bucket, tag)), line))
        else:
            seen[bucket, tag] = line
    return pairs


def test_counts_stay_exact_where_filters_are_wrong(spark, documents, tmp_path):
    pairs = colliding_lines()[:3]
    texts = {1: [a for a, _ in pairs], 2: [b for _, b in pairs], 3: [pairs[0][0], pairs[1][1]], 4: [b for _, b in pairs], 5: [pairs[2][0]]}
    index, held = lines.LineIndex.empty(spark, shards=1), Counter()
    for step in (1, 2, -2, 4, 3, -1, 5, 2, "merge", -4, 1):
        if step == "merge":
            index.merged().save(str(tmp_path / "index"))
            index = lines.LineIndex.load(spark, str(tmp_path / "index"))
        else:
            changed = documents([(abs(step), "\n".join(texts[abs(step)]))])
            index = index.add(changed) if step > 0 else index.remove(changed)
            for line in texts[abs(step)]:
                held[lines.line_key(line.encode())] += 1 if step > 0 else -1
        assert {bytes(row.line) for row in index.repeated().collect()} == {line for line, count in held.items() if count > 1}, step


def test_odd_rows(spark, documents):
    rows = documents([(2, "the same long line\nthe same long line"), (2, "the same long line\nthe same long line"),
                      (None, "the same long line"), (5, "ééééééééé\nééééééééé1"), (6, "ééééééééé\nééééééééé1"), (7, "")])
    index = lines.LineIndex.empty(spark, shards=2).add(rows)
    result = lines.drop_repeated_lines(rows, index)
    assert sorted((r.document.doc_id or 0, r.text, r.n_lines, r.n_dropped) for r in result.collect()) == [
        (0, "the same long line", 1, 0), (2, "the same long line\nthe same long line", 2, 0),
        (2, "the same long line\nthe same long line", 2, 0), (5, "ééééééééé\nééééééééé1", 2, 0),
        (6, "ééééééééé", 2, 1), (7, "", 1, 0)]
    empty = documents([])
    assert lines.drop_repeated_lines(empty, lines.LineIndex.empty(spark).add(empty)).collect() == []


def test_equals_reference_sql(spark, sf001):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS SELECT * FROM '{sf001}/documents.parquet'")
    reference = connection.sql(lines.DEDUPLICATED_LINES_SQL).fetchall()
    assert sorted(map(tuple, lines.deduplicated_lines(spark, sf001).collect())) == sorted(reference)
