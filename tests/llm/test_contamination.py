import random

import numpy as np

from chordstats.llm import contamination as c


def words(rng, count):
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 6))) for _ in range(count)]


def test_edit_distance_to_a_stretch():
    text = np.array([9, 1, 2, 3, 4, 9])
    for needle, distance in (([1, 2, 3, 4], 0), ([1, 2, 4], 1), ([1, 5, 3, 4], 1), ([7, 8], 2), ([9, 9], 1)):
        assert c.substring_distance(np.array(needle), text) == distance


def changed_copy(rng, item):
    """The item with a fifth of its words dropped, replaced or followed by a new one."""
    changed = [[word] for word in item]
    for at in rng.sample(range(len(item)), len(item) // 5):
        changed[at] = rng.choice([[], ["zz"], [item[at], "yy"]])
    return [word for part in changed for word in part]


def test_items_of_every_length_are_found():
    rng, reader = random.Random(3), c._Words()
    for size in (*range(5, 31), 40, 59, 100):
        items = [words(rng, size) for _ in range(100)]
        index = c.BenchmarkIndex([(i, " ".join(item).encode()) for i, item in enumerate(items)])
        for change in (lambda item: item, lambda item: changed_copy(rng, item)):
            texts = [" ".join([*words(rng, 15), *change(item), *words(rng, 15)]) for item in items]
            read = [reader.numbers(np.frombuffer(text.encode(), np.uint8))[0] for text in texts]
            found = {(row, item) for row, item, _ in index.matches(np.concatenate(read), np.cumsum([len(r) for r in read]))}
            share = sum((i, i) in found for i in range(100)) / 100
            assert share == 1 if size < c.LONG_ITEM else share >= 0.98, (size, share)


def test_changed_items_are_found_and_clean_documents_left_alone(spark, documents):
    rng = random.Random(6)
    items = [words(rng, rng.randrange(12, 50)) for _ in range(60)]
    benchmark = spark.createDataFrame(
        [(i, " ".join(item), 0) for i, item in enumerate(items)] + [(90, "too short", 0), (91, None, 0), (92, "", 0)],
        "item_id long, text string, doc_id long")
    rows, expected = [(1_000, None), (1_001, ""), (1_002, " ".join(words(rng, 30_000)))], {}
    for i, item in enumerate(items):
        changed = list(item)
        for _ in range(len(item) // 10):
            at = rng.randrange(len(changed))
            changed[at:at + 1] = rng.choice([[], ["zz"], [changed[at], "yy"]])
        around = words(rng, 40)
        rows.append((i, " ".join([*around[:20], *(w.upper() + "!!" for w in changed), *around[20:]])))
        rows.append((i + 200, " ".join([*around, *item[:len(item) // 2]])))
        expected[i] = i
    found = c.find_leaks(documents(rows), benchmark, items_per_pass=25).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert pairs <= set(expected.items()) and len(pairs) >= 0.95 * len(expected)
    assert all(r.changed_words <= 0.2 * r.item_words for r in found)
    clean = c.drop_leaks(documents(rows), benchmark, items_per_pass=25)
    assert clean.columns == documents(rows).columns
    assert {r.doc_id for r in clean.collect()} == {i for i, _ in rows} - {i for i, _ in pairs}


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    rows = documents([(1, "One, two; three four five six.")])
    assert c.find_leaks(rows, none).collect() == [] == c.find_leaks(documents([]), some).collect()
    assert [tuple(r) for r in c.find_leaks(rows, some).collect()] == [(1, 1, 0, 6)]
    assert c.drop_leaks(rows, none).count() == 1


def test_scripts_without_blanks_and_very_short_items(spark, documents):
    # Sentences made up for the test.
    benchmark = spark.createDataFrame(
        [(1, "水在多少度时会沸腾？"), (2, "日本でいちばん高い山は何ですか。"), (3, "น้ำเดือดที่กี่องศา"), (4, "Blue whale"), (5, "¿Qué río pasa por Sevilla?"), (6, "？！")],
        "item_id long, text string")
    rows = documents([
        (1, "问题：水在多少度时会沸腾？答案是一百度。"), (2, "では、日本でいちばん高い山が何ですか。富士山です。"), (3, "ถาม น้ำเดือดที่กี่องศา ตอบ"),
        (4, "The «blue—whale» sings."), (5, "Pregunta:“qué río pasa por Sevilla”…"), (6, "水很冷，今天没有人沸腾。"), (7, "A blue, old whale"), (8, "？！")])
    found = {(r.doc_id, r.item_id): r.changed_words for r in c.find_leaks(rows, benchmark).collect()}
    assert found == {(1, 1): 0, (2, 2): 1, (3, 3): 0, (4, 4): 0, (5, 5): 0}
    assert {r.doc_id for r in c.drop_leaks(rows, benchmark).collect()} == {6, 7, 8}
