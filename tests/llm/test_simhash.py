import random

import numpy as np
import xxhash

from chordstats.llm import simhash
from chordstats.llm.components import connected_components


def groups(nodes, linked):
    """Smallest member of each node's group, by following links until nothing changes."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else " " if c in "\t\n\x0b\x0c\r" else c for c in text or "").split(" ")
    words = [w for w in words if w]
    grams = [words[i:i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(g).encode(), 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_equal_a_comparison_of_all_pairs(spark, documents):
    rng = random.Random(5)
    base = [" ".join(rng.choice("ab cd ef gh ij kl mn".split()) + str(rng.randrange(90)) for _ in range(150)) for _ in range(12)]
    texts = [None, "", " \n ", "One", "one", "Two words", "É é", "a\x1cb c d e"]
    texts += [t for b in base for t in (b, b, b.upper(), b + " end", b.replace("ab", "AB", 1), "start " + b)]
    rows = list(enumerate(texts)) + [(3, "One")]
    result = simhash.simhash_groups(documents(rows)).collect()
    prints = {i: plain_fingerprint(text) for i, text in rows}
    close = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = groups(prints, close)
    assert len(result) == len(rows)
    for row in result:
        assert row.fingerprint == f"{prints[row.doc_id]:016x}"
        assert row.component_id == expected[row.doc_id]


def test_long_text_is_read_in_blocks():
    text = ("Some words repeat and  others\tdo not %d " * 50 % tuple(range(50))).encode()
    assert simhash.fingerprint(text, block=7) == simhash.fingerprint(text) == plain_fingerprint(text.decode())


def test_sliced_tiles_lose_no_link(spark):
    rng = random.Random(1)
    prints = set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            prints.add(value)
            value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
    prints |= {0, 1, 3, (1 << 64) - 1, (1 << 64) - 2}
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    stars = connected_components(simhash.linked_prints(table, 2, tile_rows=2)).collect()
    unsigned = dict(zip(signed, prints, strict=True))
    expected = groups(signed, [(a, b) for a in signed for b in signed
                               if a < b and (unsigned[a] ^ unsigned[b]).bit_count() <= 2])
    assert {n: r for n, r in expected.items() if n != r} == {s.node: s.root for s in stars}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (7, 8), (None, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}


def test_one_per_group_keeps_all_columns(spark, documents):
    rows = documents([(4, "same text here now"), (2, "same text here now"), (2, "same text here now"),
                      (9, "quite another text"), (None, "same text here now")])
    kept = simhash.one_per_group(rows)
    assert kept.columns == rows.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 9]


def test_empty_table(documents):
    assert simhash.simhash_groups(documents([])).collect() == []
    assert simhash.one_per_group(documents([])).collect() == []


def test_rows_with_one_id_and_different_texts_are_kept_apart(documents):
    rng = random.Random(8)
    one, other, copied = (" ".join(str(rng.random()) for _ in range(50)) for _ in range(3))
    rows = documents([(1, one), (1, other), (1, other), (2, copied), (3, copied), (None, one)])
    kept = simhash.one_per_group(rows)
    assert kept.columns == rows.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(0, one), (1, one), (1, other), (2, copied)])
