from collections import Counter

import numpy as np
import pytest

from chordstats.llm import packing, sharding


def test_shards_have_even_shares_and_stay_put():
    shards = tuple(f"s{i}" for i in range(50))
    owner = sharding.lookup_table(shards, 6_007)
    shares = Counter(owner)
    assert len(shares) == 50 and max(shares.values()) - min(shares.values()) <= 1
    fewer = sharding.lookup_table(shards[:-1], 6_007)
    moved = sum(a != b for a, b in zip(owner, fewer, strict=True) if a != 49)
    assert moved < 0.1 * 6_007
    with pytest.raises(ValueError):
        sharding.lookup_table(("a", "a"))


def test_every_row_has_one_shard(spark, documents):
    rows = documents([(i, None) for i in range(5_000)] + [(1, "again"), (None, "no id")])
    placed = sharding.place_on_shards(rows, "doc_id", ("a", "b", "c"), 1_009).collect()
    assert len(placed) == 5_002
    assert len({r.shard for r in placed if r.doc_id == 1}) == 1
    assert all(1_400 < n < 1_950 for n in Counter(r.shard for r in placed).values())
    assert sharding.place_on_shards(documents([]), "doc_id").collect() == []


def check(rows, texts, lengths):
    """Documents can be put together again from the sequences, none of which could be shorter."""
    pieces = {}
    for r in rows:
        assert r.capacity == min(n for n in lengths if n >= len(r.tokens))
        for doc_id, start, begin, end in zip(r.doc_ids, r.starts, r.positions, [*r.positions[1:], len(r.tokens)], strict=True):
            pieces.setdefault(doc_id, []).append((start, bytes(r.tokens[begin:end])))
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert {doc_id: b"".join(part for _, part in sorted(parts)) for doc_id, parts in pieces.items()} == texts
    return sum(map(len, texts.values())) / sum(r.capacity for r in rows)


def test_documents_come_back_from_their_sequences(spark, documents):
    rng = np.random.default_rng(4)
    sizes = {i: int(n) for i, n in enumerate(rng.lognormal(4, 1.5, 2_000))} | {3_000: 0, 3_001: 10_001, 3_002: 512}
    texts = {i: "".join(rng.choice(list("abc \u00e9"), n)) for i, n in sizes.items()}
    rows = documents([*texts.items(), (3_003, None)])
    packed = packing.pack_documents(rows, (64, 128, 512)).collect()
    assert check(packed, {i: text.encode() for i, text in texts.items()} | {3_003: b""}, (64, 128, 512)) > 0.95
    assert packing.pack_documents(documents([])).collect() == []


def test_blocks_are_packed_one_by_one(spark, documents):
    texts = {i: "x" * (i % 50) for i in range(100)}
    packed = packing.pack_documents(documents(list(texts.items())).coalesce(1), (64,), block_pieces=7).collect()
    check(packed, {i: text.encode() for i, text in texts.items()}, (64,))
    assert max(len(r.doc_ids) for r in packed) <= 7


def test_best_fit_takes_the_tightest_sequence():
    sequence, position, capacity = packing.pack_lengths(np.array([60, 50, 40, 10]), (100,))
    assert sequence.tolist() == [0, 1, 0, 1] and position.tolist() == [0, 0, 60, 50] and set(capacity) == {100}


def least_cost(sizes, lengths):
    """Cost of the best way to divide a few pieces among sequences, by trying all."""
    best = float("inf")

    def place(i, used):
        nonlocal best
        if i == len(sizes):
            best = min(best, sum(packing.sequence_cost(min(n for n in lengths if n >= one)) for one in used))
            return
        for j, one in enumerate(used):
            if one + sizes[i] <= max(lengths):
                place(i + 1, [*used[:j], one + sizes[i], *used[j + 1:]])
        place(i + 1, [*used, sizes[i]])

    place(0, [])
    return best


def test_cost_is_near_the_least_possible():
    rng, total, least = np.random.default_rng(8), 0, 0
    for _ in range(60):
        sizes = np.minimum(rng.lognormal(6.8, 0.9, 7).astype(int), 8192)
        sequence, _, capacity = packing.pack_lengths(sizes)
        cost = sum(packing.sequence_cost(n) for _, n in sorted(set(zip(sequence.tolist(), capacity.tolist(), strict=True))))
        best = least_cost(sizes.tolist(), packing.LENGTHS)
        assert cost >= best - 1e-6
        total, least = total + cost, least + best
    assert total <= 1.05 * least


def test_all_lengths_are_used_and_save_cost():
    sizes = np.minimum(np.random.default_rng(9).lognormal(6.8, 1, 20_000).astype(int), 8192)

    def cost(lengths):
        sequence, _, capacity = packing.pack_lengths(sizes, lengths)
        first = np.unique(sequence, return_index=True)[1]
        return sum(map(packing.sequence_cost, capacity[first].tolist())), Counter(capacity[first].tolist())

    joint, used = cost(packing.LENGTHS)
    assert min(used[length] for length in packing.LENGTHS) > 100
    assert joint < cost((4096, 8192))[0] and joint < cost((8192,))[0]
