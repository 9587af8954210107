"""Conversations here are made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from chordstats.llm.prefixes import fattest, prefix_tree

TURNS = "conv_id long, turn long, role string, text string, depth long"


def by_listing(conversations):
    """Every beginning with its totals, from lists of all conversations that have it."""
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, ids in members.items():
        for depth in range(len(path) + 1):
            saved[path[:depth]] += (len(ids) - 1) * (len(path[-1][1].encode().split()) if path else 0)
            leaves[path[:depth]] += path not in children
    rows = set()
    for path, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if conversations[i] == path)
        rows.add((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), children.get(path, 0), leaves[path],
                  saved[path], sha256(ends.encode()).hexdigest()))
    return rows


def test_fattest_number():
    for low in range(40):
        for high in range(low + 1, 41):
            best = max(range(low + 1, high + 1), key=lambda n: n & -n)
            assert fattest(low, high) == best


@pytest.mark.parametrize("block_turns", [3, 40, 200_000])
def test_tree_equals_listing_every_beginning(spark, block_turns):
    rng = random.Random(block_turns)
    conversations = {i: tuple((rng.choice("ab"), rng.choice(["x", "y  z", ""])) for _ in range(rng.choice([0, 1, 2, 3, 4, 9])))
                     for i in range(200)}
    conversations |= dict.fromkeys(range(200, 260), conversations[7])
    rows = [(i, turn, role, text, 0) for i, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = prefix_tree(spark.createDataFrame(rows, TURNS), ids, block_turns).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == by_listing(conversations)


def test_odd_rows(spark):
    rows = [(1, None, "user", "first", 0), (1, 0, None, None, 0), (2, 1, "user", "first", 0), (2, 2, "", "", 0), (None, 1, "user", "x", 0),
            (3, 1, "userf", "irst", 0)]
    found = {tuple(row) for row in prefix_tree(spark.createDataFrame(rows, TURNS)).collect()}
    first, nothing = ("user", "first"), ("", "")
    assert found == by_listing({1: (first, nothing), 2: (first, nothing), 3: (("userf", "irst"),)})


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], TURNS)).collect() == []
