"""The key of every chord: the sequence of keys that suits the chords best with few changes.

A dynamic program over 24 keys looks from the end of a piece to its beginning.  A long piece is cut into
stretches.  Each is first reduced to what it is worth from every key at its beginning to every key after
it, and these small tables are chained per piece; then every stretch is solved on its own.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chordstats.operators.sequence import STRETCH, stretches, turned
from chordstats.session import checkpointed

# Tasks carry this module's functions with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEYS = 24
#: Worth of a pitch class in a key, by its distance from the tonic; all others are worth OUTSIDE.
MAJOR = {0: 2, 2: 1, 4: 2, 5: 1, 7: 2, 9: 1, 11: 1}
MINOR = {0: 2, 2: 1, 3: 2, 5: 1, 7: 2, 8: 1, 11: 1}
OUTSIDE = -2
CHANGE_COST = 20
#: Chords whose keys are looked for at a time, apart from the rest of the last stretch.
HELD_CHORDS = 200_000


def key_worth(masks: np.ndarray) -> np.ndarray:
    """Worth of chords, given as bits of their pitch classes, in each key (0..11 major, 12..23 minor)."""
    worth = np.array([[scale.get((pitch - tonic) % 12, OUTSIDE) for scale in (MAJOR, MINOR) for tonic in range(12)]
                      for pitch in range(12)])
    return (masks[:, None] >> np.arange(12) & 1) @ worth


def worth_ahead(worth: np.ndarray, after: np.ndarray, cost: int) -> np.ndarray:
    """Most that can be had from each chord on, by its key; ``after`` is what lies behind the last one.

    ``after`` may have a second axis, for several futures at once.
    """
    ahead = np.empty((len(worth), *after.shape), np.int64)
    for i in range(len(worth) - 1, -1, -1):
        after = np.maximum(after, after.max(0) - cost) + (worth[i] if after.ndim == 1 else worth[i][:, None])
        ahead[i] = after
    return ahead


def next_keys(ahead: np.ndarray, cost: int) -> np.ndarray:
    """The best key of each chord by the key before it; of equally good ones the smallest."""
    change = cost * (1 - np.eye(KEYS, dtype=np.int64))
    return np.concatenate([(part[:, None, :] - change).argmax(2) for part in np.array_split(ahead, len(ahead) // 1000 + 1)])


def best_keys(worth: np.ndarray, lengths: np.ndarray, after: np.ndarray, before: np.ndarray, cost: int) -> np.ndarray:
    """The keys of all chords of several stretches, which stand one after the other in ``worth``.

    ``after`` is what lies behind each stretch, and ``before`` the key before it, or -1.  The first chords of
    all stretches are looked at together, then the second ones, and so on.
    """
    order = np.argsort(-lengths, kind="stable")
    first, after, key = (np.cumsum(lengths) - lengths)[order], after[order], before[order]
    reaching = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    ahead = np.empty_like(worth)
    for i in range(len(reaching) - 1, -1, -1):
        n = reaching[i]
        after[:n] = ahead[first[:n] + i] = np.maximum(after[:n], after[:n].max(1, keepdims=True) - cost) + worth[first[:n] + i]
    best = ahead.argmax(1)
    change = ahead[np.arange(len(ahead)), best] - cost
    found = np.empty(len(worth), np.int32)
    for i, n in enumerate(reaching):
        at = first[:n] + i
        stay = ahead[at, key[:n]]
        # of equally good keys the smallest
        key[:n] = np.where((key[:n] < 0) | (stay < change[at]), best[at], np.where(stay > change[at], key[:n], np.minimum(key[:n], best[at])))
        found[at] = key[:n]
    return found


def _masks(texts: pa.Array) -> list[np.ndarray]:
    return [np.array(row, np.int64) for row in texts.to_pylist()]


def _functions(cost: int):
    """Column functions over stretches: their worth, where they lead to, and their keys."""
    @F.arrow_udf("array<long>")
    def worth(masks: pa.Array) -> pa.Array:
        futures = np.where(np.eye(KEYS, dtype=bool), 0, -(1 << 50))
        return pa.array([worth_ahead(key_worth(row), futures, cost)[0].ravel().tolist() for row in _masks(masks)], pa.list_(pa.int64()))

    @F.arrow_udf("array<int>")
    def leads_to(masks: pa.Array, after: pa.Array) -> pa.Array:
        ends = []
        for row, future in zip(_masks(masks), after.to_pylist(), strict=True):
            end = np.arange(KEYS)
            for step in next_keys(worth_ahead(key_worth(row), np.array(future), cost), cost):
                end = step[end]
            ends.append(end.tolist())
        return pa.array(ends, pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def keys(masks: pa.Array, after: pa.Array, before: pa.Array) -> pa.Array:
        lengths = np.diff(masks.offsets.to_numpy()).astype(np.int64)
        futures = np.array([future or [0] * KEYS for future in after.to_pylist()], np.int64).reshape(-1, KEYS)
        key, chords, found = before.fill_null(-1).to_numpy().astype(np.int64), masks.flatten().to_numpy(), [np.empty(0, np.int32)]
        ends = np.cumsum(lengths)
        for rows in np.split(np.arange(len(lengths)), np.flatnonzero(np.diff(ends // HELD_CHORDS)) + 1):
            if len(rows):
                own = chords[ends[rows[0]] - lengths[rows[0]]:ends[rows[-1]]]
                found.append(best_keys(key_worth(own), lengths[rows], futures[rows], key[rows], cost))
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(np.concatenate(found)))

    return worth, leads_to, keys


def _futures(cost: int):
    def run(rows: pa.Table) -> pa.Table:
        """What lies behind each stretch of a piece, from the worth of the stretches after it."""
        rows, after, found = rows.sort_by([("stretch", "descending")]), np.zeros(KEYS, np.int64), []
        for worth in rows["worth"].to_pylist():
            found.append(after.tolist())
            after = (np.array(worth).reshape(KEYS, KEYS) + after).max(1)
        return pa.table({"piece_id": rows["piece_id"], "stretch": rows["stretch"], "after": pa.array(found, pa.list_(pa.int64()))})
    return run


def _borders(rows: pa.Table) -> pa.Table:
    """The key before each stretch of a piece, from where the stretches before it lead to."""
    rows, key, found = rows.sort_by("stretch"), None, []
    for ends, first in zip(rows["leads_to"].to_pylist(), rows["first_key"].to_pylist(), strict=True):
        found.append(key)
        # the first stretch begins with the key that is best by itself, which then stays or changes as from there
        key = ends[first if key is None else key]
    return pa.table({"piece_id": rows["piece_id"], "stretch": rows["stretch"], "before": pa.array(found, pa.int32())})


def chord_keys(chords: DataFrame, change_cost: int = CHANGE_COST, stretch: int = STRETCH) -> DataFrame:
    """``piece_id, place, at_tick, chord, bass, key, starts`` of every chord; ``starts`` marks a new key.

    ``chords`` has ``piece_id, at_tick, chord, bass``, as ``chord_changes`` returns them.  The keys of a piece have the largest total worth after
    ``change_cost`` for each change; of equally good sequences the one with the smaller key where they
    first differ.
    """
    worth, leads_to, keys = _functions(change_cost)
    sounding = chords.withColumn("mask", F.expr(turned("chord", "bass")))
    parts = checkpointed(stretches(sounding, ["at_tick", "chord", "bass", "mask"], stretch))
    parts = parts.withColumn("masks", F.col("chords.mask"))
    # only pieces of several stretches have anything to hand over
    long = parts.join(parts.where("stretch > 0").select("piece_id").distinct(), "piece_id", "left_semi").select("piece_id", "stretch", "masks")
    after = long.select("piece_id", "stretch", worth("masks").alias("worth")).groupBy("piece_id").applyInArrow(
        _futures(change_cost), "piece_id long, stretch long, after array<long>")
    ahead = checkpointed(long.join(after, ["piece_id", "stretch"]))
    first = F.get(keys("masks", "after", F.lit(None).cast("int")), F.lit(0))
    before = ahead.select("piece_id", "stretch", leads_to("masks", "after").alias("leads_to"), first.alias("first_key")).groupBy(
        "piece_id").applyInArrow(_borders, "piece_id long, stretch long, before int")
    known = ahead.select("piece_id", "stretch", "after").join(before, ["piece_id", "stretch"])
    solved = parts.join(known, ["piece_id", "stretch"], "left").withColumn("keys", keys("masks", "after", "before"))
    each = solved.select("piece_id", "before", "keys", F.posexplode("chords").alias("i", "chord"))
    key, previous = F.get("keys", F.col("i")), F.when(F.col("i") > 0, F.get("keys", F.col("i") - 1)).otherwise(F.col("before"))
    return each.select("piece_id", "chord.place", "chord.at_tick", "chord.chord", "chord.bass", key.alias("key"),
                       (~previous.eqNullSafe(key)).alias("starts"))
