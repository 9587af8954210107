"""Repair of the turn order of conversations, and rendering with turn markers.

A legal conversation is an optional system turn, then user and assistant turns by turns, ending
with the assistant.  A dynamic program over the last speaker finds the cheapest repair: merge a
turn into the one before, give it another role, or insert empty turns.

Long conversations are cut into blocks.  Each block is first reduced to the cost of getting from
each speaker to each other one; these small tables are chained per conversation, and then all
blocks are repaired and rendered independently.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chordstats.llm.common import stored, table

ROLES = ("", "system", "user", "assistant")
MERGE, RELABEL, INSERT = 1, 2, 3
#: Speakers that may follow each last speaker; 0 stands for the start.
FOLLOWS = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
BLOCK_TURNS = 256
BLOCK_BYTES = 1 << 22
NEVER = 1 << 40
#: What begins and ends a turn, with any number of backslashes inside.
_MARKER = r"<\|(\\*)im_(start|end)\|>"


def _inserted(last: int, speaker: int) -> tuple[int, ...] | None:
    """Speakers of the empty turns needed before ``speaker`` can follow ``last``."""
    for path in ((), (2,), (3,), (2, 3), (3, 2)):
        steps = (last, *path, speaker)
        if all(b in FOLLOWS[a] for a, b in zip(steps, steps[1:], strict=False)):
            return path
    return None


def _repairs():
    """Cost and repair per written role, last speaker and next speaker."""
    cost, repair = np.full((4, 4, 4), NEVER, np.int64), {}
    for role in range(4):
        for last in range(4):
            for speaker in (1, 2, 3):
                relabel = RELABEL * (role != speaker)
                path = _inserted(last, speaker)
                ways = [] if path is None else [(INSERT * len(path) + relabel, path)]
                if last == speaker:
                    ways.append((MERGE + relabel, None))
                if ways:
                    cost[role, last, speaker], repair[role, last, speaker] = min(ways, key=lambda way: way[0])
    return cost, repair


COST, REPAIR = _repairs()
ENDING = {0: (), 1: (2, 3), 2: (3,), 3: ()}
END_COST = np.array([INSERT * len(ENDING[last]) for last in range(4)], np.int64)


def _chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.minimum((left[..., :, None] + right).min(-2), NEVER)


def block_cost(roles: list[int]) -> np.ndarray:
    """Least cost of a block of turns from each last speaker before it to each one after it."""
    total = np.where(np.eye(4, dtype=bool), 0, NEVER)
    for role in roles:
        total = _chain(total, COST[role])
    return total


def best_path(costs: list[np.ndarray], start: int = 0, end: int | None = None) -> list[int]:
    """Last speakers before, between and after steps of known cost, at the least total cost."""
    reach = [np.where(np.arange(4) == start, 0, NEVER)]
    for cost in costs:
        reach.append(_chain(reach[-1], cost))
    path = [int((reach[-1] + END_COST).argmin()) if end is None else end]
    for cost, before in zip(costs[::-1], reach[-2::-1], strict=True):
        path.append(int((before + cost[:, path[-1]]).argmin()))
    return path[::-1]


def render(roles: list[int], texts: list[str], start: int, end: int, last: bool) -> tuple[str, int]:
    """Text of a block repaired between two speakers, and what the repair cost."""
    parts, cost, speaker = [], 0, start

    def turn(role, text):
        parts.append(("<|im_end|>\n" if speaker else "") + f"<|im_start|>{ROLES[role]}\n{text}")

    path = best_path([COST[role] for role in roles], start, end)
    for role, text, target in zip(roles, texts, path[1:], strict=True):
        added = REPAIR[role, speaker, target]
        cost += int(COST[role, speaker, target])
        if added is None:
            parts.append("\n" + text)
            continue
        for empty in added:
            turn(empty, "")
            speaker = empty
        turn(target, text)
        speaker = target
    if last:
        cost += int(END_COST[speaker])
        for empty in ENDING[speaker]:
            turn(empty, "")
            speaker = empty
        parts.append("<|im_end|>\n" if speaker else "")
    return "".join(parts), cost


_BLOCK = "conv_id long, block long, roles array<int>, texts array<string>, cost array<long>"


def _blocks(batches):
    """Cut sorted turns into blocks of one conversation, with bounded turns and text."""
    number = TaskContext.get().partitionId() << 33
    current, roles, texts, size = None, [], [], 0

    def block():
        nonlocal number
        number += 1
        row = {"conv_id": current, "block": number - 1, "roles": roles, "texts": texts,
               "cost": block_cost(roles).ravel().tolist()}
        return pa.RecordBatch.from_pylist([row], schema=pa.schema(
            [("conv_id", pa.int64()), ("block", pa.int64()), ("roles", pa.list_(pa.int32())),
             ("texts", pa.list_(pa.string())), ("cost", pa.list_(pa.int64()))]))

    for batch in batches:
        for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if roles and (conv_id != current or len(roles) >= BLOCK_TURNS or size >= BLOCK_BYTES):
                yield block()
                roles, texts, size = [], [], 0
            current = conv_id
            roles.append(ROLES.index(role) if role in ROLES else 0)
            texts.append(text)
            size += len(text)
    if roles:
        yield block()


def _speakers(blocks: pa.Table) -> pa.Table:
    """Speakers at the borders of the blocks of one conversation."""
    blocks = blocks.sort_by("block")
    path = best_path([np.array(cost).reshape(4, 4) for cost in blocks["cost"].to_pylist()])
    ends = pa.table({"start": pa.array(path[:-1], pa.int32()), "finish": pa.array(path[1:], pa.int32())})
    rank = pa.array(range(len(blocks)), pa.int64())
    return pa.table({"block": blocks["block"], "part": rank, "start": ends["start"], "finish": ends["finish"],
                     "last": pa.array([i == len(blocks) - 1 for i in range(len(blocks))])})


def _rendered(batches):
    for batch in batches:
        rows = batch.to_pylist()
        done = [render(r["roles"], r["texts"], r["start"], r["finish"], r["last"]) for r in rows]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("part"), pa.array([text for text, _ in done], pa.string()),
             pa.array([cost for _, cost in done], pa.int64())], ["conv_id", "part", "text", "repair_cost"])


def masked(text):
    """Text whose turn markers have one more backslash inside, so that they begin and end no turn."""
    return F.regexp_replace(text, _MARKER, r"<|\\$1im_$2|>")


def unmasked(text):
    """The text that ``masked`` was given."""
    return F.regexp_replace(text, _MARKER.replace("(", r"\\(", 1), "<|$1im_$2|>")


def format_chats(turns: DataFrame) -> DataFrame:
    """Repair and render conversations given as ``conv_id, turn, role, text``.

    Returns ``conv_id, part, text, repair_cost``.  A conversation has one part; only one of more
    than 256 turns or 4 MB has several, whose texts join up in order of ``part``.  Exact copies
    of a numbered turn count once; different turns with one number are in a fixed order, and turns
    without a number all stay and come first.  A null or unknown role is given a fitting one, null
    text is empty, and turns without a conversation id form one conversation.  Turn markers inside
    a text are masked; ``unmasked`` brings them back.
    """
    turns = turns.select(F.col("conv_id").cast("long"), "turn", F.lower(F.trim("role")).alias("role"),
                         masked(F.coalesce("text", F.lit(""))).alias("text"))
    turns = turns.where("turn is not null").distinct().union(turns.where("turn is null"))
    tie = F.xxhash64("role", "text")
    order = ["conv_id", "turn", "tie", "role", "text"]
    ranged = turns.withColumn("tie", tie).repartitionByRange("conv_id", "turn", "tie").sortWithinPartitions(*order)
    blocks = stored(ranged.select("conv_id", "role", "text").mapInArrow(_blocks, _BLOCK), "chat_blocks")
    borders = blocks.select("conv_id", "block", "cost").groupBy("conv_id").applyInArrow(
        _speakers, "block long, part long, start int, finish int, last boolean")
    return blocks.join(borders, "block").select(
        "conv_id", "part", "roles", "texts", "start", "finish", "last").mapInArrow(
        _rendered, "conv_id long, part long, text string, repair_cost long")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations in legal turn order, rendered for training."""
    return format_chats(table(spark, data_dir, "conversations"))
