"""Minimum-cost repair of chat roles, and rendering with role markers.

A legal chat is an optional system turn, then user and assistant in turn, starting
with the user. Each given turn can keep its role, take another one, be merged into the
turn before it, or have an empty turn put in front of it; every edit has a cost, and
dynamic programming over the states of this automaton finds the cheapest repair.

Costs over a stretch of turns form a small matrix from entry state to exit state, and
matrices of neighbouring stretches combine. Turns are therefore sorted over all tasks,
wherever a conversation begins or ends: each task sums up the part of a conversation it
shares with its neighbours, the driver combines these few matrices, and each task then
repairs its own turns. A conversation of any length is never gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.components import checkpointed
from eventflow.sources.tables import read_table

ROLES = ["system", "user", "assistant"]
START = 3  # state before the first turn; the other states are the role of the last turn

COST_RELABEL = 3
COST_UNKNOWN_ROLE = 1  # naming a turn whose role is missing or unknown
COST_MERGE = 1
COST_INSERT = 2
_NEVER = 10 ** 12

#: For each state and next role: (cost, action, roles of empty turns put in front).
#: A system turn is legal only at the start, or merged into the first.
_STEPS: dict[tuple[int, int], tuple[int, str, tuple[int, ...]]] = {
    (START, 0): (0, "append", ()), (START, 1): (0, "append", ()), (START, 2): (COST_INSERT, "insert", (1,)),
    (0, 0): (COST_MERGE, "merge", ()), (0, 1): (0, "append", ()), (0, 2): (COST_INSERT, "insert", (1,)),
    (1, 1): (COST_MERGE, "merge", ()), (1, 2): (0, "append", ()),
    (2, 1): (0, "append", ()), (2, 2): (COST_MERGE, "merge", ()),
}
_MOVES = np.full((4, 4), _NEVER, np.int64)
for (_state, _role), (_cost, _, _) in _STEPS.items():
    _MOVES[_state, _role] = _cost


def naming_costs(role: str | None) -> np.ndarray:
    """Cost of giving a turn each state's role."""
    costs = np.full(4, _NEVER, np.int64)
    known = (role or "").strip().lower()
    costs[:3] = COST_RELABEL if known in ROLES else COST_UNKNOWN_ROLE
    if known in ROLES:
        costs[ROLES.index(known)] = 0
    return costs


_TURN_COSTS = {role: np.minimum(_MOVES + naming_costs(role)[None, :], _NEVER) for role in [*ROLES, None]}


def turn_costs(role: str | None) -> np.ndarray:
    known = (role or "").strip().lower()
    return _TURN_COSTS[known if known in ROLES else None]


def combined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Cheapest way from each entry to each exit state over two stretches."""
    return np.minimum((first[:, :, None] + second[None, :, :]).min(axis=1), _NEVER)


def stretch_costs(roles: list[str | None]) -> np.ndarray:
    total = np.where(np.eye(4, dtype=bool), 0, _NEVER)
    for role in roles:
        total = combined(total, turn_costs(role))
    return total


def repair(roles: list[str | None], entry: int = START, leave: int | None = None) -> list[int]:
    """New role of each turn on the cheapest path; among equal paths the first role in ROLES wins at the end."""
    best = np.full(4, _NEVER, np.int64)
    best[entry] = 0
    came_from = []
    for role in roles:
        through = best[:, None] + turn_costs(role)
        came_from.append(through.argmin(axis=0))
        best = np.minimum(through.min(axis=0), _NEVER)
    state = int(best.argmin()) if leave is None else leave
    states = []
    for previous in reversed(came_from):
        states.append(state)
        state = int(previous[state])
    return states[::-1]


def render(role: int, before: int, text: str | None) -> tuple[str, str, int]:
    """Action, rendered text and number of empty turns for one turn after the state ``before``."""
    _, action, empty = _STEPS[before, role]
    body = (text or "").replace("<|", "< |")  # a text cannot pass for a marker
    if action == "merge":
        return action, "\n" + body, 0
    close = "" if before == START else "<|end|>\n"
    blanks = "".join(f"<|{ROLES[r]}|>\n<|end|>\n" for r in empty)
    return action, f"{close}{blanks}<|{ROLES[role]}|>\n{body}", len(empty)


def _runs(conversations: list[str], roles: list[str | None]) -> list[tuple[int, list[str | None]]]:
    """First row and roles of each run of one conversation."""
    starts = [i for i in range(len(roles)) if not i or conversations[i] != conversations[i - 1]]
    return [(start, roles[start:end]) for start, end in zip(starts, [*starts[1:], len(roles)])]


def _edges(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Costs of a task's first and last run; those between are whole conversations."""
    first = last = task = None
    for frame in frames:
        conversations = frame["conversation"].tolist()
        for start, roles in _runs(conversations, frame["role"].tolist()):
            task, key, costs = int(frame["task"].iloc[0]), conversations[start], stretch_costs(roles)
            last = (key, combined(last[1], costs)) if last and last[0] == key else (key, costs)
            if not first or first[0] == key:
                first = last
    if first:
        rows = [first] if first[0] == last[0] else [first, last]
        yield pd.DataFrame({"task": task, "edge": range(len(rows)), "conversation": [key for key, _ in rows],
                            "costs": [costs.ravel().tolist() for _, costs in rows]})


def _crossings(edges: list) -> dict[tuple[int, int], tuple[int, int, bool]]:
    """Entry state, exit state and whether it ends there, for each edge run."""
    result, group = {}, []

    def settle():
        reached = [np.where(np.arange(4) == START, 0, _NEVER)]
        for edge in group:
            costs = np.array(edge.costs, np.int64).reshape(4, 4)
            reached.append(np.minimum((reached[-1][:, None] + costs).min(axis=0), _NEVER))
        leave = int(reached[-1].argmin())
        for i in range(len(group) - 1, -1, -1):
            costs = np.array(group[i].costs, np.int64).reshape(4, 4)
            entry = int((reached[i] + costs[:, leave]).argmin())
            result[group[i].task, group[i].edge] = entry, leave, i == len(group) - 1
            leave = entry

    for edge in edges:
        if group and edge.conversation != group[0].conversation:
            settle()
            group = []
        group.append(edge)
    if group:
        settle()
    return result


def _repaired(crossings):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [frame for frame in frames if len(frame)]  # one task's share of the sorted turns
        if not held:
            return
        turns = pd.concat(held, ignore_index=True)
        task = int(turns["task"].iloc[0])
        runs = _runs(turns["conversation"].tolist(), turns["role"].tolist())
        texts, rows = turns["text"].tolist(), []
        for number, (first, roles) in enumerate(runs):
            edge = 0 if number == 0 else 1 if number == len(runs) - 1 else None
            before, leave, ends = crossings.value[task, edge] if edge is not None else (START, None, True)
            for i, role in enumerate(repair(roles, before, leave)):
                action, text, inserted = render(role, before, texts[first + i])
                if ends and i == len(roles) - 1:
                    text += "<|end|>\n"
                relabelled = (roles[i] or "").strip().lower() != ROLES[role]
                rows.append(((task << 33) + len(rows), ROLES[role], action, relabelled, inserted, text))
                before = role
        new = pd.DataFrame(rows, columns=["position", "new_role", "action", "relabelled", "inserted_turns", "rendered"])
        yield pd.concat([turns[["conv_id", "turn", "role"]], new], axis=1)
    return run


def repair_chats(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Repair and render every turn of conversations (conv_id, turn, role, text).

    Returns one row per turn: conv_id, turn, role, position (order over the whole table),
    new_role, action (append, merge or insert), relabelled, inserted_turns and rendered.
    A conversation's rendered texts in order of position form its chat. Turns are ordered
    by turn, then role and text; null turns come first, null texts are empty, null or
    unknown roles are named at a low cost, and turns without conv_id form one conversation.
    """
    order = ["conversation", "turn", "role", "text", "arrival"]
    given = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text",
                         F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conversation"),
                         F.monotonically_increasing_id().alias("arrival"))
    shares = checkpointed(spark, given.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn("task", F.spark_partition_id()))
    edges = (shares.select("task", "conversation", "role")
             .mapInPandas(_edges, "task int, edge int, conversation string, costs array<long>")
             .orderBy("task", "edge").collect())  # at most two rows per task
    crossings = spark.sparkContext.broadcast(_crossings(edges))
    return shares.mapInPandas(_repaired(crossings), (
        "conv_id long, turn long, role string, position long, new_role string, action string, relabelled boolean, "
        "inserted_turns int, rendered string"))


def repair_chats_query(spark: SparkSession, folder: str) -> DataFrame:
    """Repair and render all conversations."""
    return repair_chats(spark, read_table(spark, folder, "conversations"))
