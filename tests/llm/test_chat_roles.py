"""Role repair against a search over all edits. All chats here are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

from eventflow.llm.chat_roles import ROLES, START, repair, repair_chats, turn_costs

MARKERS = re.compile(r"<\|(system|user|assistant)\|>\n")


def cheapest(roles):
    """Lowest cost over all ways to name the turns."""
    costs = []
    for named in itertools.product(range(3), repeat=len(roles)):
        state, cost = START, 0
        for role, new in zip(roles, named):
            cost += int(turn_costs(role)[state, new])
            state = new
        costs.append(cost)
    return min(costs)


def cost_of(roles, named):
    return sum(int(turn_costs(role)[state, new]) for role, state, new in zip(roles, [START, *named], named))


def legal(chat):
    found = MARKERS.findall(chat)
    found = found[found[:1] == ["system"]:]
    return all(role == ("user", "assistant")[i % 2] for i, role in enumerate(found))


def test_repair_is_cheapest():
    rng = random.Random(10)
    for _ in range(300):
        roles = rng.choices(["system", "user", "assistant", "User ", "tool", None], k=rng.randrange(1, 7))
        assert cost_of(roles, repair(roles)) == cheapest(roles)
    assert repair(["user", "assistant", "user"]) == [1, 2, 1]


def test_table_with_one_long_conversation(spark):
    rng = random.Random(11)
    rows = [(7, i, rng.choice([*ROLES, None]), f"t{i}") for i in range(3000)]
    rows += [(c, i, role, "x <|user|>") for c in range(100, 400) for i, role in enumerate(rng.choices(ROLES, k=4))]
    rows += [(1, 0, "user", None), (1, None, None, None), (1, 1, "assistant", "same"), (1, 1, "assistant", "same"),
             (None, 0, "assistant", "é")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    got = repair_chats(spark, frame.selectExpr("*", "1 as task", "2 as position")).collect()
    assert len(got) == len(rows)
    chats = {}
    for r in sorted(got, key=lambda r: r.position):
        chats.setdefault(r.conv_id, []).append(r)
    for turns in chats.values():
        text = "".join(r.rendered for r in turns)
        assert legal(text) and text.endswith("<|end|>\n") and text.count("<|end|>") == len(MARKERS.findall(text))
    roles = [r.role for r in chats[7]]
    assert [r.turn for r in chats[7]] == list(range(3000))
    assert cost_of(roles, [ROLES.index(r.new_role) for r in chats[7]]) == cost_of(roles, repair(roles))
    assert repair_chats(spark, frame.limit(0)).count() == 0
