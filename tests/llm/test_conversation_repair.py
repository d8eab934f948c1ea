"""Conversation repair against a search over all edits.  All turns are made up for the tests."""

from __future__ import annotations

import random
from functools import cache

from tagspace.llm.conversation_repair import KINDS, plan_repairs, repair, repaired_turns

ROWS = "conv_id long, turn long, role string, text string, cost int, place int"


def cheapest(kinds):
    """(cost, edits) by trying every edit of every turn, the least string among equals."""
    follow = {"": "u", "s": "u", "u": "a", "a": "u"}

    @cache
    def rest(at, last, inserted):
        ways = []
        if at == len(kinds):
            if last in ("", "a"):
                ways.append((0, ""))
        else:
            kind = kinds[at]
            ways.append((4, "D", at + 1, last, 0))
            if kind != "-":
                extra = 3 * kind.isupper()
                if kind.lower() == follow[last] or (last, kind.lower()) == ("", "s"):
                    ways.append((extra, "K", at + 1, kind.lower(), 0))
                ways.append((3 + extra, "R", at + 1, follow[last], 0))
        if inserted < 3:
            ways.append((3, "I", at, follow[last], inserted + 1))
        found = []
        for cost, edit, *then in ways:
            tail = rest(*then) if then else (0, "")
            found.append((cost + tail[0], edit + tail[1]))
        return min(found, default=(10**6, ""))

    return rest(0, "", 0)


def test_edits_match_a_search_over_all():
    chooser = random.Random(6)
    cases = [""] + ["".join(chooser.choices(KINDS.replace(".", ""), k=chooser.randrange(1, 12))) for _ in range(1500)]
    assert [repair(case)[:2] for case in cases] == [cheapest(case) for case in cases]


def made_up(spark, conversations):
    rows = [(conv_id, turn, role, text, 1, 2) for conv_id, turns in conversations.items() for turn, role, text in turns]
    return spark.createDataFrame(rows, ROWS)


def test_faults_and_repaired_turns(spark):
    rows = made_up(spark, {
        1: [(0, "system", "Be kind."), (1, "user", "Why?"), (2, "assistant", "So."), (4, "user", "And now? "), (5, "assistant", "Wait")],
        2: [(None, "user", "Hello."), (3, "user", "Hello."), (3, "assistant", " \n"), (9, "robot", "Beep!")],
        3: [(None, None, None)],
        None: [(0, "assistant", "Who asked?")],
    })
    plans = plan_repairs(rows)
    found = {row["conv_id"]: tuple(row)[1:8] for row in plans.collect()}
    assert found == {1: (1, 0, 0, 1, 0, 3, "KKKKK"), 2: (5, 1, 1, 0, 1, 11, "KDDR"), 3: (0, 1, 0, 0, 0, 4, "D"),
                     None: (0, 0, 0, 0, 0, 3, "IK")}
    turns = {}
    for row in repaired_turns(rows, plans).orderBy("place").collect():
        turns.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    assert turns[2] == [("user", "Hello."), ("assistant", "Beep!")]
    assert turns[None] == [("user", ""), ("assistant", "Who asked?")]
    assert len(turns[1]) == 5 and 3 not in turns


def test_long_conversation_and_empty_table(spark):
    turns = [(at, ("user", "assistant")[at % 2], f"Turn {at}.") for at in range(5001)]
    rows = made_up(spark, {1: turns})
    plans = plan_repairs(rows)
    assert plans.first()["audit"] == "K" * 5001 + "I"
    assert repaired_turns(rows, plans).count() == 5002
    assert plan_repairs(rows.limit(0)).collect() == repaired_turns(rows.limit(0), plans.limit(0)).collect() == []
