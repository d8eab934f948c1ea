"""Cheapest repair of conversations whose turns were lost, repeated, emptied or cut.

A whole conversation has an optional system turn, then pairs of a user's and
an assistant's turn; an empty one is whole too.  Roles count by their first
letter.  A repair reads the turns in order and writes one letter per edit:

* K keeps a turn; R gives it the role user or assistant, at a cost of 3,
* D deletes it, at 4; blank turns and repeated ones have to go,
* I inserts an empty turn of a user or an assistant, at 3,
* a truncated turn that stays costs 3 more.

The cheapest edits are found with tables over blocks of turns.  What the rest
of a conversation still costs is a vector with one entry per role that may
have come before.  Less its least entry, such a vector is one of a few dozen,
so how each block of ``BLOCK`` turns changes each of them is worked out once.
Conversations are then read from their end, one look-up per block.  The edits
are traced from the start; each block is expanded backward from the vector at
its end, and where several edits are cheapest the least letter is taken, so
the edits are the least string of all cheapest ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, product

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 3
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Kinds of turns: one that has to go, none (fills up the last block), and roles by first letter, truncated ones as capitals.
GONE, NOTHING = "-", "."
KINDS = GONE + NOTHING + "suaxSUAX"
#: The role that may follow each last role by an edit; "" is the start.
FOLLOWING = {"": "u", "s": "u", "u": "a", "a": "u"}
STATES = {state: at for at, state in enumerate(FOLLOWING)}
#: Unreachable ends cost this much before insertions are counted.
NEVER = 10**6
#: Rows passed on at once.
OUTPUT_ROWS = 1000

Vector = tuple[int, ...]


def may_keep(last: str, role: str) -> bool:
    return role == FOLLOWING[last] or last == "" and role == "s"


def with_insertions(costs: list[int]) -> Vector:
    for _ in FOLLOWING:
        costs = [min(cost, INSERT + costs[STATES[FOLLOWING[state]]]) for state, cost in zip(FOLLOWING, costs, strict=True)]
    return tuple(costs)


END = with_insertions([0, NEVER, NEVER, 0])


def options(kind: str, last: str, after: Vector) -> Iterator[tuple[int, str, str]]:
    """(cost with all that follows, edit, last role then) of every edit of a turn."""
    if kind == NOTHING:
        yield after[STATES[last]], "", last
        return
    yield DELETE + after[STATES[last]], "D", last
    if kind != GONE:
        extra, role = TRUNCATED * kind.isupper(), kind.lower()
        if may_keep(last, role):
            yield extra + after[STATES[role]], "K", role
        yield extra + REROLE + after[STATES[FOLLOWING[last]]], "R", FOLLOWING[last]


def before(kind: str, after: Vector) -> Vector:
    """Costs from one turn on, given those from the next turn on."""
    return with_insertions([min(options(kind, last, after))[0] for last in FOLLOWING])


def normal(costs: Vector) -> tuple[Vector, int]:
    return tuple(cost - min(costs) for cost in costs), min(costs)


@lru_cache(maxsize=1)
def block_table() -> dict[tuple[str, Vector], tuple[Vector, int]]:
    """For every block and every normal vector at its end: the normal vector at its start and the cost added."""
    table: dict[tuple[str, Vector], tuple[Vector, int]] = {}
    open_vectors = {normal(END)[0]}
    while open_vectors:
        reached = set()
        for vector in open_vectors:
            tails = {"": vector}
            for _ in range(BLOCK):
                tails = {kind + tail: before(kind, costs) for tail, costs in tails.items() for kind in KINDS}
            for block, costs in tails.items():
                table[block, vector] = normal(costs)
                reached.add(table[block, vector][0])
        open_vectors = {vector for vector in reached if (GONE * BLOCK, vector) not in table}
    return table


@lru_cache(maxsize=100_000)
def trace(block: str, end: Vector, last: str) -> tuple[str, str, str]:
    """The least cheapest edits of a block, the roles they leave (- if none) and the last role."""
    costs = [end]
    for kind in reversed(block):
        costs.append(before(kind, costs[-1]))
    edits, roles = "", ""
    for kind in block:
        here, after = costs.pop(), costs[-1]
        while True:
            ways = list(options(kind, last, after))
            if kind != NOTHING:
                ways.append((INSERT + here[STATES[FOLLOWING[last]]], "I", FOLLOWING[last]))
            _, edit, last = min(way for way in ways if way[0] == here[STATES[last]])
            edits += edit
            roles += "" if not edit else "-" if edit == "D" else last
            if edit != "I":
                break
    return edits, roles, last


def repair(kinds: str) -> tuple[int, str, str]:
    """Cost and letters of the cheapest edits of a conversation, and the role that each edit leaves."""
    table = block_table()
    kinds += NOTHING * (-len(kinds) % BLOCK)
    blocks = [kinds[at:at + BLOCK] for at in range(0, len(kinds), BLOCK)]
    vector, cost = normal(END)
    ends = []
    for block in reversed(blocks):
        ends.append(vector)
        vector, added = table[block, vector]
        cost += added
    cost += vector[STATES[""]]
    last, traced = "", []
    for block in blocks:
        edits, roles, last = trace(block, ends.pop(), last)
        traced.append((edits, roles))
    while last not in ("", "a"):
        last = FOLLOWING[last]
        traced.append(("I", last))
    return cost, "".join(edits for edits, _ in traced), "".join(roles for _, roles in traced)


def numbered_turns(rows: DataFrame) -> DataFrame:
    """Role and text without nulls, and a digest that tells texts apart."""
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    return rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), blank("role"), blank("text")) \
        .withColumn("digest", F.sha2("text", 256))


#: Order of a conversation's turns; Spark puts nulls first.
ORDER = ["turn", "role", "digest"]

PLAN_SCHEMA = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, roles string"


def plan_repairs(rows: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    ``rows`` has conv_id, turn, role and text.  Turns are read in their order,
    those without a number first and those of one number by role and text; a
    null role or text is one space.  Returns one row per conv_id:

    * gaps: numbers missing between the first and the last turn,
    * blank, duplicate, truncated: turns by their first fault, which is having
      only white space, repeating an earlier turn's role and text, or not
      ending in ".", "!" or "?",
    * illegal: neighbours whose roles may not follow one another,
    * cost and audit: cost and letters of the edits, and roles: what each of
      them leaves (s, u, a or -).

    Turns without a conv_id make up one conversation.  Other columns are ignored.
    """
    ending = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    turns = numbered_turns(rows).select(
        "conv_id", "turn", "role", "digest", ending.alias("ending")).withColumn("copy", F.row_number().over(copies))
    faults = F.when(F.col("ending") == "", "b").when(F.col("copy") > 1, "d") \
        .when(~F.col("ending").isin(".", "!", "?"), "t").otherwise("")
    marked = turns.withColumn("fault", faults).repartition("conv_id").sortWithinPartitions("conv_id", *ORDER)
    return marked.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault").mapInArrow(plan, PLAN_SCHEMA)


def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Plans of conversations whose turns come together and in order; holds two letters per turn."""
    turns = (turn for batch in batches for turn in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    planned = []
    for conv_id, group in groupby(turns, key=lambda turn: turn[0]):
        initials, faults, numbers, first, last = [], [], 0, None, None
        for _, turn, initial, fault in group:
            initials.append(initial if initial in ("s", "u", "a") else "x")
            faults.append(fault)
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
        kinds = "".join(GONE if fault in ("b", "d") else initial.upper() if fault else initial
                        for initial, fault in zip(initials, faults, strict=True))
        pairs = zip(initials, initials[1:], strict=False)
        planned.append((conv_id, last - first + 1 - numbers if numbers else 0, *map(faults.count, "bdt"),
                        sum(pair not in {("s", "u"), ("u", "a"), ("a", "u")} for pair in pairs), *repair(kinds)))
        if len(planned) == OUTPUT_ROWS:
            yield arrow_rows(planned, PLAN_SCHEMA)
            planned = []
    yield arrow_rows(planned, PLAN_SCHEMA)


def arrow_rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "string": pa.string()}
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(column, types[kind]) for column, (_, kind) in zip(columns, fields, strict=True)],
                                      names=[name for name, _ in fields])


TURN_SCHEMA = "conv_id long, place long, role string, text string"


def repaired_turns(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all conversations after the edits of their plans, numbered by place from 0.

    A conversation's turns come together and in order, as its edits are sent
    ahead of its turns: no task holds more texts than it passes on at once.
    """
    turns = numbered_turns(rows).withColumns({"audit": F.lit(None).cast("string"), "roles": F.lit(None).cast("string")})
    edits = plans.select("conv_id", "audit", "roles").withColumns(
        {"turn": F.lit(None).cast("long"), "role": F.lit(None).cast("string"), "text": F.lit(None).cast("string"), "digest": F.lit(None).cast("string")})
    # An edit row has no role, so that it sorts before its conversation's turns.
    together = turns.unionByName(edits).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("role").isNotNull(), *ORDER)
    return together.select("conv_id", "role", "text", "audit", "roles").mapInArrow(apply_edits, TURN_SCHEMA)


def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = {"u": "user", "a": "assistant"}
    for batch in batches:
        out = []
        for conv_id, role, text, audit, roles in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if role is None:
                edits, place = zip(audit, roles, strict=True), 0
            else:
                edit, left = waiting
                if edit != "D":
                    out.append((conv_id, place, role if edit == "K" else names[left], text))
                    place += 1
            waiting = next(edits, None)
            while waiting and waiting[0] == "I":
                out.append((conv_id, place, names[waiting[1]], ""))
                place += 1
                waiting = next(edits, None)
        yield arrow_rows(out, TURN_SCHEMA)
