"""Repair of broken conversations by generalised LR parsing with weighted edits.

A sound conversation is empty, or an optional system turn followed by one or more
pairs of a user and an assistant turn.  Logs of real conversations lack turns, hold
some twice, or name the wrong role.  The repair finds the cheapest way to a sound
conversation: keep a turn, give it another role, delete it, or insert an empty one.

The parser reads turns in order and follows all edits at once.  Its stacks share
their lower parts and form a graph.  Stacks with equal tops have the same future,
so only the best of them goes on: the cheapest, and of equally cheap ones the one
whose edits come first in the alphabet.  That leaves a handful of stacks at any
time.  What one turn does to them depends on its role and fault alone, so every
such step is worked out once and then looked up.

Texts take no part in the parsing.  A task holds some 30 bytes for each turn of the
conversation that it reads.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5            # what edits cost; a cut-off turn that stays costs more
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)           # a turn's first fault
FAULTS = ("sound", "blank", "duplicate", "truncated")
ROLES = {"u": "user", "a": "assistant"}                 # roles that a turn can be given
IN_ORDER = ("su", "ua", "au")                           # roles that may follow each other, by initial
ROWS_AT_ONCE = 50_000

# The LR automaton of  conversation -> nothing | pairs | s pairs,  pairs -> u a | pairs u a.
SHIFT = {(0, "s"): 1, (0, "u"): 4, (1, "u"): 4, (2, "u"): 5, (3, "u"): 5, (4, "a"): 6, (5, "a"): 7}
REDUCE = {6: 2, 7: 3}                                   # states that end pairs, and how many symbols go
GOTO_PAIRS = {0: 2, 1: 3}
ACCEPT = (0, 2, 3)
START = (0, None)                                       # a stack: its top state and the stack below


def push(stack: tuple, initial: str) -> tuple | None:
    """The stack after a turn with this initial, or None if no conversation goes on like this."""
    state = SHIFT.get((stack[0], initial))
    if state is None:
        return None
    stack = (state, stack)
    if state in REDUCE:
        for _ in range(REDUCE[state]):
            stack = stack[1]
        stack = (GOTO_PAIRS[stack[0]], stack)
    return stack


def _with_inserts(tops: tuple) -> list[tuple]:
    """The stacks that ``tops`` reach by inserting turns: (cost, rank, edits, stack, roles)."""
    best, new = {}, [(cost, rank, "", stack, ()) for rank, (stack, cost) in enumerate(tops)]
    while new:
        one = new.pop()
        state = one[3][0]
        if state not in best or one[:3] < best[state][:3]:
            best[state] = one
            cost, rank, edits, stack, roles = one
            new += [(cost + INSERT, rank, edits + "I", after, (*roles, initial))
                    for initial in ROLES if (after := push(stack, initial))]
    return list(best.values())


@cache
def advance(tops: tuple, initial: str, fault: int) -> tuple[tuple, tuple]:
    """Read one turn: the new tops, and how each came about.

    ``tops`` are (stack, cost above the cheapest) in the alphabetical order of
    their edits.  Edits of equally many turns differ before either ends, unless one
    only has more inserts at its end; so this order and the latest edits decide
    which of two ways comes first.  A way is (rank of the old top, edits, roles).
    """
    best = {}
    for cost, rank, edits, stack, roles in _with_inserts(tops):
        ways = [(DELETE, "D", stack, roles)]
        if fault in (SOUND, TRUNCATED):
            stay = CUT_OFF if fault == TRUNCATED else 0
            ways += [(stay, "K", push(stack, initial), (*roles, None))]
            ways += [(stay + REROLE, "R", push(stack, to), (*roles, to)) for to in ROLES]
        for more, edit, after, given in ways:
            if after:
                way = (cost + more, rank, edits + edit, after, given)
                if after[0] not in best or way[:3] < best[after[0]][:3]:
                    best[after[0]] = way
    ways = sorted(best.values(), key=lambda way: way[1:3])
    cheapest = min(way[0] for way in ways)
    return (tuple((way[3], way[0] - cheapest) for way in ways),
            tuple((way[1], way[2], way[4]) for way in ways))


def cheapest_edits(steps: list[tuple], tops: tuple) -> Iterator[tuple[str, str | None]]:
    """The cheapest edits in order, as (letter, initial of the role given).

    ``steps`` holds the ways that ``advance`` gave for each turn, ``tops`` its last tops.
    """
    ends = [end for end in _with_inserts(tops) if end[3][0] in ACCEPT]
    _, rank, letters, _, roles = min(ends, key=lambda end: end[:3])
    parts = [(letters, roles)]
    for ways in reversed(steps):
        rank, letters, roles = ways[rank]
        parts.append((letters, roles))

    for letters, roles in reversed(parts):
        given = iter(roles)
        for letter in letters:
            yield letter, None if letter == "D" else next(given)


def conversation_edits(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                       role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest edits that make each conversation sound, one row for each edit.

    Turns are taken in order of ``turn``, nulls first; ties go by role, then by a
    hash of the text.  Null roles and texts read as one space.  A turn is blank
    without any character but ASCII white space, a duplicate if its conversation has
    the same role and text before, and truncated if its last such character is none
    of ``.!?``.  Blank and duplicate turns must go.

    Returns (conversation, step, edit, cost, fault, turn, in_order, role, text):
    ``step`` counts from 0; ``edit`` is K (keep), R (give another role), D (delete)
    or I (insert).  ``in_order`` tells whether the turn's role may follow the one
    before; it, ``turn`` and ``fault`` are null for inserted turns.  ``role`` and
    ``text`` are those of the repaired turn, null for deleted ones.
    """
    own_role, own_text = (F.coalesce(F.col(f"`{c}`"), F.lit(" ")) for c in (role, text))
    rows = turns.select(F.col(f"`{conversation}`").alias("conversation"), F.col(f"`{turn}`").cast("long").alias("turn"),
                        own_role.alias("role"), own_text.alias("text"), F.xxhash64(own_role, own_text).alias("k1"),
                        F.xxhash64(F.lit(1), own_text, own_role).alias("k2"))
    white = "\\x20\\x09-\\x0D"
    alone = (F.when(~F.col("text").rlike(f"[^{white}]"), BLANK)
             .when(~F.col("text").rlike(f"[.!?][{white}]*\\z"), TRUNCATED).otherwise(SOUND))
    seen = F.row_number().over(Window.partitionBy("conversation", "k1", "k2").orderBy(F.asc_nulls_first("turn")))
    repeated = (F.col("seen") > 1) & (F.col("alone") != BLANK)
    ordered = (rows.select("conversation", "turn", "role", "k1", "k2", alone.alias("alone"))
               .repartition("conversation").withColumn("seen", seen)
               .withColumn("fault", F.when(repeated, DUPLICATE).otherwise(F.col("alone")).cast("long"))
               .sortWithinPartitions("conversation", F.asc_nulls_first("turn"), "role", "k1", "k2", "seen")
               .drop("alone", "seen"))
    name = T.StructField("conversation", rows.schema["conversation"].dataType)
    schema = T.StructType([name, *T.StructType.fromDDL(
        "step long, edit string, fault long, turn long, in_order boolean, role string, k1 long, k2 long").fields])
    edits = ordered.mapInArrow(_parsed, schema)
    # Turns that stay are the first of their role and text, so these find a turn's text.
    texts = (rows.groupBy("conversation", "k1", "k2").agg(F.first("text").alias("text"))
             .toDF("of", "own_k1", "own_k2", "own_text"))
    stays = F.col("edit").isin("K", "R")
    same = (stays & F.col("conversation").eqNullSafe(F.col("of")) & (F.col("k1") == F.col("own_k1"))
            & (F.col("k2") == F.col("own_k2")))
    cost = (F.when(F.col("edit") == "D", DELETE).when(F.col("edit") == "I", INSERT)
            .otherwise(F.when(F.col("edit") == "R", REROLE).otherwise(0)
                       + F.when(F.col("fault") == TRUNCATED, CUT_OFF).otherwise(0)))
    fault = F.element_at(F.array(*map(F.lit, FAULTS)), (F.col("fault") + 1).cast("int"))
    return (edits.join(texts, same, "left")
            .select("conversation", "step", "edit", cost.cast("long").alias("cost"), fault.alias("fault"), "turn",
                    "in_order", "role", F.when(F.col("edit") == "I", "").otherwise(F.col("own_text")).alias("text")))


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of conversations whose turns come in order, one conversation after the other."""
    held, at, first = None, 0, 0                # turns not yet written, the next one, the open conversation's first
    steps, tops = [], ((START, 0),)
    before, current, opened = "", None, False
    rows, places, letters, given, orders = [], [], [], [], []

    def close():
        """Note the edits of the conversation that starts at ``first``."""
        row = first
        for step, (letter, initial) in enumerate(cheapest_edits(steps, tops)):
            rows.append((first, None if letter == "I" else row))
            places.append(step)
            letters.append(letter)
            given.append(ROLES.get(initial))
            row += letter != "I"

    def write():
        of, own = (pa.array(x, pa.int64()) for x in zip(*rows))
        taken, edit, role = held.take(own), pa.array(letters), pa.array(given, pa.string())
        role = pc.if_else(pc.equal(edit, "D"), pa.scalar(None, pa.string()),
                          pc.coalesce(role, taken["role"].cast(pa.string())))
        order = pa.array(orders, pa.bool_()).take(own)
        return pa.table({"conversation": held["conversation"].take(of), "step": pa.array(places, pa.int64()),
                         "edit": edit, "fault": taken["fault"], "turn": taken["turn"], "in_order": order,
                         "role": role, "k1": taken["k1"], "k2": taken["k2"]}).to_batches()

    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        for name, role, fault in zip(*(batch[c].to_pylist() for c in ("conversation", "role", "fault"))):
            if not opened or name != current:
                if opened:
                    close()
                first, current, opened = at, name, True
                steps, tops, before = [], ((START, 0),), None
            initial = role[:1]
            tops, ways = advance(tops, initial if initial in ("s", "u", "a") else "", fault)
            steps.append(ways)
            orders.append(before is None or before + initial in IN_ORDER)
            before, at = initial, at + 1
        if len(rows) >= ROWS_AT_ONCE:
            yield from write()
            held, orders, at, first = held.slice(first), orders[first:], at - first, 0
            for done in (rows, places, letters, given):
                done.clear()
    if opened:
        close()
        yield from write()


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation of ``edits`` (see ``conversation_edits``).

    Counts missing turn numbers (gaps), faults and roles out of order (illegal);
    adds up the cost; and gives the edits' letters (audit) and a hash of the
    repaired turns, written as ``role:text`` on lines of their own.
    """
    name = T.StructField("conversation", edits.schema["conversation"].dataType)
    counts = ("gaps", *FAULTS[1:], "illegal", "cost")
    schema = T.StructType([name, *(T.StructField(c, T.LongType()) for c in counts),
                           T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

    def summed(batches):
        done, own, current = [], None, None
        for batch in batches:
            for e in batch.to_pylist():
                if own is None or e["conversation"] != current:
                    if own is not None:
                        done.append(own.row(current))
                    own, current = _Summary(), e["conversation"]
                own.add(e)
            if done:
                yield pa.RecordBatch.from_pylist(done, to_arrow_schema(schema))
                done = []
        if own is not None:
            yield pa.RecordBatch.from_pylist([own.row(current)], to_arrow_schema(schema))

    return edits.repartition("conversation").sortWithinPartitions("conversation", "step").mapInArrow(summed, schema)


class _Summary:
    """What ``summarise_repairs`` says of one conversation, gathered edit by edit."""

    def __init__(self):
        self.counts = dict.fromkeys((*FAULTS, "illegal", "cost"), 0)
        self.low = self.high = None
        self.turns = 0
        self.audit, self.text, self.empty = [], hashlib.sha256(), True

    def add(self, e: dict) -> None:
        self.counts["cost"] += e["cost"]
        self.audit.append(e["edit"])
        if e["edit"] != "I":
            self.counts[e["fault"]] += 1
            self.counts["illegal"] += not e["in_order"]
            if e["turn"] is not None and e["turn"] != self.high:
                self.low = e["turn"] if self.low is None else self.low
                self.high, self.turns = e["turn"], self.turns + 1
        if e["edit"] != "D":
            self.text.update(("\n" * (not self.empty) + f"{e['role']}:{e['text']}").encode("utf-8", "replace"))
            self.empty = False

    def row(self, conversation) -> dict:
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return {"conversation": conversation, "gaps": gaps, **self.counts, "audit": "".join(self.audit),
                "repaired_sha256": self.text.hexdigest()}
