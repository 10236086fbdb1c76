"""Repair the structure of conversations with the cheapest edits.

A sound conversation is a system message, which may be missing, and then user and
assistant messages in turn, ending with the assistant.  Broken ones are repaired by
edits: keep a message, give it another role, delete it, or insert an empty one.  Blank and
repeated messages must go, and a message that breaks off costs more if it stays.

The cheapest edits are a shortest path through four states (nothing yet, after the system,
the user or the assistant).  Its costs are found from the end, in chunks of messages that
run side by side.  All but the last chunk start from made-up costs.  Then a chunk runs
again from the costs that its successor found, but only until both runs differ by the same
amount in every state: from there on nothing else can change.  This repeats until all
chunks fit.  Then the edits are read off from the front.  Of equally cheap ones, those
first in the alphabet are taken (Delete, Insert, Keep, Rerole).

* Messages are ordered by ``turn``, nulls first, then by role and text digest.
* A null role or text counts as one space.  A null ``conv_id`` is a conversation of its own.
* Repeated rows are repeated messages.  An empty table gives no rows.
* Columns other than ``conv_id, turn, role, text`` are ignored.

The edits of a conversation come in order, so its texts pass through one task.  That task
holds one chunk at a time, however long the conversation is.
"""

from __future__ import annotations

import hashlib
from collections import Counter, deque
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tripgrid.llm.ordering import in_order
from tripgrid.llm.tables import stored

#: Messages in a chunk.
CHUNK = 1024
DELETE, INSERT, REROLE, BROKEN_OFF = 2, 5, 1, 5

#: States: nothing yet, after a system, a user or an assistant message.  This is the one
#: that the next user or assistant message must lead to.
NEXT = (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}
#: Where a message that keeps its role leads from each state, by the role's initial.
KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
#: Costs after the last message: what it takes to end with the assistant.
AT_END = (0, 2 * INSERT, INSERT, 0)

#: White space, as the faults see it.
SPACE = " \t\n\x0b\x0c\r"
#: A message is marked by its role's initial (``x`` for others), in capitals if it breaks
#: off, or by one of these if it must go.
BLANK, REPEATED = " ", "="

Costs = tuple[int, ...]


def _options(mark: str) -> list[list[tuple[int, str, int]]]:
    """For each state, what may be done with a message: ``(cost, edit, next state)``."""
    options = [[(DELETE, "Delete", state)] for state in range(4)]
    if mark not in (BLANK, REPEATED):
        extra = BROKEN_OFF if mark.isupper() else 0
        for state, found in enumerate(options):
            if state in KEPT.get(mark.lower(), {}):
                found.append((extra, "Keep", KEPT[mark.lower()][state]))
            found.append((extra + REROLE, "Rerole", NEXT[state]))
    return options


OPTIONS = {mark: _options(mark) for mark in "suaxSUAX" + BLANK + REPEATED}


def costs_before(mark: str, after: Costs) -> Costs:
    """The least cost from each state before a message, given those after it."""
    nothing, system, user, assistant = (min(cost + after[to] for cost, _, to in options) for options in OPTIONS[mark])
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(nothing, INSERT + user), min(system, INSERT + user), user, assistant


def lowered(costs: Costs) -> Costs:
    """The costs less the least of them; only their differences decide."""
    least = min(costs)
    return tuple(cost - least for cost in costs)


def first_run(marks: str, after: Costs) -> Costs:
    """The costs before a chunk, lowered, given those after it."""
    for mark in reversed(marks):
        after = costs_before(mark, after)
    return lowered(after)


def second_run(marks: str, old: Costs, new: Costs, found: Costs) -> Costs:
    """The costs before a chunk for ``new`` ones after it, given those ``found`` for ``old`` ones."""
    for mark in reversed(marks):
        if lowered(old) == lowered(new):
            return found
        old, new = costs_before(mark, old), costs_before(mark, new)
    return lowered(new)


def trace(marks: str, after: Costs, state: int) -> Iterator[list[tuple[int, str, int]]]:
    """For each message of a chunk, the edits up to its own: ``(cost, edit, state after it)``."""
    costs = [after]
    for mark in reversed(marks):
        costs.append(costs_before(mark, costs[-1]))
    for mark in marks:
        here, after, edits = costs.pop(), costs[-1], []
        while not edits or edits[-1][1] == "Insert":
            fits = [(edit, cost, to) for cost, edit, to in OPTIONS[mark][state] if cost + after[to] == here[state]]
            if INSERT + here[NEXT[state]] == here[state]:
                fits.append(("Insert", INSERT, NEXT[state]))
            edit, cost, state = min(fits)
            edits.append((cost, edit, state))
        yield edits


# -- chunks of marked messages -------------------------------------------------------

def _filled(messages: DataFrame) -> DataFrame:
    """The messages without nulls in role and text, and ``digest``, which tells texts apart."""
    filled = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    return filled.withColumn("digest", F.unhex(F.sha2("text", 256)))


def _mark(role: Column, text: Column) -> Column:
    """The mark of a message that is not repeated."""
    last, initial = F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1)), F.substring(role, 1, 1)
    known = F.when(initial.isin(*KEPT), initial).otherwise("x")
    return F.when(last == "", BLANK).when(last.isin(".", "!", "?"), known).otherwise(F.upper(known))


def chunked(messages: DataFrame, size: int) -> DataFrame:
    """Chunks of messages: ``conv_id, chunk, last, marks, turn, role, digest``.

    ``last`` tells whether a conversation ends there.  The last three columns are those of
    the chunk's first message.
    """
    # The texts stay where they are; only short columns are put in order.
    short = in_order(messages.select("conv_id", "turn", "role", "digest", _mark(F.col("role"), F.col("text")).alias("mark")),
                     ["conv_id"], ["turn", "role", "digest"], "messages").withColumnRenamed("size", "messages")
    # Joined by its own number, so a message sent very often doesn't meet in one task.
    new = (short.groupBy("conv_id", "role", "digest").agg(F.min("number").alias("_number"))
           .select(F.col("conv_id").alias("_conv_id"), "_number"))
    marked = short.join(new, (F.col("number") == F.col("_number")) & F.col("conv_id").eqNullSafe(F.col("_conv_id")), "left")
    mark = F.when(F.col("_number").isNotNull() | (F.col("mark") == BLANK), F.col("mark")).otherwise(REPEATED)
    parts = F.array_sort(F.collect_list(F.struct("number", mark.alias("mark"))))
    return (marked.groupBy("conv_id", F.floor(F.col("number") / size).alias("chunk"))
            .agg((F.max("number") == F.max("messages") - 1).alias("last"),
                 F.array_join(F.transform(parts, lambda part: part["mark"]), "").alias("marks"),
                 F.min_by(F.struct("turn", "role", "digest"), "number").alias("first"))
            .select("conv_id", "chunk", "last", "marks", "first.*"))


def fitted(chunks: DataFrame) -> DataFrame:
    """``chunks`` with ``after``, the costs after each chunk, lowered."""
    @F.pandas_udf("array<int>")
    def run(marks: pd.Series, after: pd.Series) -> pd.Series:
        return pd.Series([first_run(text, tuple(costs)) for text, costs in zip(marks, after)])

    @F.pandas_udf("array<int>")
    def rerun(marks: pd.Series, old: pd.Series, new: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([second_run(text, *map(tuple, costs)) for text, *costs in zip(marks, old, new, found)])

    def literal(costs: Costs) -> Column:
        return F.array(*map(F.lit, costs))

    guessed = chunks.withColumn("after", F.when(F.col("last"), literal(AT_END)).otherwise(literal((0, 0, 0, 0))))
    found = stored(guessed.withColumn("before", run("marks", "after")), "chunks")
    following = F.lead("before").over(Window.partitionBy("conv_id").orderBy("chunk"))
    while True:
        given = found.withColumn("given", F.coalesce(following, "after"))
        if given.filter("given <> after").isEmpty():
            return found.drop("before")
        found = stored(given.withColumn("before", rerun("marks", "after", "given", "before")).drop("after").withColumnRenamed("given", "after"), "chunks")


# -- edits in order ------------------------------------------------------------------

EDITS = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("mark", pa.string()), ("edit", pa.string()), ("cost", pa.int32()),
                   ("old_role", pa.string()), ("role", pa.string()), ("text", pa.string())])
SUMMARY = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                     ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _edits(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The edits of one conversation, from its chunks and messages in order."""
    # A chunk stands before its first message.  Messages still due then are equal to that one.
    due, state = deque(), 0
    for conv_id, turn, role, text, marks, after, last in rows:
        if marks is None:
            mark, edits = due.popleft()
            for cost, edit, to in edits:
                if edit == "Insert":
                    yield conv_id, None, None, edit, cost, None, ROLES[to], ""
                else:
                    yield conv_id, turn, mark, edit, cost, role, ROLES[to] if edit == "Rerole" else role, text
            continue
        for mark, edits in zip(marks, trace(marks, tuple(after), state)):
            due.append((mark, edits))
            state = edits[-1][2]
        while last and state not in (0, 3):
            state = NEXT[state]
            due[-1][1].append((INSERT, "Insert", state))


def _summary(edits: Iterator[tuple]) -> Iterator[tuple]:
    """One row about a conversation, from its edits in order."""
    digest, audit, marks, turns = hashlib.sha256(), [], Counter(), 0
    total = illegal = lowest = highest = 0
    before, line_break = None, ""
    for conv_id, turn, mark, edit, cost, old_role, role, text in edits:
        total += cost
        audit.append(edit[0])
        if edit != "Delete":
            digest.update(f"{line_break}{role}:{text}".encode())
            line_break = "\n"
        if edit == "Insert":
            continue
        if turn is not None and (not turns or turn != highest):
            lowest, highest, turns = lowest if turns else turn, turn, turns + 1
        marks[mark] += 1
        illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
        before = old_role[:1]
    gaps = highest - lowest + 1 - turns if turns else 0
    truncated = sum(n for mark, n in marks.items() if mark.isupper())
    yield conv_id, gaps, marks[BLANK], marks[REPEATED], truncated, illegal, total, "".join(audit), digest.hexdigest()


def _by_conversation(messages: DataFrame, of_one: Callable[[Iterator[tuple]], Iterator[tuple]], schema: pa.Schema, chunk: int) -> DataFrame:
    """What ``of_one`` makes of the edits of each conversation."""
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = (row for each in batches for row in zip(*(column.to_pylist() for column in each.columns)))
        rows, held = [], 0
        for _, own in groupby(given, itemgetter(0)):
            for row in of_one(_edits(own)):
                rows.append(row)
                held += 200 + len(row[-1])
                if held > 16_000_000:
                    yield batch(rows)
                    rows, held = [], 0
        yield batch(rows)

    filled = _filled(messages)
    both = filled.unionByName(fitted(chunked(filled, chunk)), allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest", F.asc_nulls_last("chunk"))
    types = ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'int' if f.type == pa.int32() else 'long'}" for f in schema)
    return ordered.select("conv_id", "turn", "role", "text", "marks", "after", "last").mapInArrow(run, types)


def repair(messages: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """The cheapest edits that make every conversation sound, one row each.

    A conversation's rows come together and in order: ``conv_id, turn, mark, edit, cost,
    old_role, role, text``.  Without those of ``edit`` ``Delete``, ``role`` and ``text`` are the
    repaired conversation.  ``mark`` tells the fault; see :data:`BLANK`.
    """
    return _by_conversation(messages, lambda edits: edits, EDITS, chunk)


def summarize_repairs(messages: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """One row for each conversation: its faults, the cost and initials of its edits, and the digest of the result.

    ``gaps`` counts turns missing between the first and the last, ``illegal`` neighbours
    whose roles can't follow each other.  Each message counts for its first fault only.
    """
    return _by_conversation(messages, _summary, SUMMARY, chunk)
