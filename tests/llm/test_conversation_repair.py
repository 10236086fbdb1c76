"""Repairs against a search over all edits.  The chat turns are made up for the test."""

import hashlib
import heapq
import random

import pytest

from tripgrid.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, last string, number int"
TEXTS = ["Hello.", "How are you?", "It rains", "", " \n", "Fine! ", "No", None]
ROLES = ["user", "assistant", "system", "tool", None, "user", "assistant"]


def cheapest(rows):
    """Cost, edits and digest by Dijkstra's algorithm, which also settles ties by the edits' letters."""
    rows = [(turn, role if role is not None else " ", text if text is not None else " ") for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), hashlib.sha256(r[2].encode()).digest()))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, state, out = heapq.heappop(heap)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(rows) and state in ("", "a"):
            return cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()
        to = follows[state][-1]
        name = {"u": "user", "a": "assistant"}[to]
        heapq.heappush(heap, (cost + 5, audit + "I", at, to, (*out, f"{name}:")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, state, out))
            if text.strip() and (role, text) not in [r[1:] for r in rows[:at]]:
                cost += 0 if text.rstrip()[-1] in ".!?" else 5
                if role[:1] and role[0] in follows[state]:
                    heapq.heappush(heap, (cost, audit + "K", at + 1, role[0], (*out, f"{role}:{text}")))
                heapq.heappush(heap, (cost + 1, audit + "R", at + 1, to, (*out, f"{name}:{text}")))


def conversations():
    chosen = random.Random(3)
    made = {i: [(chosen.choice([None, *range(9)]), chosen.choice(ROLES), chosen.choice(TEXTS) and f"{chosen.choice(TEXTS)}{chosen.randrange(4)}{chosen.choice(['', '.'])}")
                for _ in range(chosen.randrange(1, 25))] for i in range(60)}
    return made | {None: made[5], 99: [(1, "user", "Hi.")] * 12}


@pytest.mark.parametrize("chunk", [1024, 3])
def test_repairs_are_the_cheapest(spark, chunk):
    given = conversations()
    messages = spark.createDataFrame([(i, *row, "x", 1) for i, rows in given.items() for row in rows], SCHEMA)
    found = {r.conv_id: (r.cost, r.audit, r.repaired_sha256) for r in repair.summarize_repairs(messages, chunk).collect()}
    assert found == {i: cheapest(rows) for i, rows in given.items()}


def test_faults_are_counted_once(spark):
    rows = [(1, None, "user", "Hi."), (1, 2, "user", ""), (1, 5, "user", "Hi."), (1, 5, "assistant", "Well")]
    (row,) = repair.summarize_repairs(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).collect()
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (2, 1, 1, 1, 1)


def test_edits_give_the_repaired_conversation(spark):
    messages = spark.createDataFrame([(1, 0, "user", "Hi.", "x", 1), (1, 1, "user", "Hello.", "x", 1), (1, 2, "user", "Bye.", "x", 1)], SCHEMA)
    assert [(r.edit, r.role, r.text) for r in repair.repair(messages).collect()] == [
        ("Delete", "user", "Hi."), ("Keep", "user", "Hello."), ("Rerole", "assistant", "Bye.")]
    assert repair.repair(messages.limit(0)).collect() == repair.summarize_repairs(messages.limit(0)).collect() == []


def test_a_second_run_finds_what_a_first_one_would():
    chosen = random.Random(4)
    for _ in range(300):
        marks = "".join(chosen.choices(list(repair.OPTIONS), k=chosen.randrange(1, 20)))
        old, new = (0, 0, 0, 0), repair.first_run("".join(chosen.choices("suaU", k=3)), repair.AT_END)
        assert repair.second_run(marks, old, new, repair.first_run(marks, old)) == repair.first_run(marks, new)
