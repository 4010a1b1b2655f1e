"""Conversation repair against a search over whole edit strings, on made-up and damaged turns."""

import hashlib
import random
from functools import lru_cache

import pytest

from pricelake.llm.conversation_repair import Repair, Turn, repair_conversations, repair_reports

SPACE = " \t\n\v\f\r"


def cheapest(turns):
    """(cost, audit, repaired) of turns with a fault each, by trying every edit at every place."""
    speakers = {"": "u", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    @lru_cache(None)
    def rest(at, last, inserted):
        found = [(0, "", ())] if at == len(turns) and last in ("", "a") else []
        following = speakers[last]
        if inserted < 3:
            cost, audit, said = rest(at, following, inserted + 1)
            found.append((cost + 5, "I" + audit, (f"{names[following]}:", *said)))
        if at < len(turns):
            role, text, fault = turns[at]
            cost, audit, said = rest(at + 1, last, 0)
            found.append((cost + 2, "D" + audit, said))
            if fault not in ("blank", "duplicate"):
                late = 5 if fault == "truncated" else 0
                for initial in {following, "s"} if last == "" else {following}:
                    if role[:1] == initial:
                        cost, audit, said = rest(at + 1, initial, 0)
                        found.append((cost + late, "K" + audit, (f"{role}:{text}", *said)))
                cost, audit, said = rest(at + 1, following, 0)
                found.append((cost + late + 1, "R" + audit, (f"{names[following]}:{text}", *said)))
        return min(found, default=(10**9, "", ()))

    return rest(0, "", 0)


def expected_report(rows):
    """The whole report from (turn, role, text) in order."""
    seen, turns = set(), []
    for _, role, text in rows:
        last = text.rstrip(SPACE)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    cost, audit, said = cheapest(tuple(turns))
    numbers = {turn for turn, *_ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [sum(t[2] == name for t in turns) for name in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(said).encode()).hexdigest()


def made_up(seed):
    """Made-up turns with faults of every kind, repeated and missing numbers, and odd roles."""
    rng = random.Random(seed)
    roles = ["user", "assistant", "system", "tool", "", " "]
    texts = ["Hi.", "Yes!", "Why? ", "cut off", "", " \n", "é 中文.", "never seen"]
    rows = [
        (rng.choice([None, *range(9)]), rng.choices(roles, [9, 9, 3, 1, 1, 1])[0], rng.choice(texts) + rng.choice(["", "", f" {i}."]))
        for i in range(rng.randrange(12))
    ]
    return sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))


def test_reports_equal_a_full_search(spark):
    conversations = {i: rows for i in range(400) if (rows := made_up(i))}
    turns = [(i, *row, "x") for i, rows in conversations.items() for row in rows]
    random.Random(1).shuffle(turns)
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, fault string")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_reports(repair_conversations(table)).collect()}
    assert found == {i: expected_report(rows) for i, rows in conversations.items()}
    assert repair_reports(repair_conversations(table.limit(0))).count() == 0


def test_edits_are_rows_in_order(spark):
    # Made-up chat turns.
    turns = [(None, 0, None, None), (None, 1, "user", "Hi."), (None, 3, "user", "Well?"), (None, 4, "assistant", "Yes.")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = repair_conversations(table).collect()
    assert [(r["place"], r["turn"], r["fault"], r["edit"], r["role"], r["text"]) for r in rows] == [
        (0, 0, "blank", "Delete", None, " "),
        (1, 1, None, "Delete", None, "Hi."),
        (2, 3, None, "Keep", "user", "Well?"),
        (3, 4, None, "Keep", "assistant", "Yes."),
    ]


@pytest.mark.parametrize("extra", [[], ["user"], ["assistant"], ["system", "user"]])
def test_open_turns_stay_few_in_a_long_conversation(extra):
    repair, taken, given, most = Repair(), 0, 0, 0
    roles = [*["user", "assistant"] * 20, *extra]
    for i in range(5000):
        given += sum(row[3] != "Insert" for row in repair.take(Turn(i, roles[i % len(roles)], f"{i}.", None)))
        taken += 1
        most = max(most, taken - given)
    assert most < 30
    assert given + sum(row[3] != "Insert" for row in repair.end()) == taken


def test_a_long_monologue_is_settled_at_its_end():
    repair = Repair()
    edits = [row[3] for i in range(50_001) for row in repair.take(Turn(i, "user", f"{i}.", None))]
    edits += [row[3] for row in repair.end()]
    assert edits == ["Delete", *["Keep", "Rerole"] * 25_000]
