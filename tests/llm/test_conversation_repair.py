"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import hashlib
import random
import re
from functools import cache

import pytest

from aislelens.llm import conversation_repair

COLUMNS = "conv_id bigint, turn bigint, role string, text string, place int, edit int"


def direct(turns):
    """Report of one conversation, by taking the best of all edits at every turn."""
    rows = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0))
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    faults = []
    for i, (_, role, text) in enumerate(rows):
        shown = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not shown else "duplicate" if (role, text) in [r[1:] for r in rows[:i]]
                      else "truncated" if shown[-1] not in ".!?" else None)

    @cache
    def best(i, so_far, inserted):
        """Cost and letters from turn i on, after a last role initial."""
        ways = []
        if i == len(rows) and so_far in ("", "a"):
            ways.append((0, ""))
        then = "a" if so_far == "u" else "u"
        if inserted < 3:
            cost, letters = best(i, then, inserted + 1)
            ways.append((cost + 2, "I" + letters))
        if i < len(rows):
            cost, letters = best(i + 1, so_far, 0)
            ways.append((cost + 3, "D" + letters))
            if faults[i] not in ("blank", "duplicate"):
                extra = faults[i] == "truncated"
                cost, letters = best(i + 1, then, 0)
                ways.append((cost + 2 + extra, "R" + letters))
                initial = rows[i][1][:1]
                if initial == then or initial == "s" and so_far == "":
                    cost, letters = best(i + 1, initial, 0)
                    ways.append((cost + extra, "K" + letters))
        return min(ways) if ways else (10 ** 9, "")

    for i in reversed(range(0, len(rows), 50)):
        best(i, "", 0)
    cost, audit = best(0, "", 0)
    lines, at, last = [], 0, ""
    for letter in audit:
        then = "a" if last == "u" else "u"
        if letter == "I":
            lines.append({"u": "user:", "a": "assistant:"}[then])
        elif letter != "D":
            then = rows[at][1][:1] if letter == "K" else then
            role = rows[at][1] if letter == "K" else {"u": "user", "a": "assistant"}[then]
            lines.append(f"{role}:{rows[at][2]}")
        last = last if letter == "D" else then
        at += letter != "I"
    numbers = {t for t, *_ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, (
        "blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest())


def conversation(seed, turns, roles):
    draw = random.Random(seed)
    texts = ["Yes.", "No", "", " \n", "Why? ", *(f"Answer {i}." for i in range(turns))]
    return [(None if draw.random() < 0.02 else 2 * i + draw.randint(0, 1), draw.choice(roles), draw.choice(texts))
            for i in range(turns)]


def check(spark, conversations):
    rows = [(i, *t, 7, 7) for i, c in conversations.items() for t in dict.fromkeys(c)]
    table = spark.createDataFrame(rows, COLUMNS).repartition(3)
    got = conversation_repair.conversation_report(conversation_repair.repair_conversations(table)).collect()
    assert {r.conv_id: tuple(r)[1:] for r in got} == {i: direct(sorted(dict.fromkeys(c), key=lambda t: (
        t[0] is not None, t[0] or 0, t[1] or " ", t[2] or " "))) for i, c in conversations.items()}


def test_short_conversations_equal_a_search_over_all_edits(spark):
    roles = ["user", "assistant", "system", "tool", None, ""]
    check(spark, {i: conversation(i, i % 9 + 1, roles[:2 + i % 5]) for i in range(150)})


@pytest.mark.parametrize("roles", [["user", "assistant"], ["user"], ["tool"], ["system", "tool", "user", "assistant"]])
def test_a_conversation_in_many_partitions_is_repaired_as_a_whole(spark, roles):
    """With one role only, the pieces' cost vectors never become alike."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        long = [(2 * i, roles[i % len(roles)] if i % 17 else "user", f"Text {i}" + "." * (i % 5 > 0)) for i in range(250)]
        check(spark, {1: conversation(1, 5, roles), 2: long, 3: conversation(3, 90, roles)})
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_repeated_rows_and_empty_tables(spark):
    rows = [(None, 1, "user", "Hello there.", 7, 7)] * 3 + [(None, 2, "assistant", None, 7, 7)]
    table = spark.createDataFrame(rows, COLUMNS)
    repaired = conversation_repair.repair_conversations(table).orderBy("place").collect()
    assert [(r.turn, r.edit, r.new_role, r.fault) for r in repaired] == [
        (1, "K", None, None), (1, "D", None, "duplicate"), (1, "D", None, "duplicate"), (2, "D", None, "blank"),
        (None, "I", "assistant", None)]
    assert conversation_repair.conversation_report(conversation_repair.repair_conversations(table.limit(0))).count() == 0
