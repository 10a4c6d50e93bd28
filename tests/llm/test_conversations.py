"""Conversation repair against a search of all edits. The chat turns are made up for these tests."""

from __future__ import annotations

import collections
import hashlib
import heapq
import random
import re

import pytest

from civicpay.llm import conversations

BODY = r"[^\x20\x09-\x0D]"


def all_ways(messages: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cost, edits and transcript of the best repair, by trying every sequence of edits in order of cost.

    `messages` are (initial of the role or '-' if it must go, 'cut' or 'sound').
    """
    heap: list[tuple[int, str, int, str]] = [(0, "", 0, "")]
    best: tuple[int, str] | None = None
    while heap:
        cost, edits, read, roles = heapq.heappop(heap)
        if best and cost > best[0]:
            return best
        if read == len(messages) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, edits), (cost, edits))
        steps = [(2, "I", read, r) for r in "ua"]
        if read < len(messages):
            role, state = messages[read]
            steps.append((3, "D", read + 1, ""))
            if role != "-":
                extra = int(state == "cut")
                steps += [(extra, "K", read + 1, role), *((2 + extra, "R", read + 1, r) for r in "ua")]
        for price, edit, after, role in steps:
            if re.fullmatch("(s?(ua)*u?)?", roles + role):
                heapq.heappush(heap, (cost + price, edits + edit, after, roles + role))
    raise AssertionError


def test_the_search_from_both_ends_finds_the_cheapest_and_least_edits():
    rng = random.Random(1)
    role = {"s": conversations.SYSTEM, "u": conversations.USER, "a": conversations.ASSISTANT, "t": conversations.OTHER}
    for _ in range(400):
        messages = [(rng.choice("suauat-"), rng.choice(["cut", "sound", "sound"])) for _ in range(rng.randint(0, 5))]
        coded = bytes(conversations.BLANK if r == "-" else role[r] + (conversations.TRUNCATED if s == "cut" else 0) for r, s in messages)
        expected = all_ways(messages)
        assert conversations.cheapest_repair(coded) == expected
        assert conversations.cheapest_repair(coded, block=2) == expected


def expected_repair(rows: list[tuple]) -> tuple:
    """Counts, cost, edits and repaired lines of one conversation in plain Python."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda m: (m[0] is not None, m[0] or 0, m[1], hashlib.md5(m[2].encode()).digest()))
    counts, seen, messages = collections.Counter(), set(), []
    for _, role, text in rows:
        end = re.findall(BODY, text)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[0] not in ".!?" else "sound"
        seen.add((role, text))
        counts[fault] += 1
        messages.append(("-" if fault in ("blank", "duplicate") else role[:1] or "-", "cut" if fault == "truncated" else "sound"))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    cost, edits = all_ways(messages)
    lines, left = [], iter(rows)
    for edit in edits:
        message = next(left) if edit != "I" else (None, "", "")
        follower = "assistant" if lines and lines[-1][0][:1] == "u" else "user"
        if edit != "D":
            lines.append((message[1] if edit == "K" else follower, message[2]))
    return (gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, edits), lines


@pytest.fixture(scope="module")
def chats() -> dict[int | None, list[tuple]]:
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Why?", "and then", "", None, " \n", "Well. \t", "é ß 漢."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    made = {i: [(rng.choice([None, *range(8)]), rng.choice(roles), f"{k}{t}" if (t := rng.choice(texts)) and rng.random() < 0.6 else t) for k in range(rng.randint(1, 6))] for i in range(120)}
    made[None] = [(0, "user", "Hello."), (1, "assistant", "Hello.")]
    made[500] = [(0, "user", "Same."), (0, "user", "Same."), (1, "assistant", "word " * 100_000 + "end.")]
    return made


def test_repairs_equal_those_of_plain_python(spark, chats):
    rows = [(i, t, r, x, "own", "own") for i, own in chats.items() for t, r, x in own]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string, digest string").repartition(5)
    repairs = conversations.plan_repairs(table)
    got = {r.conv_id: tuple(r)[1:] for r in repairs.collect()}
    repaired = conversations.apply_repairs(table, repairs)
    lines = collections.defaultdict(list)
    for r in repaired.orderBy("conv_id", "place").collect():
        lines[r.conv_id].append((r.role, r.text))
    digests = {r.conv_id: r.sha256 for r in conversations.transcript_digests(repaired).collect()}
    for i, own in chats.items():
        plan, transcript = expected_repair(own)
        assert got[i] == plan and lines[i] == transcript
        assert digests.get(i) == (hashlib.sha256("\n".join(f"{r}:{t}" for r, t in transcript).encode()).hexdigest() if transcript else None)
    assert len(got) == len(chats)


def test_a_long_conversation_streams_through(spark):
    rows = spark.range(30_000).selectExpr("7 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "if(id % 1000 = 17, 'cut', concat(id, '.')) as text")
    repairs = conversations.plan_repairs(rows)
    plan = repairs.collect()
    # 'cut' is always the assistant's: the first one is only truncated, the other 29 are repeats.
    assert len(plan) == 1 and (plan[0].truncated, plan[0].duplicate, plan[0].cost) == (1, 29, 1 + 29 * 5)
    repaired = conversations.apply_repairs(rows, repairs)
    assert repaired.count() == 30_000 and conversations.transcript_digests(repaired).count() == 1


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id string, turn long, role string, text string")
    repairs = conversations.plan_repairs(none)
    assert repairs.count() == 0 and conversations.transcript_digests(conversations.apply_repairs(none, repairs)).count() == 0
