"""Repair of conversations against an exhaustive search, on made-up chat turns."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from churnlens.llm.conversations import audit_conversations, cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, key string, fault int"


def searched(turns: list[tuple[str, str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, edits and result of the cheapest repair with the least edits string, by search over whole strings."""
    heap, done = [(0, "", 0, "", [])], set()
    while heap:
        cost, edits, place, roles, out = heapq.heappop(heap)
        state = (place, roles[-1:], roles == "s")
        if state in done:
            continue
        done.add(state)
        if place == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, out
        name = "assistant" if roles.endswith("u") else "user"
        heapq.heappush(heap, (cost + 5, edits + "I", place, roles + name[0], [*out, (name, "")]))
        if place == len(turns):
            continue
        role, text, fault = turns[place]
        heapq.heappush(heap, (cost + 2, edits + "D", place + 1, roles, out))
        if fault in ("blank", "duplicate"):
            continue
        cost += 5 * (fault == "truncated")
        heapq.heappush(heap, (cost + 1, edits + "R", place + 1, roles + name[0], [*out, (name, text)]))
        if role[:1] == name[0] or (role[:1] == "s" and not roles):
            heapq.heappush(heap, (cost, edits + "K", place + 1, roles + role[0], [*out, (role, text)]))
    raise AssertionError("there is always a repair")


def first_faults(turns: list[tuple[str, str]]) -> list[str]:
    faults, seen = [], set()
    for turn in turns:
        ink = re.findall(r"[^\x20\x09-\x0D]", turn[1])
        faults.append("blank" if not ink else "duplicate" if turn in seen else "truncated" if ink[-1] not in ".!?" else "")
        seen.add(turn)
    return faults


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    draw = random.Random(5)
    for _ in range(800):
        turns = [(draw.choice("suuaat"), draw.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(draw.randint(0, 9))]
        cost, edits, _ = searched([(initial, "", fault) for initial, fault in turns])
        found, letters = cheapest_edits(turns)
        assert (found, "".join(letter for letter, _ in letters)) == (cost, edits), turns


@pytest.fixture(scope="module")
def chats():
    """Made-up chats, with a long one, null and repeated turn numbers, null texts and white space of other alphabets."""
    draw = random.Random(8)
    texts = ["Hello.", "Why?", "Because", "Fine! ", "", " \t\n", "日本語。", " ", "So.\x0b", "x" * 50_000 + "!", None]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    chats = {key: [(draw.choice([None, turn, turn, turn, turn + 1, turn + 9]), draw.choice(roles), draw.choice(texts))
                   for turn in range(draw.randint(1, 8))] for key in range(60)}
    chats[60] = [(turn, ("user", "assistant")[turn % 2], f"{turn // 40}th.") for turn in range(3000)]
    chats[None] = [(0, "user", "Who?"), (1, "assistant", "You.")]
    return chats


def in_order(turns):
    return sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))


def test_conversations_match_the_search(spark, chats):
    rows = spark.createDataFrame([(key, *turn, "other", 7) for key, turns in chats.items() for turn in turns], SCHEMA).repartition(7)
    audits = {r.conv_id: r for r in audit_conversations(rows).collect()}
    repaired = {}
    for r in repair_conversations(rows).orderBy("position").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert audits.keys() == chats.keys()
    for key, turns in chats.items():
        turns = in_order(turns)
        numbers = {t for t, _, _ in turns if t is not None}
        said = [turn[1:] for turn in turns]
        faults = first_faults(said)
        cost, edits, out = searched([(*turn, fault) for turn, fault in zip(said, faults, strict=True)])
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(said, said[1:])]
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
        assert tuple(audits[key]) == (
            key, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, edits, digest)
        assert repaired.get(key, []) == out


def test_no_conversations(spark):
    rows = spark.createDataFrame([], SCHEMA)
    assert audit_conversations(rows).count() == repair_conversations(rows).count() == 0
