"""Repair of chat logs, so that turns alternate between user and assistant, by the cheapest edits."""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.common import BLANKS

#: What a conversation has so far: nothing, a system turn, a user's turn last, or an assistant's turn last.
EMPTY, OPENED, ASKED, ANSWERED = range(4)
#: The role that may come next, as the state that it leads to.
_NEXT = {EMPTY: ASKED, OPENED: ASKED, ASKED: ANSWERED, ANSWERED: ASKED}
_NAMES = {ASKED: "user", ANSWERED: "assistant"}
_INITIALS = {(EMPTY, "s"): OPENED, (EMPTY, "u"): ASKED, (OPENED, "u"): ASKED, (ANSWERED, "u"): ASKED, (ASKED, "a"): ANSWERED}

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
_HERE, _AHEAD = 0, 1


def _arcs(state: int, initial: str | None, fault: str) -> list[tuple[str, int, int, int]]:
    """Edits open in ``state`` before a turn (``initial`` None: after the last): letter, cost, layer and state reached."""
    arcs = [("I", INSERT, _HERE, _NEXT[state])]
    if initial is None:
        return arcs + [("", 0, _AHEAD, state)]
    arcs.append(("D", DELETE, _AHEAD, state))
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        arcs.append(("R", REROLE + extra, _AHEAD, _NEXT[state]))
        if (state, initial) in _INITIALS:
            arcs.append(("K", extra, _AHEAD, _INITIALS[state, initial]))
    return arcs


@lru_cache(maxsize=100_000)
def settle(initial: str | None, fault: str, ahead: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int, int], ...]]:
    """The costs of the cheapest repair from each state before a turn, given those behind it, and each state's edit.

    An auction for shortest paths. A path grows from each state in turn. Where its last node's price is below the
    cheapest way on, the price rises to that and the path steps back; else it moves on along that way. It is complete
    once it meets a node whose price is final, and then so are the prices along it. Edits that cost just the
    difference of two prices lie on a cheapest path; of these the first by letter is taken.
    """
    arcs = [_arcs(state, initial, fault) for state in range(4)]
    prices, final = [0] * 4, set()
    way = lambda arc: arc[1] + (ahead if arc[2] else prices)[arc[3]]
    for origin in range(4):
        path = [origin]
        while path[-1] not in final:
            node = path[-1]
            best = min(arcs[node], key=way)
            if prices[node] < way(best):
                prices[node] = way(best)
                if len(path) > 1:
                    path.pop()
            elif best[2] == _AHEAD:
                break
            else:
                path.append(best[3])
        final.update(path)
    tight = (min(a for a in arcs[state] if way(a) == prices[state]) for state in range(4))
    return tuple(prices), tuple((letter, layer, state) for letter, _, layer, state in tight)


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, list[tuple[str, int]]]:
    """The least cost of a repair, and its edits as letters with the state after each.

    ``turns`` has the role's initial and the fault of each turn. Layers are settled from the last turn to the
    first, so each path of the auction ends in the next layer. Prices are kept relative to a layer's least.
    """
    never = 10 ** 6
    ahead, cost, layers = (0, never, never, 0), 0, []
    for initial, fault in [(None, ""), *reversed(turns)]:
        prices, edits = settle(initial, fault, ahead)
        layers.append(edits)
        cost += min(prices)
        ahead = tuple(p - min(prices) for p in prices)
    cost += ahead[EMPTY]
    found, state = [], EMPTY
    while layers:
        letter, layer, state = layers[-1][state]
        if letter:
            found.append((letter, state))
        if layer == _AHEAD:
            layers.pop()
    return cost, found


class _Conversation:
    """One conversation, read turn by turn. Its texts wait in a file once they get long."""

    def __init__(self, key):
        self.key, self.turns, self.kinds, self.last = key, [], {}, None
        self.gaps = self.illegal = 0
        self.texts = tempfile.SpooledTemporaryFile(max_size=16_000_000)

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        if turn is not None:
            self.gaps += 0 if self.last is None else max(0, turn - self.last - 1)
            self.last = turn
        if self.turns and self.turns[-1][0] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        kind = (role[:1], fault)
        self.turns.append(self.kinds.setdefault(kind, kind))
        if fault not in ("blank", "duplicate"):
            pickle.dump((role, text), self.texts)

    def repaired(self, edits: list[tuple[str, int]]) -> Iterator[tuple[str, str, str]]:
        """Edit, role and text of each turn of the repaired conversation."""
        self.texts.seek(0)
        faults = (fault for _, fault in self.turns)
        for letter, state in edits:
            if letter == "I":
                yield letter, _NAMES[state], ""
                continue
            if next(faults) in ("blank", "duplicate"):
                continue
            role, text = pickle.load(self.texts)
            if letter != "D":
                yield letter, _NAMES[state] if letter == "R" else role, text

    def summary(self) -> dict:
        cost, edits = cheapest_edits(self.turns)
        digest = hashlib.sha256()
        for place, (_, role, text) in enumerate(self.repaired(edits)):
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        faults = [fault for _, fault in self.turns]
        return {"conv_id": self.key, "gaps": self.gaps, **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
                "illegal": self.illegal, "cost": cost, "audit": "".join(letter for letter, _ in edits),
                "repaired_sha256": digest.hexdigest()}


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[_Conversation]:
    current = None
    for batch in batches:
        for key, *turn in zip(*(batch.column(c).to_pylist() for c in ("key", "turn", "role", "text", "fault")), strict=True):
            if current is None or key != current.key:
                if current:
                    yield current
                current = _Conversation(key)
            current.add(*turn)
    if current:
        yield current


def _run(rows_of, schema: pa.Schema):
    """Write what ``rows_of`` yields for each conversation, in batches of bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for conversation in _conversations(batches):
            with conversation.texts:
                for row in rows_of(conversation):
                    rows.append(row)
                    size += 100 + len(row.get("text") or row.get("audit") or "")
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def _in_order(rows: DataFrame) -> DataFrame:
    """Turns with their first fault, each conversation's in one task and in order."""
    text = F.coalesce("text", F.lit(""))
    turns = rows.select(F.col("conv_id").cast("long").alias("key"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
                        F.right(F.btrim(text, F.lit(BLANKS)), F.lit(1)).alias("last")).repartition("key")
    seen = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = (F.when(F.col("last") == "", "blank").when(F.col("seen"), "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated").otherwise(""))
    return (turns.withColumn("seen", seen).select("key", "turn", "role", "text", fault.alias("fault"))
            .sortWithinPartitions("key", F.asc_nulls_first("turn"), "role", "text"))


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The turns of each repaired conversation: conv_id, position (from 0), role, text and edit.

    ``rows`` has the columns conv_id, turn, role and text. A repaired conversation is empty, or has pairs of a user's and an
    assistant's turn, after at most one system turn. Roles are told by their first letter. Turns can be kept (K, free),
    get the other role (R, costs 1) or be deleted (D, 2), and empty turns can be inserted (I, 5); a turn whose text
    breaks off costs 5 more unless it is deleted. Blank turns and those that repeat an earlier one always go. Of the
    cheapest repairs the one whose edits come first in the alphabet is taken.

    Turns go by ``turn``, nulls first, then by role and text. A null role or text counts as empty; rows with a null conv_id form
    one conversation. A repeated row is a duplicate turn. An empty table gives an empty result; other columns are left out.

    A conversation is repaired as one sequence, in one task. Long ones keep their texts on disk meanwhile, and take about a
    hundred bytes of memory a turn.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int32()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])

    def turns(conversation: _Conversation) -> Iterator[dict]:
        for place, (edit, role, text) in enumerate(conversation.repaired(cheapest_edits(conversation.turns)[1])):
            yield {"conv_id": conversation.key, "position": place, "role": role, "text": text, "edit": edit}

    return _in_order(rows).mapInArrow(_run(turns, schema), "conv_id long, position int, role string, text string, edit string")


def audit_conversations(rows: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``rows``, and its repair as in ``repair_conversations``.

    Columns: conv_id; gaps, the turn numbers missing between the first and the last; blank, duplicate and truncated, counts of
    turns by their first fault; illegal, the neighbours that may not follow each other; cost; audit, the letters of all edits
    in order; repaired_sha256, the hash of the repaired turns, as ``role:text`` in lines. Odd rows count as there.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in counts), ("audit", pa.string()), ("repaired_sha256", pa.string())])
    return _in_order(rows).mapInArrow(_run(lambda c: [c.summary()], schema),
                                      f"conv_id long, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")
