"""Packing of tokenised documents into sequences of fixed length by bin completion."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.byte_bpe import read_ranks
from churnlens.llm.common import cut, table
from churnlens.llm.word_cache import PATTERN, WordCache

#: ``times`` sequences that each hold pieces of the lengths ``filling``.
Run = tuple[int, tuple[int, ...]]


def best_fit(counts: dict[int, int], capacity: int) -> list[Run]:
    """Best-fit decreasing over a histogram: sequences that look alike are filled together."""
    open_runs: dict[int, list[list]] = {capacity: []}
    done: list[list] = []
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            rooms = [room for room, runs in open_runs.items() if room >= size and runs]
            if not rooms:
                each = min(left, capacity // size)
                run, room = [left // each, ()], capacity
            else:
                room = min(rooms)
                run = open_runs[room].pop()
                each = min(left, room // size)
            times = min(run[0], left // each)
            if times < run[0]:
                open_runs[room].append([run[0] - times, run[1]])
            filled = [times, run[1] + (size,) * each]
            left -= times * each
            rest = room - each * size
            (open_runs.setdefault(rest, []) if rest else done).append(filled)
    return [(t, f) for t, f in [*done, *(r for runs in open_runs.values() for r in runs)] if f]


def fewest(counts: dict[int, int], capacity: int) -> int:
    """No packing needs fewer sequences: by volume, or as pieces over half the length never share one."""
    best = -(-sum(s * n for s, n in counts.items()) // capacity)
    for small in sorted({s for s in counts if 2 * s <= capacity} | {1}):
        large = sum(n for s, n in counts.items() if s > capacity - small)
        middle = {s: n for s, n in counts.items() if capacity - small >= s > capacity / 2}
        free = capacity * sum(middle.values()) - sum(s * n for s, n in middle.items())
        rest = sum(s * n for s, n in counts.items() if small <= s <= capacity / 2)
        best = max(best, large + sum(middle.values()) + max(0, -(-(rest - free) // capacity)))
    return best


def fillings(room: int, sizes: list[int], counts: dict[int, int], most_waste: int, width: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` that waste at most ``most_waste``, least waste first, ``width`` at most.

    A filling is dominated if one of its pieces can be exchanged for a larger one that is left.
    """
    found: dict[tuple[int, ...], int] = {}
    tries = [200 * width]

    def extend(chosen: tuple[int, ...], free: int, start: int) -> None:
        tries[0] -= 1
        if tries[0] < 0:
            return
        full = True
        for i in range(start, len(sizes)):
            size = sizes[i]
            if size <= free and chosen.count(size) < counts[size]:
                full = False
                extend((*chosen, size), free - size, i)
                if len(found) >= 4 * width:
                    return
        if full and free <= most_waste and not any(
                s < larger <= s + free and chosen.count(larger) < counts[larger] for s in set(chosen) for larger in sizes):
            found[chosen] = free

    extend((), room, 0)
    return sorted(found, key=found.get)[:width]


def bin_completion(counts: dict[int, int], capacity: int, steps: int = 1000, width: int = 8) -> list[Run]:
    """Pack pieces, given as a histogram of their lengths, into as few sequences of ``capacity`` as can be found.

    The best-fit packing is the first incumbent. If it needs more sequences than
    the lower bound, the search fills one sequence after another around the
    largest piece left, with each undominated filling in turn, as often as the
    counts allow. A branch ends when its waste so far rules out fewer sequences
    than the incumbent has. After ``steps`` branches the incumbent stands.
    """
    counts = {s: n for s, n in counts.items() if n > 0}
    incumbent = best_fit(counts, capacity)
    best, bound = sum(t for t, _ in incumbent), fewest(counts, capacity)
    total = sum(s * n for s, n in counts.items())
    stack = [(counts, (), 0, 0)]
    while stack and best > bound and steps:
        steps -= 1
        left, runs, used, waste = stack.pop()
        if not left:
            if used < best:
                best, incumbent = used, list(runs)
            continue
        spare = (best - 1) * capacity - total - waste
        if spare < 0:
            continue
        largest = max(left)
        others = {s: n - (s == largest) for s, n in left.items() if n > (s == largest)}
        room = capacity - largest
        options = fillings(room, sorted((s for s in others if s <= room), reverse=True), others, spare, width)
        for filling in reversed(options):
            whole = Counter((largest, *filling))
            lost = room - sum(filling)
            times = min(left[s] // n for s, n in whole.items())
            if lost:
                times = min(times, spare // lost)
            if times:
                rest = {s: m for s, n in left.items() if (m := n - times * whole[s]) > 0}
                stack.append((rest, (*runs, (times, (largest, *filling))), used + times, waste + times * lost))
    return incumbent


def cut_pieces(ids: bytes, capacity: int) -> list[tuple[int, int, int]]:
    """(start, length, crc32 of the ids) of a document's pieces: all full but the first."""
    n = len(ids) // 4
    edges = [0, *range(n % capacity or min(n, capacity), n + 1, capacity)]
    return [(a, b - a, zlib.crc32(ids[4 * a:4 * b])) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def word_encoder(ranks: dict[bytes, int], pattern: str = PATTERN) -> WordCache:
    coder = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    return WordCache(lambda text: np.array(coder.encode_ordinary(text), dtype="<u4").tobytes(), pattern)


def tokenized_pieces(docs: DataFrame, ranks: dict[bytes, int], end_id: int, capacity: int,
                     id_col: str, text_col: str) -> DataFrame:
    """(doc, piece, start, length, ids_crc32, block, place): the pieces, each with its place among those of its length in a task."""
    sent = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value  # a worker keeps it, with the words encoded so far, from task to task
        words = own["words"] = own["words"] if "words" in own else word_encoder(own["ranks"])
        block, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for piece, (start, length, crc) in enumerate(cut_pieces(words.encode(text.as_py()) + end, capacity)):
                    rows.append((doc, piece, start, length, crc, block, seen[length]))
                    seen[length] += 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = pa.schema([("doc", docs.select(id_col).limit(0).toArrow().schema[0].type), ("piece", pa.int32()),
                        ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("block", pa.int32()),
                        ("place", pa.int64())])
    return docs.select(id_col, text_col).mapInArrow(
        run, f"doc {kind}, piece int, start long, length long, ids_crc32 long, block int, place long")


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], end_id: int, capacity: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all texts into as few sequences of at most ``capacity`` tokens as can be found; one row for each piece.

    A document is its token ids and ``end_id``. Only longer ones are cut, into
    full pieces after a first one that takes the rest. Columns: the id, piece,
    start (in the document), length, ids_crc32, sequence_id, and offset (in the
    sequence).

    Only the number of pieces of each length, ``capacity`` numbers at most, is
    planned on the driver. Each piece then finds its sequence by its length and
    its rank among the pieces of that length, so all tasks fill one common plan
    and none leaves half empty sequences of its own. Pieces are tokenised once
    and kept as a checkpoint, without texts.

    ``ranks`` are the vocabulary of a byte-level tokenizer. A null or empty text is just ``end_id``. Rows are packed as they come:
    repeated ones, and those with a null id, too.
    """
    pieces = cut(tokenized_pieces(docs, ranks, end_id, capacity, id_col, text_col))
    by_task = pieces.groupBy("length", "block").count()
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = by_task.select("length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}

    # slots: the pieces of a length with ranks from low on go to sequences from first on, at offset
    slots, next_rank, first = [], Counter(), 0
    for times, filling in bin_completion(counts, capacity):
        offset = 0
        for length in filling:
            slots.append((length, next_rank[length], next_rank[length] + times, first, offset))
            next_rank[length] += times
            offset += length
        first += times
    plan = docs.sparkSession.createDataFrame(slots, "length long, low long, high long, first long, offset long")
    ranked = pieces.join(shifts, ["length", "block"]).withColumn("rank", F.col("place") + F.col("shift"))
    return (ranked.join(F.broadcast(plan), "length").where("rank >= low and rank < high")
            .select(F.col("doc").alias(id_col), "piece", "start", "length", "ids_crc32",
                    (F.col("first") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset"))


def packing_report(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of each document lies when all are packed into training sequences of 1024 tokens.

    ``vocabulary`` is a rank file; by default byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(table(spark, data_dir, "documents").select("doc_id", "text"), read_ranks(path), end_id=2)
