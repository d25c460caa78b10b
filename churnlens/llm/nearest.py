"""Approximate nearest neighbours by Euclidean distance, over sharded graphs with robustly pruned edges."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.common import cut, table
from churnlens.llm.vectors import blocks_for, each_pair_of_blocks, in_block, matrices, usable_vectors


def _squares(delta: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", delta, delta)


def beam_search(points: np.ndarray, links: np.ndarray, start: int, asked: np.ndarray, beam: int,
                step: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Nodes and squared distances of the ``beam`` nearest points found for each row of ``asked``, nearest first.

    A greedy search for all rows at once: each round opens the ``step`` nearest nodes of each beam that are still
    closed and looks at their links, until a beam has no closed node. Missing nodes are -1, at infinite distance.
    """
    nodes = np.full((len(asked), beam), -1, dtype=np.int32)
    far = np.full((len(asked), beam), np.inf, dtype=np.float32)
    closed = np.zeros((len(asked), beam), dtype=bool)
    nodes[:, 0], far[:, 0], closed[:, 0] = start, _squares(asked - points[start]), True
    met = np.full((len(asked), len(points)), -1, dtype=np.int16)  # where in a round's links a node came up first
    met[:, start] = 0
    busy = np.arange(len(asked))
    while len(busy):
        is_closed = closed[busy]
        opened = is_closed & (np.cumsum(is_closed, axis=1) <= step)
        closed[busy] = is_closed & ~opened
        row, column = np.nonzero(opened)
        turn = np.arange(len(row)) - np.searchsorted(row, row)
        reached = np.full((len(busy), step, links.shape[1]), -1, dtype=np.int32)
        reached[row, turn] = links[nodes[busy[row], column]]
        reached = reached.reshape(len(busy), -1)
        row, column = np.nonzero(reached >= 0)
        new = met[busy[row], reached[row, column]] < 0
        row, column = row[new], column[new]
        node = reached[row, column]
        met[busy[row], node] = column
        new = met[busy[row], node] == column  # a node that two opened ones share counts once
        row, column, node = row[new], column[new], node[new]
        distance = np.full(reached.shape, np.inf, dtype=np.float32)
        distance[row, column] = _squares(points[node] - asked[busy[row]])
        every = np.concatenate([far[busy], distance], axis=1)
        best = np.argsort(every, axis=1, kind="stable")[:, :beam]
        take = lambda held, came: np.take_along_axis(np.concatenate([held[busy], came], axis=1), best, axis=1)
        nodes[busy], closed[busy] = take(nodes, reached), take(closed, np.isfinite(distance))
        far[busy] = np.take_along_axis(every, best, axis=1)
        busy = busy[closed[busy].any(axis=1)]
    return np.where(np.isfinite(far), nodes, -1), far


def robust_prune(points: np.ndarray, owners: np.ndarray, candidates: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """At most ``degree`` of each owner's ``candidates`` (-1: none), near ones first and in diverse directions.

    The nearest candidate is kept, and those go to which it is nearer than the owner, by a factor of ``relax``; and so on.
    """
    delta = points[candidates] - points[owners][:, None]
    distance = np.where((candidates < 0) | (candidates == owners[:, None]), np.inf, _squares(delta))
    order = np.argsort(distance, axis=1, kind="stable")
    candidates, distance = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(distance, order, axis=1)
    delta = np.take_along_axis(delta, order[:, :, None], axis=1)
    size = _squares(delta)
    between = size[:, :, None] + size[:, None] - 2 * delta @ delta.transpose(0, 2, 1)
    alive, row = np.isfinite(distance), np.arange(len(owners))
    kept = np.full((len(owners), degree), -1, dtype=np.int32)
    for place in range(degree):
        pick = alive.argmax(axis=1)
        some = alive[row, pick]
        if not some.any():
            break
        kept[:, place] = np.where(some, candidates[row, pick], -1)
        alive &= relax ** 2 * between[row, pick] > distance
        alive[row, pick] = False
    return kept


def _gathered(keys: np.ndarray, values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys``, and up to ``width`` values of each in the given order, filled up with -1."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    place = np.arange(len(keys)) - np.searchsorted(keys, keys)
    distinct, row = np.unique(keys, return_inverse=True)
    out = np.full((len(distinct), width), -1, dtype=np.int32)
    out[row[place < width], place[place < width]] = values[place < width]
    return distinct, out


def build_links(points: np.ndarray, degree: int, beam: int, relax: float, passes: int = 2) -> tuple[np.ndarray, int]:
    """Links of each point in a navigable graph, and the node where searches start.

    Points come in random order, in batches that double at first. A greedy search over the graph so far proposes
    neighbours of each, pruning keeps diverse ones, and these link back. The second pass lets points
    find those that came later.
    """
    start = int(_squares(points - points.mean(axis=0)).argmin())
    slots = degree * 3 // 2  # links back fill the rest; only a node without room is pruned again
    links = np.full((len(points), slots), -1, dtype=np.int32)
    order = np.random.default_rng(0).permutation(len(points))
    most = max(16, min(512, 8_000_000 // len(points)))
    for turn in range(passes):
        low, size = 0, most if turn else 1
        while low < len(order):
            batch = order[low:low + size]
            low, size = low + size, min(2 * size, most)
            found, _ = beam_search(points, links, start, points[batch], beam)
            if turn:
                known = (found[:, :, None] == links[batch][:, None]).any(axis=2)
                found = np.concatenate([np.where(known, -1, found), links[batch]], axis=1)
            kept = robust_prune(points, batch, found, degree, relax)
            links[batch] = -1
            links[batch, :degree] = kept
            row, column = np.nonzero(kept >= 0)
            source, target = batch[row], kept[row, column]
            new = (links[target] != source[:, None]).all(axis=1)
            source, target = source[new], target[new]
            near = np.argsort(_squares(points[source] - points[target]), kind="stable")
            target, back = _gathered(target[near], source[near], slots)
            room = slots - (links[target] >= 0).sum(axis=1)
            both = np.concatenate([links[target], back], axis=1)
            both = np.take_along_axis(both, np.argsort(both < 0, axis=1, kind="stable"), axis=1)
            full = (back >= 0).sum(axis=1) > room
            links[target] = both[:, :slots]
            links[target[full]] = -1
            links[target[full], :degree] = robust_prune(points, target[full], both[full], degree, relax)
    return links, start


_INDEX = "block int, node int, is_start boolean, vector array<double>, ids array<long>, links array<int>"


def _build(degree: int, beam: int, relax: float):
    def run(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("first")
        links, start = build_links(matrices(shard["vector"])[0].astype(np.float32), degree, beam, relax)
        node = np.arange(len(links), dtype=np.int32)
        edges = pa.FixedSizeListArray.from_arrays(links.ravel(), links.shape[1]).cast(pa.list_(pa.int32()))
        return pa.table({"block": shard["block"], "node": node, "is_start": node == start, "links": edges,
                         "vector": shard["vector"].cast(pa.list_(pa.float64())), "ids": shard["ids"].cast(pa.list_(pa.int64()))})

    return run


def build_index(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", most_asked: int = 10,
                shard_rows: int = 8192, degree: int = 32, beam: int = 48, relax: float = 1.2) -> DataFrame:
    """A table that ``nearest_neighbours`` searches: each distinct vector with its links in the graph of its shard.

    Vectors are dealt by hash into shards of about ``shard_rows``; each shard is one task's graph. Larger shards
    make fewer searches of longer tasks. Equal vectors are one node with the ``most_asked`` + 1 smallest of
    their ids, which are all that a search for ``most_asked`` neighbours can return of them.

    Rows with a null id or vector, with a component that is null or not finite, or with zeros only take no part.
    Rows that repeat an id count once, with the smallest vector; short vectors are filled up with zeros. An empty
    table gives an empty index.
    """
    shards = blocks_for(rows.count(), shard_rows)
    known = (usable_vectors(rows, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
             .withColumn("vector", F.col("vector").cast("array<double>")))
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = (known.withColumn("place", place).where(F.col("place") <= most_asked + 1)
             .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
             .select("vector", "ids", F.get("ids", F.lit(0)).alias("first"), in_block("vector", shards).alias("block")))
    return nodes.repartition(2 * shards, "block").groupBy("block").applyInArrow(_build(degree, beam, relax), _INDEX)


def _search(count: int, beam: int):
    def run(asked: pa.Table, shard: pa.Table) -> pa.Table:
        found = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0))]
        if asked.num_rows and shard.num_rows:
            shard = shard.sort_by("node")
            queries, exact = matrices(asked["vector"], shard["vector"])
            points, own = exact.astype(np.float32), asked["id"].to_numpy()
            links = shard["links"].combine_chunks().flatten().to_numpy().reshape(len(points), -1)
            start = int(shard["is_start"].to_numpy().argmax())
            copies = shard["ids"].combine_chunks()
            ids, ends = copies.flatten().to_numpy(), np.cumsum(copies.value_lengths().to_numpy())
            step = max(16, min(256, 8_000_000 // len(points)))
            for low in range(0, len(queries), step):
                part = queries[low:low + step]
                nodes, _ = beam_search(points, links, start, part.astype(np.float32), beam)
                row, column = np.nonzero(nodes >= 0)
                node = nodes[row, column]
                score = np.sqrt(_squares(exact[node] - part[row]))
                size = np.diff(ends, prepend=0)[node]
                row, score = np.repeat(row, size), np.repeat(score, size)
                same = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
                other = ids[np.repeat(ends[node] - size, size) + same]
                row, score, other = (x[other != own[low + row]] for x in (row, score, other))
                order = np.lexsort((other, score, row))
                row, score, other = row[order], score[order], other[order]
                first = np.arange(len(row)) - np.searchsorted(row, row) < count
                found.append((own[low + row[first]], other[first], score[first]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return run


def nearest_neighbours(index: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                       count: int = 10, beam: int = 256, block_rows: int = 16_384) -> DataFrame:
    """The ``count`` nearest indexed vectors found for each of ``queries``, without the query's own id.

    Columns: query_id, rank (from 1), vec_id, score, which is the Euclidean distance in double precision. Ties go to smaller
    ids. ``index`` comes from ``build_index``, best from storage; its ``most_asked`` must be ``count`` at least. Every
    shard is searched with a beam of ``beam`` nodes: a wider one misses fewer neighbours and takes longer.

    Queries that ``build_index`` would leave out have no rows.
    """
    shards = (index.agg(F.max("block")).first()[0] or 0) + 1
    blocks = blocks_for(queries.count(), block_rows)
    asked = (usable_vectors(queries, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
             .select("id", F.col("vector").cast("array<double>").alias("vector"), in_block("id", blocks).alias("block")))
    found = each_pair_of_blocks(asked, blocks, index, shards, _search(count, beam), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of each hundredth one."""
    rows = table(spark, data_dir, "embeddings")
    return nearest_neighbours(cut(build_index(rows)), rows.where("vec_id % 100 = 0"))
