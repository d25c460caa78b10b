"""What the operators on vectors share: usable rows, matrices from Arrow columns, and pairs of blocks."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LARGEST = 1.7976931348623157e308


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str, keep: dict[str, Column] | None = None) -> DataFrame:
    """Rows (id, vector, and the columns of ``keep``) that have an id and a vector of finite numbers.

    An id counts once: of rows that share one, the smallest by ``keep`` and vector stands for all.
    """
    keep = keep or {}
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) <= _LARGEST))  # NaN is above all numbers
    rows = rows.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").alias("vector"),
                       *[c.alias(name) for name, c in keep.items()]).where("id is not null and vector is not null").where(finite)
    return rows.groupBy("id").agg(F.min(F.struct(*keep, "vector")).alias("row")).select("id", "row.*")


def matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Columns of number lists as matrices of doubles, short lists filled up with zeros to the longest of all."""
    arrays = [c.chunk(0) if c.num_chunks == 1 else pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type)
              for c in columns]
    sizes = [a.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64) for a in arrays]
    width = int(max(s.max(initial=0) for s in sizes))
    out = []
    for lists, size in zip(arrays, sizes, strict=True):
        out.append(np.zeros((len(size), width)))
        out[-1][np.arange(width) < size[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def blocks_for(rows: int, block_rows: int) -> int:
    return max(1, math.ceil(rows / block_rows))


def in_block(key: str, blocks: int) -> Column:
    """A block for each row, by the key's hash."""
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def each_pair_of_blocks(queries: DataFrame, n_queries: int, rows: DataFrame, n_rows: int,
                        search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``search(queries, rows)`` for each of ``n_queries`` blocks of queries with each of ``n_rows`` blocks of rows.

    The column ``block`` says which block a row is in; blocks must be small enough for a task.
    A query meets every row once.
    """
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["query_block", "row_block"]
    tasks = 2 * n_queries * n_rows  # few pairs then share a task, and none waits for small ones to be merged
    left = queries.withColumnRenamed("block", "query_block").withColumn("row_block", every(n_rows)).repartition(tasks, *keys)
    right = rows.withColumnRenamed("block", "row_block").withColumn("query_block", every(n_queries)).repartition(tasks, *keys)
    right = right.toDF(*right.columns)  # cogroup mixes the sides up if both come from one table
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, schema)
