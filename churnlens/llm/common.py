"""What the corpus operators share: reading tables, lineage cuts, grouped Arrow streams, connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.sources.store import ensure_checkpoint_dir

#: Line and word separators: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ascii_lower(column: Column) -> Column:
    """Lower-case A-Z only, whatever the locale or script."""
    return F.translate(column, _UPPER, _UPPER.lower())


def sha256_text(column: Column) -> Column:
    return F.sha2(column.cast("binary"), 256)


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once for each row, also where ``body`` loops over an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def cut(df: DataFrame) -> DataFrame:
    """Store ``df`` in the session's checkpoint folder, so that what follows starts from files all executors share."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def arrow_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of rows with equal ``keys`` (not null, integral) in a sorted stream, one at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys], axis=1)
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        edges = [0, *cuts.tolist(), batch.num_rows]
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            now = tuple(values[low].tolist())
            if held and now != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(low, high - low))
            last = now
    if held:
        yield pa.Table.from_batches(held)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected ``edges`` (a, b): one row (node, component) for each node,
    where component is the smallest node that it is connected with.

    Every round links neighbours to the smallest node around them, first over
    larger, then over smaller neighbours, so a component of n nodes becomes a
    star in about log n rounds. A node with very many neighbours is a minimum
    that tasks aggregate in part and a join side that Spark can split; no node's
    neighbours are collected. Null ends and loops are ignored.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .where("a is not null and b is not null and a != b").distinct()
    links, before = cut(links), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == before:
            break
        before = now
        # each node's larger neighbours move to the smallest node around it
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # then each node and its smaller neighbours move to the smallest of them
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        moved = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = cut(moved.unionByName(low.select("a", F.col("low").alias("b"))).where("a != b").distinct())
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
