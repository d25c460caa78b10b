"""Global ranks and running sums without a single-partition window.

``Window.orderBy(...)`` without ``partitionBy`` (or partitioned only by a class
label) sends every row to one task. These helpers use a two-level scheme
instead: rows are cut into blocks of the ordering key, each block is counted in
parallel, the (small) table of block totals gets its prefix sums, and that
offset is added to a window that runs inside each block only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.sources.store import ensure_checkpoint_dir

# Hash values are 32-bit; the top 12 bits give 4096 blocks per group.
HASH_BLOCK_SHIFT = 20


def rank_by_hash(df: DataFrame, group_cols: list[str], hash_col: str, key_col: str,
                 rank_name: str = "rank") -> DataFrame:
    """1-based rank of each row within ``group_cols`` ordered by (hash, key).

    The block of a row is its hash's top bits, so the order of blocks is the
    order of hashes and block offsets make the in-block rank global. The block
    table has at most ``groups x 4096`` rows and is broadcast.
    """
    blocked = df.withColumn("_blk", F.shiftright(F.col(hash_col), HASH_BLOCK_SHIFT))
    counts = blocked.groupBy(*group_cols, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w_off), F.lit(0))).drop("_n")
    w_in = Window.partitionBy(*group_cols, "_blk").orderBy(F.col(hash_col), F.col(key_col))
    return (blocked.join(F.broadcast(offsets), [*group_cols, "_blk"])
            .withColumn(rank_name, (F.col("_off") + F.row_number().over(w_in)).cast("long"))
            .drop("_blk", "_off"))


def running_sum(df: DataFrame, order_col: str, value_cols: list[str], block_size: int,
                group_cols: list[str] | None = None) -> DataFrame:
    """Cumulative sums of ``value_cols`` in ``order_col`` order (inclusive).

    ``order_col`` must be integral; blocks are ``order_col // block_size``.
    """
    group_cols = group_cols or []
    blocked = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block_size)))
    totals = blocked.groupBy(*group_cols, "_blk").agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    w_off = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "_blk",
        *[F.coalesce(F.sum(f"_t_{c}").over(w_off), F.lit(0)).alias(f"_o_{c}") for c in value_cols],
    )
    w_in = Window.partitionBy(*group_cols, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    out = blocked.join(F.broadcast(offsets), [*group_cols, "_blk"])
    for c in value_cols:
        out = out.withColumn(c, F.col(f"_o_{c}") + F.sum(c).over(w_in))
    return out.drop("_blk", *[f"_o_{c}" for c in value_cols])


def running_sum_by_value(df: DataFrame, partition_cols: list[str], value_col: str, sum_cols: list[str],
                         n_blocks: int = 64) -> DataFrame:
    """Inclusive running sums of ``sum_cols`` in ``value_col`` order within
    ``partition_cols``, plus ``next_value`` (the following distinct value).

    Rows must be unique per (partition, value). Values are cut into about
    ``n_blocks`` ranges per partition at approximate quantiles, each range is
    summed in parallel, and range offsets come from a table with one row per
    range, so a partition with many distinct values is not one task.
    """
    # The input, a table of distinct values, is read three times; a checkpoint
    # keeps it without holding executor memory.
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    qs = F.array(*[F.lit(i / n_blocks) for i in range(1, n_blocks)])
    bounds = df.groupBy(*partition_cols).agg(
        F.array_distinct(F.percentile_approx(value_col, qs, 10_000)).alias("_bounds"))
    blocked = df.join(F.broadcast(bounds), partition_cols).withColumn(
        "_blk", F.size(F.filter("_bounds", lambda b: b <= F.col(value_col)))).drop("_bounds")
    totals = blocked.groupBy(*partition_cols, "_blk").agg(
        *[F.sum(c).alias(f"_t_{c}") for c in sum_cols], F.min(value_col).alias("_first"))
    w_blk = Window.partitionBy(*partition_cols).orderBy("_blk")
    offsets = totals.select(
        *partition_cols, "_blk",
        *[F.coalesce(F.sum(f"_t_{c}").over(w_blk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
          .alias(f"_o_{c}") for c in sum_cols],
        F.lead("_first").over(w_blk).alias("_next_first"))
    w_in = Window.partitionBy(*partition_cols, "_blk").orderBy(value_col)
    out = blocked.join(F.broadcast(offsets), [*partition_cols, "_blk"])
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_o_{c}") + F.sum(c).over(w_in.rowsBetween(Window.unboundedPreceding, 0)))
    out = out.withColumn("next_value", F.coalesce(F.lead(value_col).over(w_in), F.col("_next_first")))
    return out.drop("_blk", "_next_first", *[f"_o_{c}" for c in sum_cols])


def exact_quantiles(counts: DataFrame, group: str, value: str, n: str, quantiles: list[float]) -> DataFrame:
    """(``group``, quantiles array): exact quantiles of a table of distinct values with counts ``n``.

    A quantile lies at position q (m - 1) of the m sorted values, between two of them by linear interpolation. The values
    around each position are picked by running sums per value range, so no task holds all values of a group.
    """
    sums = running_sum_by_value(counts, [group], value, [n])
    totals = counts.groupBy(group).agg(F.sum(n).alias("_total"))
    places = sums.join(F.broadcast(totals), group).select(
        group, value, "next_value", F.col(f"cum_{n}").alias("_to"), (F.col(f"cum_{n}") - F.col(n)).alias("_from"),
        F.explode(F.array(*[F.struct(F.lit(i).alias("i"), (F.lit(q) * (F.col("_total") - 1)).alias("at"))
                            for i, q in enumerate(quantiles)])).alias("_q"))
    low = F.floor("_q.at")
    part = F.col("_q.at") - low
    above = F.when(low + 1 < F.col("_to"), F.col(value)).otherwise(F.col("next_value"))
    between = F.when((part == 0) | (above == F.col(value)), F.col(value)).otherwise((1 - part) * F.col(value) + part * above)
    return (places.where((low >= F.col("_from")) & (low < F.col("_to"))).select(group, F.struct("_q.i", between.alias("v")).alias("_v"))
            .groupBy(group).agg(F.transform(F.array_sort(F.collect_list("_v")), lambda x: x["v"]).alias("quantiles")))
