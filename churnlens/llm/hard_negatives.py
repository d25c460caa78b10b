"""Hard negatives: for each anchor and positive, rows of other labels that score almost as high as the positive."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.common import cut
from churnlens.llm.vectors import blocks_for, each_pair_of_blocks, in_block, matrices, usable_vectors

#: Residues of these primes lie within +-510, so 64 products add up to less than 2**24, which float32 holds exactly.
PRIMES = (1021, 1019, 1013, 1009, 997, 991)
_TERMS = 64
_NONE = np.iinfo(np.int64).min


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues of whole numbers, from -(prime // 2) to prime // 2."""
    return (values + prime // 2) % prime - prime // 2


class ResidueProducts:
    """Exact whole-number inner products of any rows with the fixed rows ``right``, by float32 products of residues."""

    def __init__(self, right: np.ndarray, largest_left: float):
        bound, size = right.shape[1] * largest_left * np.abs(right).max(initial=0), 1
        self.primes = []
        for prime in PRIMES:
            if not self.primes or size <= 2 * bound:
                self.primes.append(prime)
                size *= prime
        if size <= 2 * bound or max(largest_left, np.abs(right).max(initial=0)) >= 2.0 ** 62:
            raise OverflowError("the vectors' inner products do not fit a 64-bit integer")
        right = right.astype(np.int64)
        self.right = [_centred(right, p).astype(np.float32) for p in self.primes]

    def __call__(self, left: np.ndarray) -> np.ndarray:
        left, total, size = left.astype(np.int64), 0, 1
        for prime, right in zip(self.primes, self.right, strict=True):
            part, residue = _centred(left, prime).astype(np.float32), 0
            for low in range(0, left.shape[1], _TERMS):
                residue = residue + (part[:, low:low + _TERMS] @ right[:, low:low + _TERMS].T).astype(np.int64)
            # Chinese remaindering: the next digit makes the total right modulo this prime too
            digit = _centred((residue - total) % prime * pow(size, -1, prime), prime)
            total, size = total + size * digit, size * prime
        return total


def _first(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest allowed scores of each row; of equal ones the first columns."""
    scores = np.where(allowed, scores, _NONE)
    place = max(scores.shape[1] - count, 0)
    least = np.partition(scores, place, axis=1)[:, place]
    row, column = np.nonzero(allowed & (scores >= least[:, None]))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < count], column[rank < count]


def _search(scale: int, count: int, lowest: int | None):
    """Candidates of one block of rows for one block of anchors: positives, or with ``lowest`` negatives."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        left, right = (np.floor(scale * m) for m in matrices(anchors["vector"], rows["vector"]))
        ids, own = rows["id"].to_numpy(), anchors["id"].to_numpy()
        names = np.concatenate([anchors["label"].to_numpy(), rows["label"].to_numpy()])
        labels = np.unique(names, return_inverse=True)[1]
        found = {name: [np.empty(0, dtype=np.int64)] for name in ("anchor", "positive", "positive_score", "id", "score")}
        if len(left) and len(right):
            products = ResidueProducts(right, np.abs(left).max(initial=0))
            step = max(1, 2_000_000 // len(right))
            for low in range(0, len(left), step):
                part = slice(low, min(low + step, len(left)))
                scores = products(left[part])
                same = labels[part][:, None] == labels[len(left):]
                if lowest is None:
                    windows = [(own[part], own[part], same & (own[part][:, None] != ids))]
                else:
                    positives = anchors["positives"][part.start:part.stop].to_pylist()
                    windows = []
                    for place in range(max(map(len, positives))):
                        has = np.array([place < len(p) for p in positives])
                        known = np.array([(p[place]["id"], p[place]["score"]) if place < len(p) else (0, 0) for p in positives])
                        top = known[:, 1:]
                        # lowest * top <= 100 * score, without products that could overflow
                        least = top // 100 * lowest - (-(top % 100 * lowest) // 100)
                        windows.append((*known.T, has[:, None] & ~same & (scores >= least) & (scores <= top)))
                for positive, top, allowed in windows:
                    row, column = _first(scores, allowed, count)
                    for name, values in (("anchor", own[part][row]), ("positive", positive[row]), ("positive_score", top[row]),
                                         ("id", ids[column]), ("score", scores[row, column])):
                        found[name].append(values)
        return pa.table({name: np.concatenate(values) for name, values in found.items()})

    return run


def hard_negatives(rows: DataFrame, anchors: str | Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 5, lowest: int = 80,
                   scale: int = 256, block_rows: int = 16_384) -> DataFrame:
    """For each row that ``anchors`` picks and each of its positives, the hardest negatives.

    Components count as ``floor(scale * x)``, so scores are exact whole numbers and do not depend on the order of sums.
    An anchor's ``positives`` are the other rows of its label with the highest inner products; the
    negatives are the ``negatives`` highest of other labels that reach ``lowest`` percent of the positive's score
    and do not exceed it. Ties go to smaller ids.

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score. Anchors without a
    positive and positives without a negative have no rows, nor have positives with a score below zero.

    Anchors and rows meet in blocks of at most about ``block_rows``; a pair of blocks passes on no more than the first few
    of each anchor. Blocks are dealt by the id's hash, so a common label or vector is spread over all of them.

    Rows with a null id, label or vector, or with a component that is null or not finite, take no part. Rows that
    repeat an id count once, with the smallest label and vector. Short vectors are filled up with zeros. An empty
    table gives an empty result; other columns are not looked at. Products beyond 58 bits raise an OverflowError.
    """
    picked = F.expr(anchors) if isinstance(anchors, str) else anchors
    known = cut(usable_vectors(rows.where(F.col(f"`{label_col}`").isNotNull()), id_col, vector_col,
                               {"label": F.col(f"`{label_col}`"), "is_anchor": F.coalesce(picked, F.lit(False))}))
    n_rows, n_anchors = known.agg(F.count("*"), F.count_if("is_anchor")).first()
    row_blocks, anchor_blocks = blocks_for(n_rows, block_rows), blocks_for(n_anchors, block_rows)
    dealt = known.select("id", "vector", "label", in_block("id", row_blocks).alias("block"))
    asked = known.where("is_anchor").select("id", "vector", "label", in_block("id", anchor_blocks).alias("block"))

    found = "anchor long, positive long, positive_score long, id long, score long"
    order = [F.desc("score"), F.asc("id")]
    rank = F.row_number().over(Window.partitionBy("anchor").orderBy(*order))
    near = (each_pair_of_blocks(asked, anchor_blocks, dealt, row_blocks, _search(scale, positives, None), found)
            .withColumn("rank", rank).where(F.col("rank") <= positives)
            .groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    rank = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(*order))
    hard = (each_pair_of_blocks(asked.join(near, "id"), anchor_blocks, dealt, row_blocks, _search(scale, negatives, lowest), found)
            .withColumn("rank", rank).where(F.col("rank") <= negatives))
    return hard.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                       F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
