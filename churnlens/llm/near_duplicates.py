"""Similarity join of documents on the Jaccard index of their word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.common import arrow_groups, components, cut, table
from churnlens.llm.shingles import mix, window_hashes, word_hashes

_U = np.uint64
#: A comparison holds about this many members and n-grams of one or two blocks.
BLOCK_ROWS, BLOCK_GRAMS = 400, 1_000_000


def choose_bands(threshold: float, recall: float, most_rows: int = 8) -> tuple[int, int]:
    """Bands and rows for MinHash so that a pair at ``threshold`` meets in a band with at least ``recall``.

    More rows let fewer unlike pairs meet but need more bands. The most rows
    are taken for which 128 hashes suffice.
    """
    for rows in range(most_rows, 0, -1):
        bands = int(np.ceil(np.log(1 - recall) / np.log1p(-(threshold ** rows))))
        if bands * rows <= 128 or rows == 1:
            return bands, rows
    raise AssertionError


def gram_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's n-grams; a shorter text is one n-gram."""
    words = word_hashes(text)
    if not len(words):
        return words
    return np.unique(window_hashes(words, min(size, len(words))))


def _signatures(size: int, bands: int, rows: int):
    """For each document the hash of its n-gram set and one hash for each band."""
    draw = np.random.default_rng(20240607)
    factors = draw.integers(0, 2**63, bands * rows, dtype=np.int64).astype(_U) * _U(2) + _U(1)
    shifts = draw.integers(0, 2**63, bands * rows, dtype=np.int64).astype(_U)

    def signed(grams: np.ndarray) -> np.ndarray:
        lows = np.full(bands * rows, np.iinfo(_U).max, dtype=_U)
        for part in np.array_split(grams, len(grams) // 4096 + 1):
            lows = np.minimum(lows, (part[:, None] * factors + shifts).min(axis=0))
        out = np.full(bands, 1, dtype=_U)
        for k in range(rows):
            out = mix(out * _U(0xD6E8FEB86659FD93) + lows[k::rows])
        return out.view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_grams, low, high, found = [], [], [], []
            for text in batch.column("text"):
                grams = gram_set(text.as_py(), size)
                n_grams.append(len(grams))
                low.append(int(grams.sum(dtype=_U).view(np.int64)))
                high.append(int(mix(grams ^ _U(0x5851F42D4C957F2D)).sum(dtype=_U).view(np.int64)))
                found.append(signed(grams) if len(grams) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(n_grams, pa.int64()), pa.array(low, pa.int64()),
                 pa.array(high, pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                ["doc", "n_grams", "low", "high", "bands"])

    return run


def _gram_rows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [gram_set(text.as_py(), size).view(np.int64) for text in batch.column("text")]
            columns = {name: batch.column(name) for name in ("doc", "bands", "pivots", "units")}
            yield pa.RecordBatch.from_pydict(columns | {"grams": pa.array(grams, pa.list_(pa.int64()))})

    return run


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of ``sets`` share."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1
    number = np.cumsum(common) - 1
    held = common[place]
    owner, column = owner[held], number[place[held]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((n, n), dtype=np.float64)
    width = max(256, 4_000_000 // n)
    for low in range(0, int(common.sum()), width):
        a, b = np.searchsorted(column, [low, low + width])
        part = np.zeros((n, width), dtype=np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        out += part @ part.T
    return out


def _compare(threshold: float):
    """Within each unit, count each member's links and give the smallest member that it is connected with."""

    def unit(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        doc = group["doc"].to_numpy()
        side, pivot = group["side"].to_numpy(), group["pivot"][0].as_py()
        sets = [np.asarray(g.values.to_numpy(zero_copy_only=False)) for g in group["grams"]]
        bands = np.stack([np.asarray(b.values) for b in group["bands"]])
        pivots = np.stack([np.asarray(b.values) for b in group["pivots"]])
        sizes = np.array([len(s) for s in sets], dtype=np.float64)
        shared = overlaps(sets)
        linked = shared / (sizes[:, None] + sizes[None, :] - shared) >= threshold
        np.fill_diagonal(linked, False)
        if side.any():  # two blocks: pairs within one have a unit of their own
            linked &= side[:, None] != side[None, :]
        a, b = np.nonzero(np.triu(linked))
        count = np.zeros(len(doc), dtype=np.int64)
        for low in range(0, len(a), 50_000):
            x, y = a[low:low + 50_000], b[low:low + 50_000]
            meet = bands[x] == bands[y]
            first = meet.argmax(axis=1)
            # members can share several pivots: the pair counts under that of the first band in which they meet
            own = meet.any(axis=1) & (pivots[x, first] == pivot)
            count += np.bincount(x[own], minlength=len(doc)) + np.bincount(y[own], minlength=len(doc))
        label = np.arange(len(doc))
        order = np.argsort(doc, kind="stable")
        linked = linked[order][:, order]
        while True:
            low = np.minimum(label, np.where(linked, label[None, :], len(doc)).min(axis=1))
            low = low[low]
            if (low == label).all():
                break
            label = low
        return doc[order], doc[order][label], count[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []

        def batch():
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)],
                                              ["doc", "root", "n_links"])

        for group in arrow_groups(batches, ["pivot", "one", "two"]):
            out.append(unit(group))
            if len(out) == 1000:
                yield batch()
                out = []
        if out:
            yield batch()

    return run


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                      threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row for each document: ``doc``, ``copy_of``, ``class_id`` and ``n_links``.

    Documents with the same set of word ``n``-grams are copies; ``copy_of`` is
    the smallest id among them. ``n_links`` counts the other n-gram sets whose
    Jaccard index with this one is ``threshold`` or more. ``class_id`` is the
    smallest id that a chain of links leads to. A pair at the threshold is found
    with a chance of ``recall``, more alike ones nearly always.

    One copy stands for all. MinHash bands deal the sets to buckets; a bucket is
    known by its smallest member, its pivot, and buckets with the same pivot are
    compared as one group. A large group is cut into blocks, and each two blocks
    are compared in a task of bounded size, on the whole n-gram sets. Tasks
    return counts and a spanning link for each member, never pairs.

    A text of fewer than ``n`` words is one n-gram. Null and blank texts have
    none: they are copies of each other and linked with no others. Ids are whole
    numbers; rows with a null id are left out, and rows that repeat an id
    count once.
    """
    bands, rows = choose_bands(threshold, recall)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("doc is not null")
    signed = cut(texts.mapInArrow(_signatures(n, bands, rows),
                                  "doc long, n_grams long, low long, high long, bands array<long>"))
    same = ["n_grams", "low", "high"]
    sets = signed.groupBy(*same).agg(F.min("doc").alias("copy_of"))
    copies = signed.select("doc", *same).distinct().join(sets, same).select("doc", "copy_of")

    # one row for each n-gram set and band, then the buckets with two or more
    singles = signed.where("n_grams > 0").groupBy(*same).agg(F.min(F.struct("doc", "bands")).alias("s")).select("s.*", "n_grams")
    placed = singles.select("doc", "n_grams", F.posexplode("bands").alias("band", "hash"))
    buckets = placed.groupBy("band", "hash").agg(F.min("doc").alias("pivot"), F.count("*").alias("size")).where("size > 1").drop("size")
    met = placed.join(buckets, ["band", "hash"]).groupBy("doc", "n_grams").agg(
        F.collect_list(F.struct("band", "pivot")).alias("met"))
    met = cut(met.select("doc", "n_grams", F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda k: F.coalesce(F.get(F.filter("met", lambda m: m["band"] == k), F.lit(0))["pivot"], F.lit(-1))).alias("pivots"),
        F.array_distinct(F.col("met.pivot")).alias("own")))

    # groups by pivot, cut into blocks where they are large
    members = met.select("doc", "n_grams", F.explode("own").alias("pivot"))
    cuts = members.groupBy("pivot").agg(F.greatest(
        F.ceil(F.count("*") / (BLOCK_ROWS // 2)), F.ceil(F.sum("n_grams") / (BLOCK_GRAMS // 2))).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc", "pivot"), F.col("blocks")).cast("int")
    units = (members.join(cuts, "pivot").withColumn("block", block)
             .groupBy("doc").agg(F.collect_list(F.struct("pivot", "block", "blocks")).alias("units")))
    rows_to_compare = (texts.join(met.select("doc", "pivots").join(units, "doc"), "doc").dropDuplicates(["doc"])
                       .join(signed.select("doc", "bands").dropDuplicates(["doc"]), "doc")
                       .mapInArrow(_gram_rows(n), "doc long, bands array<long>, pivots array<long>, "
                                   "units array<struct<pivot:long,block:int,blocks:int>>, grams array<long>"))
    dealt = (rows_to_compare.select("doc", "bands", "pivots", "grams", F.explode("units").alias("u"))
             .select("doc", "bands", "pivots", "grams", "u.pivot", "u.block",
                     F.explode(F.sequence(F.lit(0), F.col("u.blocks") - 1)).alias("other"))
             .select("doc", "bands", "pivots", "grams", "pivot", F.least("block", "other").alias("one"),
                     F.greatest("block", "other").alias("two"), (F.col("block") > F.col("other")).alias("side")))
    compared = cut(dealt.repartition("pivot", "one", "two").sortWithinPartitions("pivot", "one", "two")
                   .mapInArrow(_compare(threshold), "doc long, root long, n_links long"))
    links = compared.groupBy("doc").agg(F.sum("n_links").alias("n_links"))
    classes = components(compared.select(F.col("doc").alias("a"), F.col("root").alias("b")))
    found = links.join(classes, links["doc"] == classes["node"], "left").select(
        links["doc"].alias("copy_of"), "component", "n_links")
    return copies.join(found, "copy_of", "left").select(
        "doc", "copy_of", F.coalesce("component", "copy_of").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each class of similar ones, that with the smallest id; rows with a null id stay.

    Of rows that repeat an id and text, one stays.
    """
    others = (similar_documents(docs, id_col, text_col, **options).where("doc != class_id")
              .select(F.col("doc").alias("_doc")))
    kept = docs.join(others, F.col(id_col).cast("long") == F.col("_doc"), "left_anti")
    same = Window.partitionBy(F.col(id_col).cast("long"), F.xxhash64(text_col), F.hash(text_col)).orderBy(id_col)
    return (kept.withColumn("_nth", F.row_number().over(same))
            .where(F.col(id_col).isNull() | (F.col("_nth") == 1)).drop("_nth"))


def similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document its class of near copies and how many different texts are 80 % like it in five-word shingles."""
    found = similar_documents(table(spark, data_dir, "documents"))
    return found.withColumnRenamed("doc", "doc_id")
