"""Removal of passages that occur earlier in the corpus, by words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.common import sha256_text, table
from churnlens.llm.shingles import mix, window_hashes, word_hashes, word_spans

_U = np.uint64


def level_sizes(min_words: int, first_words: int) -> list[int]:
    """Window lengths: ``first_words`` doubled until ``min_words``, which is the last."""
    sizes = [min_words]
    while sizes[0] > first_words:
        sizes.insert(0, (sizes[0] + 1) // 2)
    return sizes


def anchors(words: np.ndarray, size: int, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words, and for each window of ``min_words`` the place of its anchor.

    The anchor is the shorter window with the smallest hash in it. Equal long
    windows have equal anchors, so a long window repeats only if its anchor does.
    """
    hashes = window_hashes(words, size)
    span = min_words - size + 1
    if len(hashes) < span:
        return hashes, np.empty(0, dtype=np.int64)
    order = mix(hashes)
    best = np.arange(len(order) - span + 1)
    for step in range(1, span):
        other = np.arange(step, step + len(best))
        best = np.where(order[other] < order[best], other, best)
    return hashes, best


def _alive(words: np.ndarray, size: int, min_words: int, repeated: np.ndarray | None) -> np.ndarray:
    """Which windows of ``min_words`` may repeat, given the hashes of repeated windows of ``size`` words."""
    hashes, best = anchors(words, size, min_words)
    return np.isin(hashes, repeated.view(_U))[best]


def _candidates(size: int, min_words: int, before: int | None):
    """Rows (hash, doc, pos) of each document's distinct windows of ``size`` words that may repeat.

    ``before`` is the length whose repeated windows the column ``hashes`` lists.
    ``again`` marks a window that the document itself repeats.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, hashes, places, again = [], [], [], []
            known = batch.column("hashes") if before else None
            for row, (doc, text) in enumerate(zip(batch.column("doc").to_pylist(), batch.column("text"), strict=True)):
                words = word_hashes(text.as_py())
                if len(words) < min_words:
                    continue
                found, best = anchors(words, size, min_words)
                if before:
                    best = best[_alive(words, before, min_words, np.asarray(known[row].values))]
                place = np.unique(best)
                hashed, first, count = np.unique(found[place], return_index=True, return_counts=True)
                docs.append(np.full(len(first), doc, dtype=np.int64))
                hashes.append(hashed.view(np.int64))
                places.append(place[first].astype(np.int32))
                again.append(count > 1)
            if docs:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in (hashes, docs, places, again)], ["hash", "doc", "pos", "again"])

    return run


def uncovered(text: str | None, min_words: int, starts: np.ndarray, is_copy: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text's bytes, the word spans in it, and which words stay.

    ``starts`` has the first places in the text of windows that occur in an
    earlier document; later occurrences in the text itself are found here.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    spans = np.stack(word_spans(data), axis=1)
    n = len(spans)
    if n < min_words:
        return data, spans, np.ones(n, dtype=bool)
    if is_copy:
        return data, spans, np.zeros(n, dtype=bool)
    _, first, place = np.unique(window_hashes(word_hashes(text), min_words), return_index=True, return_inverse=True)
    first = first[place]
    repeated = (first != np.arange(len(first))) | np.isin(first, starts)
    edges = np.zeros(n + 1, dtype=np.int64)
    edges[:len(first)] += repeated
    edges[min_words:min_words + len(first)] -= repeated
    return data, spans, np.cumsum(edges)[:n] == 0


def kept_text(data: np.ndarray, spans: np.ndarray, stay: np.ndarray) -> str:
    """The words that stay, with the white space between them; a space stands for what is gone."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], stay, [False])).astype(np.int8)))
    raw = data.tobytes()
    runs = [raw[spans[a, 0]:spans[b - 1, 1]] for a, b in zip(edges[::2], edges[1::2], strict=True)]
    return b" ".join(runs).decode("utf-8", "surrogatepass")


def _clean(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, starts, is_copy in zip(batch.column("text"), batch.column("starts"),
                                             batch.column("is_copy").to_pylist(), strict=True):
                places = np.asarray(starts.values) if starts.is_valid else np.empty(0, dtype=np.int32)
                data, spans, stay = uncovered(text.as_py(), min_words, places, bool(is_copy))
                texts.append(text.as_py() if stay.all() else kept_text(data, spans, stay))
                counts.append(len(spans))
                removed.append(int((~stay).sum()))
            kept = {name: batch.column(name) for name in batch.schema.names if name not in ("text", "starts", "is_copy")}
            yield pa.RecordBatch.from_pydict(kept | {
                "text": pa.array(texts, pa.string()), "n_words": pa.array(counts, pa.int64()),
                "n_removed": pa.array(removed, pa.int64())})

    return run


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_words: int = 20, first_words: int = 10) -> DataFrame:
    """``docs`` without the words that lie in a passage of ``min_words`` words that occurs earlier,
    plus ``n_words`` and ``n_removed``. A space stands for each passage that is gone.

    Earlier means in a document with a smaller id or at an earlier place in the
    same one; passages are judged on the texts as they come in.

    Windows grow by doubling. Of the windows of ``first_words`` words only
    anchors are counted (see ``anchors``); those found in one place only are out,
    and only around the repeated ones are windows of twice the length formed and
    counted, until ``min_words`` is reached or none is left. Windows travel as
    hashes, once for each document that has them, and a sort puts equal ones next
    to each other; the commonest may have a row for each document, and Spark
    spills what doesn't fit in memory. Exact copies are found first by the text's hash, and one
    of them stands for all.

    Null and blank texts come back as they are. Rows with a null id lose only
    what they repeat themselves, and nothing is removed on their account.
    Rows that repeat an id and text are one document, and all come back with what
    is left of it. Ids are whole numbers.
    """
    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    rest = [F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(names) if c not in (id_col, text_col)]
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"), *rest)
    keyed = texts.where("doc is not null and text is not null").select(
        "doc", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"))
    firsts = keyed.groupBy("h1", "h2").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    copies = (keyed.join(firsts, ["h1", "h2"]).where("doc > first").select("doc").distinct()
              .withColumn("is_copy", F.lit(True)))
    singles = texts.join(copies, "doc", "left").where("is_copy is null and doc is not null")

    state, before = None, None
    for size in level_sizes(min_words, first_words):
        looked = singles if state is None else singles.join(state, "doc")
        windows = looked.mapInArrow(_candidates(size, min_words, before), "hash long, doc long, pos int, again boolean")
        same = Window.partitionBy("hash").orderBy("doc")
        # a row that occurs twice is no earlier document than itself
        earlier = F.first("doc").over(same.rowsBetween(Window.unboundedPreceding, Window.currentRow)) < F.col("doc")
        later = F.lead("doc").over(same).isNotNull()
        if size < min_words:
            found = windows.select("doc", "hash", (earlier | later | F.col("again")).alias("repeats"))
            state = found.where("repeats").groupBy("doc").agg(F.collect_list("hash").alias("hashes"))
        else:
            found = windows.select("doc", "pos", earlier.alias("repeats"))
            state = found.where("repeats").groupBy("doc").agg(F.collect_list("pos").alias("starts"))
        before = size

    kinds = {f.name: f.dataType.simpleString() for f in texts.schema.fields}
    out = texts.join(copies, "doc", "left").join(state, "doc", "left")
    out = out.mapInArrow(_clean(min_words), ", ".join(
        [f"{n} {t}" for n, t in kinds.items() if n != "text"] + ["text string", "n_words long", "n_removed long"]))
    back = {id_col: F.col("doc").cast(docs.schema[id_col].dataType), text_col: F.col("text")}
    return out.select(*[back.get(c, F.col(f"_{i}")).alias(c) for i, c in enumerate(names)], "n_words", "n_removed")


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, how many words it has, how many repeat a passage of 20 words from earlier on, and the hash of the rest."""
    cleaned = drop_repeated_passages(table(spark, data_dir, "documents").select("doc_id", "text"))
    single_spaced = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", sha256_text(single_spaced).alias("kept_sha256"))
