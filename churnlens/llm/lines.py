"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import BLANKS, ascii_lower, bind, sha256_text, table


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents contain, plus ``n_lines`` and ``n_dropped``.

    Lines are compared stripped of white space and with A-Z in lower case; keys
    shorter than ``min_chars`` are never dropped. Tasks count documents for each
    line's hash before the shuffle, so a line found everywhere is a few partial
    counts. Only hashes and positions travel; texts move once, when the
    positions to drop come back to them.

    A null text counts as one empty line and comes back as an empty text. Each
    row is one document, repeated rows too; rows that share an id but not the text lose their own
    lines only. Rows with a null id count, but keep
    all their lines. Columns named like the two counts are replaced.
    """
    quoted = lambda name: F.col(f"`{name}`")
    doc, whole = quoted(id_col), F.coalesce(quoted(text_col), F.lit(""))
    lines = F.split(whole, "\n")
    keys = F.transform(F.split(ascii_lower(whole), "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))
    hashes = [F.xxhash64("key").alias("h1"), F.hash("key").alias("h2")]
    long_enough = F.char_length("key") >= min_chars
    shared = (docs.select(F.explode(F.array_distinct(keys)).alias("key")).where(long_enough)
              .select(*hashes).groupBy("h1", "h2").count().where(F.col("count") >= min_docs).select("h1", "h2"))
    dropped = (docs.where(doc.isNotNull())
               .select(doc.alias("_doc"), F.xxhash64(whole).alias("_text"), F.posexplode(keys).alias("pos", "key")).where(long_enough)
               .select("_doc", "_text", "pos", *hashes).join(shared, ["h1", "h2"])
               .groupBy("_doc", "_text").agg(F.collect_set("pos").alias("_drop")))
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    kept = docs.select(*map(quoted, names)).join(dropped, (doc == F.col("_doc")) & (F.xxhash64(whole) == F.col("_text")), "left")

    def rest(all_lines):
        places = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("_drop"))
        return F.array_join(F.transform(places, lambda i: F.get(all_lines, i)), "\n")

    text = F.when(F.col("_drop").isNull(), whole).otherwise(bind(lines, rest))
    return kept.select(*[text.alias(c) if c == text_col else quoted(c) for c in names],
                       F.size(lines).cast("long").alias("n_lines"),
                       F.coalesce(F.size("_drop"), F.lit(0)).cast("long").alias("n_dropped"))


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, how many lines it had, how many of them are boilerplate found in ten or more documents, and the hash of the text without them."""
    cleaned = drop_shared_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", sha256_text(F.col("text")).alias("kept_sha256"))
