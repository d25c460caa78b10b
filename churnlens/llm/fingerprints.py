"""Document fingerprints from the terms of medium rarity (I-Match)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.common import ascii_lower, bind, cut, sha256_text, table

#: Random parts of the lexicon. Part k holds a term with a chance of 2^-(k % LEVELS + 3): edits of long documents
#: leave some of the small parts alone, and the large parts have terms of short documents.
PARTS, LEVELS = 32, 6
#: Hash of a part that has no term of the document.
NO_TERMS = 0


def terms(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(ascii_lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != ""))


def lexicon(texts: DataFrame, low_share: float, high_share: float) -> DataFrame:
    """(term, parts) for the terms in between ``low_share`` and ``high_share`` of the rows of ``texts``, two at least.

    Terms are hashes; ``parts`` has a bit for each random part that holds the
    term. Texts with m different terms on average have at most m / low_share
    such terms, however many texts there are, so the table can be broadcast.
    """
    total = texts.count()
    parts = F.lit(0).cast("long")
    for k in range(PARTS):
        drawn = F.pmod(F.xxhash64(F.lit(k), "term"), F.lit(2 ** (k % LEVELS + 3))) == 0
        parts = parts.bitwiseOR(F.when(drawn, F.lit(1 << k).cast("long")).otherwise(F.lit(0).cast("long")))
    return (texts.select(F.explode(terms(F.col("text"))).alias("term")).select(F.xxhash64("term").alias("term"))
            .groupBy("term").count()
            .where(F.col("count").between(max(2.0, total * low_share), max(2.0, total * high_share)))
            .select("term", parts.alias("parts")))


def fingerprints(texts: DataFrame, words: DataFrame, names: list[str]) -> DataFrame:
    """(doc, kind, prints) for the text columns ``names`` of ``texts``; kind is the column's place in ``names``.

    ``prints`` has a hash for each random part of the lexicon ``words``: that of
    the text's sorted distinct terms in the part. Texts without a term in any
    part have no row.
    """
    def tagged(kind: int, name: str) -> Column:
        return F.transform(terms(F.col(name)), lambda t: F.struct(F.lit(kind).alias("kind"), F.xxhash64(t).alias("term")))

    found = F.concat(*[tagged(i, name) for i, name in enumerate(names)])
    chosen = (texts.select("doc", F.explode(found).alias("t")).select("doc", "t.kind", "t.term")
              .join(F.broadcast(words), "term").groupBy("doc", "kind")
              .agg(F.sort_array(F.collect_list(F.struct("term", "parts"))).alias("terms")))

    def part(k: int) -> Column:
        own = F.filter("terms", lambda t: t["parts"].bitwiseAND(F.lit(1 << k).cast("long")) != 0)
        return bind(own, lambda ts: F.when(F.size(ts) == 0, NO_TERMS).otherwise(F.hash(F.transform(ts, lambda t: t["term"]))))

    prints = chosen.select("doc", "kind", F.array(*[part(k) for k in range(PARTS)]).alias("prints"))
    return prints.where(F.array_max("prints") != F.array_min("prints"))


def whole_print(text: Column) -> Column:
    """Prints for a text without terms in the parts: the hash of all its terms, in every part."""
    return F.array_repeat(F.hash(F.sort_array(terms(text)), F.lit(1)), PARTS)


def likeness(a: Column, b: Column) -> Column:
    """Share of the lexicon's parts with terms of either document in which both have the same ones."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: (x == y) & (x != NO_TERMS)), lambda hit: hit))
    either = F.size(F.filter(F.zip_with(a, b, lambda x, y: (x != NO_TERMS) | (y != NO_TERMS)), lambda hit: hit))
    return F.when(either == 0, 0.0).otherwise(same / either)


def predecessors(sizes: DataFrame) -> DataFrame:
    """(doc, before, before_chars) for (doc, n_chars): the document before by id; before the first comes the last.

    Ids are dealt to tasks by range; each task orders its own, and the first of
    each range takes the last of the range before, of which there is one row each.
    """
    ranged = cut(sizes.repartitionByRange("doc").withColumn("block", F.spark_partition_id()))
    row = F.struct("doc", "n_chars")
    ends = ranged.groupBy("block").agg(F.max(row).alias("end"))
    by_block = Window.orderBy("block")
    ends = ends.select("block", F.coalesce(F.lag("end").over(by_block), F.max("end").over(
        by_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("end"))
    return (ranged.withColumn("before", F.lag(row).over(Window.partitionBy("block").orderBy("doc")))
            .join(ends, "block").withColumn("before", F.coalesce("before", "end"))
            .select("doc", F.col("before.doc").alias("before"), F.col("before.n_chars").alias("before_chars")))


def hex_prints(prints: Column) -> Column:
    return F.array_join(F.transform(prints, lambda p: F.lpad(F.hex(p.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        low_share: float = 0.001, high_share: float = 0.1) -> DataFrame:
    """How fingerprints react to edits: one row for each document with its fingerprint, that of the text with
    its second half replaced by the start of the next document, and how alike they and the next document's are.

    Null texts count as empty ones. Equal texts have equal fingerprints. Rows
    with a null id are left out; of rows that repeat an id, one is used. A
    single document is its own next one.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("doc is not null")
    texts = rows.dropDuplicates(["doc"])  # moves the texts, so what needs no joined text starts from the rows
    before = predecessors(rows.groupBy("doc").agg(F.max(F.char_length("text")).alias("n_chars")))
    starts = texts.join(before, "doc").select(
        F.col("before").alias("doc"), F.col("doc").alias("next"),
        F.substring("text", F.lit(1), F.floor(F.col("before_chars") / 2).cast("int")).alias("start"))
    n = F.char_length("text")
    edited = texts.join(starts, "doc").select("doc", "text", "next", F.concat(
        F.substring("text", F.lit(1), (n - F.floor(n / 2)).cast("int")), "start").alias("edited"))
    prints = fingerprints(edited, lexicon(rows, low_share, high_share), ["text", "edited"])
    both = prints.groupBy("doc").agg(F.max(F.when(F.col("kind") == 0, F.col("prints"))).alias("own"),
                                     F.max(F.when(F.col("kind") == 1, F.col("prints"))).alias("new"))
    found = cut(edited.join(both, "doc", "left").select(
        "doc", "next", n.cast("long").alias("n_chars"), sha256_text(F.col("edited")).alias("edited_sha256"),
        F.coalesce("own", whole_print(F.col("text"))).alias("own"),
        F.coalesce("new", whole_print(F.col("edited"))).alias("new")))
    following = found.select(F.col("doc").alias("next"), F.col("own").alias("other"))
    return found.join(following, "next").select(
        F.col("doc").alias(id_col), "n_chars", "edited_sha256", hex_prints(F.col("own")).alias("fingerprint"),
        hex_prints(F.col("new")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("new")).alias("near_edited"),
        likeness(F.col("own"), F.col("other")).alias("near_next"))


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, and how alike it is to that of a half replaced text and of the next document."""
    return edited_fingerprints(table(spark, data_dir, "documents").select("doc_id", "text"))
