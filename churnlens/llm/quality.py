"""Rule-based quality filter that tries the most useful rule first."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import BLANKS, bind, cut, table

WINDOW = 8

#: What is no letter, or one of a script that puts no spaces between words (with the long vowel marks of Kana).
_NO_SPACED_LETTER = (r"[\P{L}\p{IsHan}\p{IsHiragana}\p{IsKatakana}\u30FC\uFF70"
                     r"\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]+")


def words(text: Column) -> Column:
    return F.filter(F.split(text, "[ \\x09-\\x0D]+"), lambda w: w != "")


def repeated_words(tokens: Column, size: int = WINDOW) -> Column:
    """How many words lie in windows of ``size`` words, a power of two, that occur twice or more in the text."""

    def covered(hashes: Column) -> Column:
        ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(rows: Column) -> Column:
            before = F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), rows)
            after = F.concat(F.slice(rows, 2, F.size(rows)), F.array(F.lit(None).cast("struct<h:bigint,i:int>")))
            marks = F.zip_with(F.zip_with(rows, before, lambda r, b: F.struct(r.alias("r"), b["h"].alias("b"))), after,
                               lambda x, a: F.when((x["r"]["h"] == x["b"]) | (x["r"]["h"] == a["h"]), x["r"]["i"]))
            return F.array_sort(F.filter(marks, lambda i: i.isNotNull()))

        start = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n"))
        return F.aggregate(
            bind(ranked, places), start,
            lambda s, i: F.struct((i + size).alias("upto"), (s["n"] + i + size - F.greatest(s["upto"], i)).alias("n")),
            lambda s: s["n"])

    def doubled(width: int):
        """Hashes of windows of twice ``width`` words from those of ``width``; the last ones reach beyond the text."""
        return lambda hs: F.zip_with(hs, F.slice(hs, width + 1, F.size(hs)), lambda a, b: F.xxhash64(a, b))

    def in_text(all_words: Column) -> Column:
        hashes, width = F.transform(all_words, lambda w: F.xxhash64(w)), 1
        while width < size:
            hashes, width = bind(hashes, doubled(width)), 2 * width
        hashes = F.slice(hashes, F.lit(1), F.size(all_words) - (size - 1))
        return bind(hashes, lambda hs: F.when(F.size(F.array_distinct(hs)) == F.size(hs), 0).otherwise(covered(hs)))

    return F.when(F.size(tokens) <= size, 0).otherwise(bind(tokens, in_text)).cast("long")


def measures(text: Column, tokens: Column) -> dict[str, Column]:
    """Counts that the rules use, by name."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return {
        "n_words": F.size(tokens).cast("long"),
        "word_chars": F.char_length(F.translate(text, BLANKS, "")).cast("long"),
        "n_symbols": (F.char_length(text) - F.char_length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
        "n_dup_lines": bind(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long"),
        "n_repeat_words": repeated_words(tokens),
    }


def standard_rules(text: Column, tokens: Column, m: dict[str, Column]) -> dict[str, Column]:
    """Reasons to reject a document. The limits leave prose of any language alone if white space parts it 20 times or more.

    Scripts written without spaces have whole sentences between white space, so
    long words are no fault where most letters belong to them.
    """
    letters = F.char_length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    capitals = F.char_length(F.regexp_replace(text, r"[^\p{Lu}]+", ""))
    spaced = F.char_length(F.regexp_replace(text, _NO_SPACED_LETTER, ""))
    stutter = bind(tokens, lambda ws: F.size(F.filter(
        F.zip_with(ws, F.slice(ws, 2, F.size(ws)), lambda a, b: a == b), lambda same: same)))
    return {
        "few words": m["n_words"] < 20,
        "repeated passages": 100 * m["n_repeat_words"] > 30 * m["n_words"],
        "symbols": 10 * m["n_symbols"] > m["n_words"],
        "word length": ((m["word_chars"] > 30 * m["n_words"]) & (2 * spaced >= letters)) | (m["word_chars"] < 2 * m["n_words"]),
        "repeated lines": 2 * m["n_dup_lines"] > F.size(F.split(text, "\n")),
        "capitals": (letters > 0) & (2 * capitals > letters),
        "no letters": 4 * letters < m["word_chars"],
        "stutter": 4 * stutter > m["n_words"],
    }


def order_rules(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Rule names by the share of ``sample`` that each rejects for a second of its work, best first."""
    value = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule), F.count("*")).first()
        value[name] = (rejected[0] + 1) / (rejected[1] + 2) / (time.perf_counter() - began)
    return sorted(value, key=value.get, reverse=True)


def first_rejection(rules: Sequence[tuple[str, Column]]) -> Column:
    """The first rule that rejects a row, or null. Later rules aren't evaluated for it."""
    out = F.when(rules[0][1], rules[0][0])
    for name, rule in rules[1:]:
        out = out.when(rule, name)
    return out


def best_order(docs: DataFrame, text_col: str = "text", sample_rows: int = 2000, seed: int = 7) -> list[str]:
    """The standard rules' names in the order for ``docs``, measured on a random sample of about ``sample_rows`` rows."""
    share = min(1.0, sample_rows / max(docs.count(), 1))
    text, tokens = F.coalesce(F.col(text_col), F.lit("")), F.col("_words")
    sample = cut(docs.sample(fraction=share, seed=seed).select(text_col).withColumn("_words", words(text)))
    return order_rules(sample, standard_rules(text, tokens, measures(text, tokens)))


def judge_quality(docs: DataFrame, text_col: str = "text", **sampling) -> DataFrame:
    """``docs`` plus the measures, ``rejected_by`` (a rule's name or null) and ``kept``.

    The rules run as a cascade, ordered by rejections per second on a sample
    (``sampling`` goes to ``best_order``). The order decides only which rule is
    named and how much work is done, never whether a document is kept.

    Null and empty texts have no words and are rejected. Repeated rows are
    judged alike. Columns of ``docs`` named like a result are replaced.
    """
    order = best_order(docs, text_col, **sampling)
    text, tokens = F.coalesce(F.col(text_col), F.lit("")), F.col("_words")
    named = measures(text, tokens)
    out = docs.drop(*named, "rejected_by", "kept", "_words").withColumn("_words", words(text)).withColumns(named)
    rules = standard_rules(text, tokens, {name: F.col(name) for name in named})
    return (out.withColumn("rejected_by", first_rejection([(name, rules[name]) for name in order]))
            .withColumn("kept", F.col("rejected_by").isNull()).drop("_words"))


def keep_good(docs: DataFrame, text_col: str = "text", **sampling) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps. A row is measured only until a rule rejects it."""
    order = best_order(docs, text_col, **sampling)
    text, tokens = F.coalesce(F.col(text_col), F.lit("")), F.col("_words")
    rules = standard_rules(text, tokens, measures(text, tokens))
    rejected = first_rejection([(name, rules[name]) for name in order])
    return docs.withColumn("_words", words(text)).where(rejected.isNull()).drop("_words")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's word, symbol and repetition counts and whether the quality rules keep it."""
    judged = judge_quality(table(spark, data_dir, "documents").select("doc_id", "text"))
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), "kept", "rejected_by")
