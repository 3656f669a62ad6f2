"""Quality rules as a short-circuit cascade, in Spark's own functions throughout.

A document is dropped by the first rule that it breaks, and later rules are not evaluated for it. So
the order changes the work but never the verdict. Each rule's run time and share of rejected documents
are measured on a sample, and rules that reject the most for their cost come first.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import let, split_words
from .work import saved

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SAMPLE_ROWS = 2000


# What each rule rejects, as a condition on the text and the measures of ``measure``.
RULES = {
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": r"2 * n_dup_lines > 1 + regexp_count(text, '\n')",
    "capitals": r"2 * regexp_count(text, r'\p{Lu}') > regexp_count(text, r'\p{L}')",
    "few_letters": r"2 * regexp_count(text, r'\p{L}') < word_chars",
    "exclamation": "10 * regexp_count(text, '[!?]{2,}') > n_words",
}


def _repeated_words(words: Column, size: int = REPEAT_WINDOW) -> Column:
    """Words inside windows of ``size`` words (a power of two) that occur at least twice in the text.

    Windows are compared by 64-bit hashes, made by joining neighbours of half the size.
    """
    def joined(hashes: Column, step: int) -> Column:
        hashes = let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step))))
        return hashes if 2 * step == size else joined(hashes, 2 * step)

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        twice = let(ordered, lambda s: F.filter(s, lambda e, i: F.coalesce(F.get(s, i - 1)["x"] == e["x"], F.lit(False))
                                                | F.coalesce(F.get(s, i + 1)["x"] == e["x"], F.lit(False))))
        starts = F.array_sort(F.transform(twice, lambda e: e["i"]))
        state = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(starts, state, lambda a, p: F.struct(
            (a["n"] + p + size - F.greatest(p, a["end"])).alias("n"), (p + size).alias("end")), lambda a: a["n"])

    def counted(w: Column) -> Column:
        windows = F.slice(joined(F.transform(w, lambda x: F.xxhash64(x)), 1), 1, F.size(w) - size + 1)
        return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))

    return F.when(F.size(words) > size, counted(words)).otherwise(0)


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text`` and what the rules count in each whole text; a null text counts as empty."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(split_words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    return docs.select(
        F.col(id_col).alias("doc_id"), text.alias("text"), counts.alias("counts"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", "text", "counts.*", "n_symbols", "n_dup_lines")


def rule_order(docs: DataFrame, rules: dict[str, str], id_col: str = "doc_id", text_col: str = "text",
               sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejected documents per second of run time on at most ``sample_rows`` documents."""
    sample = saved(measure(docs.sample(0.1, seed=1).limit(sample_rows), id_col, text_col), "rule-sample")

    def run(condition: Column) -> tuple[int, float]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(condition)).first()[0]
        return rejected, time.perf_counter() - began

    _, idle = min(run(F.lit(False)) for _ in range(2))
    gain = {}
    for name, rejects in rules.items():
        rejected, seconds = run(F.expr(rejects))
        gain[name] = rejected / max(seconds - idle, 0.001)
    return sorted(rules, key=lambda name: -gain[name])


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        rules: dict[str, str] | None = None) -> DataFrame:
    """Measure every whole text and decide whether to keep it.

    Returns for each row ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, rejected_by``. ``base_failed`` marks texts with fewer than 20 words or with more
    than 30 % of their words in repeated windows; the cascade runs on the others. Where a text breaks
    several rules, ``rejected_by`` names the one that was tried first. Null and empty texts fail the
    base. Null ids and repeated rows are treated like any other row; other columns are not read.
    """
    rules = RULES if rules is None else rules
    measured = measure(docs, id_col, text_col)
    cascade = F.when(F.col("base_failed"), "base")
    for name in rule_order(docs, rules, id_col, text_col):
        cascade = cascade.when(F.expr(rules[name]), name)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (measured.withColumn("base_failed", failed).withColumn("rejected_by", cascade)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    F.col("rejected_by").isNull().alias("kept"), "rejected_by"))
