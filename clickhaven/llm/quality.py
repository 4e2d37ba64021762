"""Reject texts of low quality with a short-circuit cascade of rules.

All measures are SQL expressions over whole texts.  Each rule's running time and its share of
rejected texts are estimated on a sample; the rules then run in order of rejection per cost
inside one CASE expression, which stops at the first rule that rejects.  The order changes
how long a text takes, never its verdict or the reason given for it.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[ \t\n\x0B\f\r]+"
SYMBOLS = r"[#*$%&|<>]+"
FEWEST_WORDS, MOST_REPEATED_PERCENT = 50, 50
#: The sample, and how often each of its texts is judged to time a rule: enough to outweigh a job's start.
SAMPLE_SHARE, SAMPLE_ROWS, TIMES = 0.02, 500, 100


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once a row, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the text.

    Windows are compared by 64-bit hashes.  Most texts repeat none; in others, equal windows
    become neighbours by sorting, and each of them covers up to three words until the next.
    """
    def covered(windows: Column) -> Column:
        sorted_windows = F.sort_array(F.transform(windows, lambda h, k: F.struct(h.alias("hash"), k.alias("at"))))
        twice = let(sorted_windows, lambda all_: F.filter(all_, lambda w, k: (
            (k > 0) & (F.get(all_, k - 1)["hash"] == w["hash"])) | F.coalesce(
                F.get(all_, k + 1)["hash"] == w["hash"], F.lit(False))))
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda w: w["at"])),
            F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda seen, at: F.struct((seen["n"] + F.least(F.lit(3), at - seen["last"])).alias("n"), at.alias("last")),
            lambda seen: seen["n"])

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda k: F.xxhash64(
        F.get(words, k), F.get(words, k + 1), F.get(words, k + 2)))
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(let(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))).cast("long")


def measure(docs: DataFrame, repeats: bool = True, carry: Sequence[str] = ()) -> DataFrame:
    """doc_id, text and the base measures of every text; a null text has no words.

    Without ``repeats``, the costliest one is left out.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^ \t\n\x0B\f\r]"))
    of_words = ["n_words", "word_chars"] + ["n_repeat_words"] * repeats
    found = docs.select("doc_id", "text", *carry, let(words_of(text), lambda w: F.struct(*(x.alias(name) for name, x in zip(
        of_words, (F.size(w).cast("long"), F.length(F.array_join(w, "")).cast("long"), repeated_words(w)))))
        ).alias("of_words"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    return found.select("doc_id", "text", *carry, *(f"of_words.{x}" for x in of_words), "n_symbols", "n_dup_lines")


def default_rules() -> dict[str, Column]:
    """What rejects a text, by name, over the columns of ``measure``; none is ever null."""
    text = F.coalesce("text", F.lit(""))
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    lines = F.split(text, "\n", -1)
    return {
        "symbols": F.col("n_symbols") * 10 > F.col("n_words"),
        "word_length": (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words")),
        "repeated_lines": F.col("n_dup_lines") * 10 > F.size(lines) * 3,
        "few_letters": letters * 10 < F.col("word_chars") * 6,
        "bullets": F.size(F.filter(lines, lambda x: F.ltrim(x).rlike("^[-*•]"))) * 10 > F.size(lines) * 9,
        "cut_off_lines": F.size(F.filter(lines, lambda x: F.rtrim(x).rlike(r"(\.\.\.|…)$"))) * 10 > F.size(lines) * 3,
    }


def order_rules(docs: DataFrame, rules: Mapping[str, Column]) -> list[str]:
    """Names by estimated rejection per second, best first; ties by name.

    A sample of bounded size serves for the estimate alone; only its texts are measured.
    """
    sample = measure(docs.select("doc_id", "text").sample(SAMPLE_SHARE, seed=5).limit(SAMPLE_ROWS), repeats=False).persist()
    try:
        total = sample.count()
        # The copies differ in a column that the count reads, so that each is judged.
        copies = sample.repartition(sample.sparkSession.sparkContext.defaultParallelism).withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.lit(TIMES))))

        def seconds(rejects: Column) -> tuple[float, int]:
            began = time.perf_counter()
            rejected = copies.agg(F.sum(F.when(rejects, F.col("copy")))).first()[0] or 0
            return time.perf_counter() - began, rejected * 2 // (TIMES * (TIMES + 1))

        seconds(F.lit(True))
        start, _ = seconds(F.lit(True))
        gain = {}
        for name, rejects in rules.items():
            spent, rejected = seconds(rejects)
            gain[name] = (rejected + 0.5) / (total + 1) / max(spent - start, start / 100)
        return sorted(rules, key=lambda name: (-gain[name], name))
    finally:
        sample.unpersist()


def judge_quality(docs: DataFrame, rules: Mapping[str, Column] | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """doc_id, text, the measures, base_failed, rejected_by and kept of every row.

    ``base_failed`` marks texts of fewer than 50 words, or with over half of their words in
    repeated windows; the rules judge the others.  ``rejected_by`` names the first rule in the
    order of ``rules`` that rejects (``base`` for the former).  A null or empty text fails.  The columns named in
    ``carry`` are passed on and others ignored; repeated rows are kept.
    """
    rules = default_rules() if rules is None else rules
    rejected, reason = F.when(F.col("base_failed"), True), F.when(F.col("base_failed"), "base")
    for name in order_rules(docs, rules):
        rejected = rejected.when(rules[name], True)
    for name, rejects in rules.items():
        reason = reason.when(rejects, name)
    failed = (F.col("n_words") < FEWEST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (measure(docs, carry=carry).withColumn("base_failed", failed)
            .withColumn("kept", rejected.isNull()).withColumn("rejected_by", F.when(~F.col("kept"), reason)))
