"""Quality rules as a ledger of failure bits.

Each document's measurements are taken once and every rule sets one bit when
it fails.  A policy is a named, versioned set of rules; applying one, or
asking what a rule adds to it, is bit arithmetic on the stored ledger.  All
steps are Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockline.llm.texts import read

WHITE = " \t\n\x0b\x0c\r"
WORD_GAPS = "[\\x20\\x09-\\x0D]+"

#: Rule -> failing condition on the measurements.  The position in this list is the rule's bit: only append.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_lines >= 4 and 100 * n_dup_lines > 60 * n_lines",
    "all_capitals": "all_capitals",
    "exclamation_marks": "5 * n_exclamations > n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    # tables and prices have a symbol for every other word, junk has more symbols than words
    "mostly_symbols": "n_symbols > n_words",
    # scripts without spaces between words make long runs of letters
    "run_length": "word_chars < 2 * n_words or word_chars > 20 * n_words and not wide_letters",
}

#: Policies by name and version.
POLICIES: dict[str, Sequence[str]] = {
    "base-1": ("too_few_words", "repeated_words"),
    "prose-1": ("too_few_words", "repeated_words", "many_symbols", "repeated_lines", "all_capitals", "exclamation_marks", "word_length"),
    "prose-2": ("too_few_words", "repeated_words", "mostly_symbols", "repeated_lines", "all_capitals", "exclamation_marks", "run_length"),
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeat_words(words: Column) -> Column:
    """Words lying in a three-word window that the text holds twice or more."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")))

    def covered(s: Column) -> Column:
        twice = F.filter(F.transform(s, lambda x, k: F.when(
            (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]), x["i"])), lambda i: i.isNotNull())
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda i: F.array(i, i + 1, i + 2)))))

    return F.when(F.size(words) < 4, 0).otherwise(_let(F.sort_array(windows), covered))


def measurements(text: Column) -> Column:
    """All measurements of a text in one struct; a null text counts as empty."""
    def measure(t: Column) -> Column:
        trimmed = F.btrim(t, F.lit(WHITE))
        words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_GAPS))
        lines = F.filter(F.split(t, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
        counts = _let(words, lambda w: F.struct(
            F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("c"), _repeat_words(w).alias("r")))
        return _let(counts, lambda counts: F.struct(
            counts["n"].cast("long").alias("n_words"), counts["c"].cast("long").alias("word_chars"),
            F.regexp_count(t, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            counts["r"].cast("long").alias("n_repeat_words"), F.size(lines).cast("long").alias("n_lines"),
            F.regexp_count(t, F.lit("!")).cast("long").alias("n_exclamations"),
            ((t == F.upper(t)) & (t != F.lower(t))).alias("all_capitals"),
            (F.octet_length(t) > 2 * F.length(t)).alias("wide_letters")))

    return _let(F.coalesce(text, F.lit("")), measure)


def failure_bits(rules: Mapping[str, str] = RULES) -> Column:
    """Bit k is set when rule k fails on the measurements of the row."""
    bits = [F.when(F.expr(rule), 1 << k).otherwise(0).cast("long") for k, rule in enumerate(rules.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return failures


def rule_ledger(docs: DataFrame, rules: Mapping[str, str] = RULES, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """(id, every measurement, failures): bit k of ``failures`` is set when rule k fails.

    Null texts count as empty; repeated rows give repeated results, an empty
    table an empty ledger; other columns are ignored.
    """
    measured = docs.select(F.col(id_column).alias("id"), measurements(F.col(text_column)).alias("m")).select("id", "m.*")
    return measured.withColumn("failures", failure_bits(rules)).withColumnRenamed("id", id_column)


def policy_mask(names: Sequence[str], rules: Mapping[str, str] = RULES) -> int:
    """The bits of the named rules."""
    order = list(rules)
    return sum(1 << order.index(n) for n in set(names))


def passes(mask: int, failures: str | Column = "failures") -> Column:
    """Whether a document passes the rules in ``mask``."""
    return (F.col(failures) if isinstance(failures, str) else failures).bitwiseAND(F.lit(mask)) == 0


def ablation(ledger: DataFrame, policy: Sequence[str], rules: Mapping[str, str] = RULES) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only this rule rejects.

    One row per rule: (rule, failed, failed_alone, kept, kept_without), from
    one aggregation over the distinct failure patterns.
    """
    mask = policy_mask(policy, rules)
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("f")).agg(F.count("*").alias("n"))
    order = list(rules)
    each = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << order.index(r)).cast("long").alias("bit")) for r in policy)))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    return (patterns.select("f", "n", each.alias("e")).groupBy("e.rule").agg(
        total(F.col("f").bitwiseAND(F.col("e.bit")) != 0).alias("failed"), total(F.col("f") == F.col("e.bit")).alias("failed_alone"),
        total(F.col("f") == 0).alias("kept"), total((F.col("f") == 0) | (F.col("f") == F.col("e.bit"))).alias("kept_without")))


def quality_rules_job(spark, folder):
    """Measurements, failure bits and the verdict of the prose policy for every document."""
    ledger = rule_ledger(read(spark, folder, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(policy_mask(POLICIES["base-1"]))).alias("base_failed"), passes(policy_mask(POLICIES["prose-2"])).alias("kept"),
        "failures")


def passing(docs: DataFrame, policy: Sequence[str] = POLICIES["prose-2"], rules: Mapping[str, str] = RULES) -> DataFrame:
    """The documents that pass a policy, with all their columns.

    Null texts count as empty, repeated rows pass or fail alike, an empty table stays empty.
    """
    measured = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), measurements(F.col("text")).alias("m"))
    return measured.select("row", "m.*").where(passes(policy_mask(policy, rules), failure_bits(rules))).select("row.*")
