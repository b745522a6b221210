"""Filter documents by quality rules that run as a short-circuit cascade.

The cheap rules that reject much should run first. Each rule is timed, and its rejections are
counted, on a sample of the rows; the rules are then ordered by rejections per second and
nested so that a document stops at the first rule it breaks. The order never changes which
documents are kept.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.llm.common import SPACES, WORD, stored

SYMBOLS = "#*$%&|<>"


def measures(text: Column) -> dict[str, Column]:
    """Counts over a whole text, from its word array ``words`` and the text itself."""
    words = F.col("words")
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": F.when(F.contains(text, F.lit("\n")), F.size(lines) - F.size(F.array_distinct(lines)))
                        .otherwise(F.lit(0)).cast("long"),
    }


def repeated_words(windows: Column) -> Column:
    """Words covered by 3-word windows that occur at least twice; ``windows`` holds their hashes in order.

    Only texts with a repeated window pay for the sort that finds the places.
    """
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    pairs = F.zip_with(placed, F.slice(placed, 2, F.size(windows)), lambda x, y: F.when(
        x["h"] == y["h"], F.array(x["i"], x["i"] + 1, x["i"] + 2, y["i"], y["i"] + 1, y["i"] + 2)))
    covered = F.array_distinct(F.flatten(F.array_compact(pairs)))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(F.size(covered)).cast("long")


def _pair_hash(left: Column, right: Column) -> Column:
    return F.xxhash64(left, right)


def _from(array: str, first: int) -> Column:
    return F.slice(array, F.lit(first), F.size(array))


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with the measures of each document; null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    windows = F.when(F.size("words") < 3, F.array().cast("array<bigint>")).otherwise(
        F.slice(F.zip_with("words", F.zip_with(_from("words", 2), _from("words", 3), _pair_hash), _pair_hash),
                F.lit(1), F.size("words") - 2))
    rows = rows.withColumns({**measures(F.col("text")), "windows": windows})
    return rows.withColumn("n_repeat_words", repeated_words(F.col("windows"))).drop("words", "windows")


def default_rules() -> dict[str, Column]:
    """Reasons to reject a document, over the columns of ``measured``. Each is true for a bad document."""
    text, n = F.col("text"), F.col("n_words")
    letters = F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", ""))  # many scripts write vowels as marks
    return {
        "too few words": n < 50,
        "repeats itself": 100 * F.col("n_repeat_words") > 50 * n,
        "odd word length": (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 20 * n),
        "symbols": 10 * F.col("n_symbols") > n * 3,
        "repeated lines": 100 * F.col("n_dup_lines") > 30 * F.size(F.split(text, "\n", -1)),
        "few letters": 100 * letters < 60 * F.col("word_chars"),
    }


def rule_order(docs: DataFrame, rules: dict[str, Column], fraction: float, seed: int = 7) -> list[str]:
    """Rule names, most rejections per second on a sample of ``docs`` first.

    A rule's time includes the measures that it needs, and only those. A rule that rejects
    nothing on the sample comes last. If none rejects anything, the given order stays.
    """
    sample = measured(stored(docs.select("doc_id", "text").sample(fraction, seed=seed), "quality-sample"))
    worth = {}
    for name, rule in rules.items():
        start = time.perf_counter()
        rejected = sample.agg(F.count_if(rule)).first()[0]
        spent = max(time.perf_counter() - start, 1e-6)
        worth[name] = (rejected / spent, -spent)
    return sorted(rules, key=worth.get, reverse=True) if any(w[0] for w in worth.values()) else list(rules)


def cascade(rules: dict[str, Column], order: list[str]) -> Column:
    """True for documents that break no rule; evaluation stops at the first broken one."""
    kept = F.lit(True)
    for name in reversed(order):
        kept = F.when(F.coalesce(rules[name], F.lit(False)), F.lit(False)).otherwise(kept)
    return kept


def quality_verdicts(docs: DataFrame, rules: dict[str, Column] | None = None, fraction: float = 0.005) -> DataFrame:
    """Measures and verdict of every document: ``doc_id``, the five counts, and ``kept``.

    Null and empty texts count as no words and are rejected. Repeated rows are judged alike.
    Other columns of ``docs`` are ignored. ``fraction`` sizes the sample that only orders the
    rules.
    """
    rules = rules or default_rules()
    kept = cascade(rules, rule_order(docs, rules, fraction))
    return measured(docs).withColumn("kept", kept).drop("text")
