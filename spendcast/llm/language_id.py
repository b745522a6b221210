"""Tell a text's language by cross-parsing it with labelled text of each language.

A suffix automaton of a language's sample accepts exactly the sample's substrings. Reading a
text with it, always taking the longest match, cuts the text into phrases. The language whose
sample needs the fewest phrases per character knows the text best.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendcast.llm.common import bound_batches

UNKNOWN = "und"
# Symbols of a text: 0 is anything between words, 1 to 61 the common letters of the samples,
# 62 other letters, and 63 fills short rows.
SYMBOLS, OTHER, FILL = 64, 62, 63
# Texts are read in pieces of this many symbols, many pieces side by side.
PIECE, TOGETHER = 512, 2048


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts the substrings of ``symbols``; state 0 is the start."""
    moves, links, lengths, last = [{}], [-1], [0], 0
    for c in symbols:
        state = len(moves)
        moves.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        at, last = last, state
        while at >= 0 and c not in moves[at]:
            moves[at][c] = state
            at = links[at]
        if at < 0:
            continue
        target = moves[at][c]
        if lengths[target] != lengths[at] + 1:
            # the shorter suffixes get a state of their own
            moves.append(dict(moves[target]))
            links.append(links[target])
            lengths.append(lengths[at] + 1)
            links[target] = copy = len(moves) - 1
            while at >= 0 and moves[at].get(c) == target:
                moves[at][c] = copy
                at = links[at]
            target = copy
        links[state] = target
    return moves


def phrase_table(moves: list[dict[int, int]], first: int) -> np.ndarray:
    """Next state times ``SYMBOLS`` plus the number of phrases that the step ends; states count from ``first``."""
    start = np.full(SYMBOLS, first * SYMBOLS, np.int32)
    for c, state in moves[0].items():
        start[c] = (first + state) * SYMBOLS
    known = start != first * SYMBOLS
    table = np.tile(np.where(known, start + 1, start + 2), (len(moves), 1))
    table[0] = np.where(known, start, start + 1)
    for state, step in enumerate(moves):
        for c, target in step.items():
            table[state, c] = (first + target) * SYMBOLS
    table[:, FILL] = (first + np.arange(len(moves))) * SYMBOLS
    return table


@dataclass
class LanguageModel:
    """Languages, the symbol of every code point, and the phrase tables of all languages below each other."""

    languages: list[str]
    alphabet: np.ndarray
    table: np.ndarray
    starts: np.ndarray

    def symbols(self, text: str) -> np.ndarray:
        """Lower-case letters as symbols, with one 0 for whatever lies between two words."""
        points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        out = self.alphabet[points]
        return out[(out > 0) | np.append(True, out[:-1] > 0)]

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases per symbol, one row for each text and one column for each language; no letters: nan."""
        read = [self.symbols(t) for t in texts]
        sizes = np.array([len(s) if s.any() else 0 for s in read], np.int64)
        pieces = -(-sizes // PIECE)
        owner = np.repeat(np.arange(len(texts)), pieces)
        padded = [np.append(s, np.full(-len(s) % PIECE, FILL, np.uint8)) for s, n in zip(read, sizes) if n]
        total = np.zeros((len(texts), len(self.languages)))
        if padded:
            rows = np.concatenate(padded).reshape(-1, PIECE)
            flat = self.table.ravel()
            for at in range(0, len(rows), TOGETHER):
                steps = np.ascontiguousarray(rows[at:at + TOGETHER].T).astype(np.int32)
                state = np.repeat(self.starts[:, None] * SYMBOLS, steps.shape[1], axis=1).astype(np.int32)
                count = np.ones_like(state)
                for step in steps:
                    state = flat.take(state + step)
                    count += state & 3
                    state &= ~3
                np.add.at(total, owner[at:at + TOGETHER], count.T)
        with np.errstate(invalid="ignore", divide="ignore"):
            return total / np.where(sizes, sizes, np.nan)[:, None]


def fit(labelled: DataFrame, rows_per_language: int = 60, chars_per_language: int = 24_000) -> LanguageModel | None:
    """Fit a model on ``doc_id, text, lang``; None if no row has both text and label.

    Per language it learns from ``rows_per_language`` documents, and from up to ten times as many
    while these hold fewer than ``chars_per_language`` characters. Texts over 100 bytes come first,
    then those with the lowest hash of the id. At most about ``chars_per_language`` characters
    count, shared evenly. Only texts without a letter are left out.
    """
    share = 4 * chars_per_language // rows_per_language
    order = Window.partitionBy("lang").orderBy("_short", F.xxhash64("doc_id"), "doc_id")
    before = Window.partitionBy("lang").orderBy("_rank").rowsBetween(Window.unboundedPreceding, -1)
    rows = (labelled.where("lang is not null").where(F.col("text").rlike(r"\p{L}"))
            .select("lang", "doc_id", (F.octet_length("text") <= 100).alias("_short"),
                    F.substring(F.regexp_replace("text", r"^\P{L}+", ""), 1, share).alias("text"))
            .withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= 10 * rows_per_language)
            .withColumn("_before", F.coalesce(F.sum(F.length("text")).over(before), F.lit(0)))
            .where((F.col("_rank") <= rows_per_language) | (F.col("_before") < chars_per_language))
            .orderBy("lang", "_rank").collect())
    if not rows:
        return None
    letters = Counter(c for row in rows for c in row["text"].lower() if c.isalpha())
    alphabet = np.fromiter((OTHER * chr(c).isalpha() for c in range(0x110000)), np.uint8, 0x110000)
    for i, (letter, _) in enumerate(letters.most_common(OTHER - 1)):
        alphabet[ord(letter)] = i + 1
    model = LanguageModel(sorted({row["lang"] for row in rows}), alphabet, np.zeros((0, SYMBOLS), np.int32), np.zeros(0, np.int64))
    tables, starts, first = [], [], 0
    for language in model.languages:
        texts = [row["text"] for row in rows if row["lang"] == language]
        sample = model.symbols(" ".join(t[:max(200, chars_per_language // len(texts))] for t in texts))
        moves = suffix_automaton(sample.tolist())
        tables.append(phrase_table(moves, first))
        starts.append(first)
        first += len(moves)
    model.table, model.starts = np.concatenate(tables), np.array(starts)
    return model


def predicted(docs: DataFrame, model: LanguageModel | None) -> Column:
    """Column ``struct(lang, score)`` for the ``text`` of ``docs``.

    Null texts and texts without a letter, and all texts if there is no model, get ``und`` and
    0. The score compares the best language with the second: from 0.5 for a tie, which goes to
    the first by name, towards 1. Long texts are read whole.
    """
    bound_batches(docs.sparkSession)
    parts = model and (model.languages, model.alphabet, model.table, model.starts)
    shared = docs.sparkSession.sparkContext.broadcast(parts)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value and LanguageModel(*shared.value)
        for texts in batches:
            langs, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if known is not None and len(texts):
                texts = texts.fillna("").tolist()
                for at in range(0, len(texts), 1000):
                    rates = known.phrases(texts[at:at + 1000])
                    sure = np.flatnonzero(~np.isnan(rates[:, 0]))
                    best = rates[sure].argmin(axis=1)
                    ordered = np.sort(rates[sure], axis=1)
                    langs[at + sure] = np.array(known.languages, object)[best]
                    scores[at + sure] = ordered[:, 1] / (ordered[:, 0] + ordered[:, 1]) if ordered.shape[1] > 1 else 1.0
            yield pd.DataFrame({"lang": langs, "score": scores})

    return predict(docs["text"])
