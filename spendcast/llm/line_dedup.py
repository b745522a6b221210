"""Remove passages that a document shares with an earlier one, by aligning runs of words.

Runs of words are hashed from every line start, and from places between that the words
themselves decide, so that a passage has the same runs wherever it stands in a line. Such a run
is rare, and points from later documents to the first that has it, so a passage in thousands of
documents makes thousands of pairs and no more. The runs of each pair are aligned by patience
diff, and aligned runs are extended word by word and cut from the later document. What is left
of it is aligned again, which finds passages in another order. Exact copies of whole texts are
settled by their hash, so only different texts meet.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.llm.common import SPACES, WORD, bound_batches, stored

# Of so many neighbouring runs at least one is hashed.
NEIGHBOURS = 16
# An end of a passage moves by fewer words than this to the end of a line or sentence: a word
# or two beyond it are equal by chance.
CHANCE = 5
# Short texts are hashed together, up to about so many bytes.
TOGETHER = 1 << 18
# Rows of up to 16 bytes each.
BROADCAST_ROWS = 2_000_000
ODD = 0x9E3779B97F4A7C15
IS_SPACE, ENDS_SENTENCE = (np.isin(np.arange(256), list(x)) for x in (SPACES.encode(), b".!?"))


def _anchors(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Longest run of pairs, rising on both sides, of items that ``a`` and ``b`` each hold once.

    Where no common item is unique, the first of each kind counts.
    """
    once_a, once_b = Counter(a), Counter(b)
    place = {x: j for j, x in enumerate(b) if once_b[x] == 1}
    pairs = [(i, place[x]) for i, x in enumerate(a) if once_a[x] == 1 and x in place]
    if not pairs:
        first_a, first_b = ({x: i for i, x in reversed(list(enumerate(items)))} for items in (a, b))
        pairs = sorted((i, first_b[x]) for x, i in first_a.items() if x in first_b)
    tops, ends, back = [], [], []
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        back.append(ends[pile - 1] if pile else -1)
        tops[pile:pile + 1], ends[pile:pile + 1] = [j], [k]
    chain, k = [], ends[-1] if ends else -1
    while k >= 0:
        chain.append(pairs[k])
        k = back[k]
    return chain[::-1]


def patience_matches(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Aligned positions of equal items of ``a`` and ``b``, rising on both sides.

    Common ends are matched first, then unique common items split the rest into parts that are
    aligned in the same way.
    """
    matches, work = [], [(0, len(a), 0, len(b))]
    while work:
        i, i_end, j, j_end = work.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matches.append((i_end, j_end))
        anchors = [(i + x, j + y) for x, y in _anchors(a[i:i_end], b[j:j_end])]
        if anchors:
            for x, y in [*anchors, (i_end, j_end)]:  # each anchor is the head of the part after it
                work.append((i, x, j, y))
                i, j = x, y
    return sorted(matches)


@lru_cache(maxsize=4)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``ODD`` and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(count, x, np.uint64)), dtype=np.uint64)
                 for x in (ODD, pow(ODD, -1, 1 << 64)))


def piece_hashes(items: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the pieces of ``items`` from each start to its end; equal pieces have equal hashes."""
    up, down = _powers(1 << len(items).bit_length())
    total = np.append(np.uint64(0), np.cumsum(items * up[:len(items)], dtype=np.uint64))
    out = (total[ends] - total[starts]) * down[starts]
    out = (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


@dataclass
class Words:
    """Places in bytes and hashes of a text's words, where lines and sentences begin or end, and the runs to align."""

    places: np.ndarray
    hashes: np.ndarray
    breaks: np.ndarray
    starts: np.ndarray
    runs: np.ndarray


def read_words(text: bytes, least: int) -> Words:
    """The words of a UTF-8 text, and its hashed runs of ``least`` words.

    Any ``least + NEIGHBOURS - 1`` words in a row hold a run that is hashed wherever they stand.
    """
    raw = np.frombuffer(text, np.uint8)
    gap = np.concatenate(([True], IS_SPACE[raw], [True]))
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    first, last = edges[::2], edges[1::2]
    hashes = piece_hashes(raw, first, last)
    line = np.searchsorted(np.flatnonzero(raw == 10), first)
    opens = np.append(True, line[1:] != line[:-1])[:len(first)]
    breaks = np.append(opens, True)
    breaks[1:] |= ENDS_SENTENCE[raw[last - 1]]
    count = len(first) - least + 1
    if count < 1:
        return Words(first, hashes, breaks, np.zeros(0, np.int64), np.zeros(0, np.int64))
    at = np.arange(count)
    runs = piece_hashes(hashes, at, at + least)
    near = np.lib.stride_tricks.sliding_window_view(runs, min(NEIGHBOURS, count))
    chosen = opens[:count].copy()
    chosen[at[:len(near)] + near.argmin(axis=1)] = True
    return Words(first, hashes, breaks, at[chosen], runs[chosen].view(np.int64))


def hashed_runs(texts: list[bytes], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Position of the text and hash of every run that ``read_words`` finds in ``texts``."""
    owners, runs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    ends = np.cumsum([len(text) + 1 for text in texts])
    group = ends // TOGETHER
    for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(group)) + 1):
        words = read_words(b"\n".join(texts[i] for i in part), least)
        owner = np.searchsorted(ends[part] - ends[part[0]] + len(texts[part[0]]), words.places)
        inside = owner[words.starts] == owner[words.starts + least - 1]
        owners.append(part[owner[words.starts[inside]]])
        runs.append(words.runs[inside])
    return np.concatenate(owners), np.concatenate(runs)


def _equal(a: np.ndarray, b: np.ndarray) -> int:
    """Number of equal items at the start of both."""
    at, step, size = 0, 32, min(len(a), len(b))
    while at < size:
        end = min(at + step, size)
        differ = a[at:end] != b[at:end]
        if differ.any():
            return at + int(differ.argmax())
        at, step = end, 2 * step
    return size


def common_passages(later: Words, earlier: Words, least: int) -> list[tuple[int, int]]:
    """Start and end, in words of ``later``, of the passages that both hold.

    Each alignment cuts what stands in the same order in both. Then the runs outside these
    passages are aligned again, until no common run is left.
    """
    mine, other, out = later.runs.tolist(), earlier.runs.tolist(), []
    known = set(other)
    left = [i for i, run in enumerate(mine) if run in known]
    while left:
        matches, cuts = patience_matches([mine[i] for i in left], other), []
        if not matches:
            break
        for k, j in matches:
            start, place = int(later.starts[left[k]]), int(earlier.starts[j])
            if cuts and start + least <= cuts[-1][1]:
                continue
            end = start + _equal(later.hashes[start:], earlier.hashes[place:])
            start -= _equal(later.hashes[:start][::-1], earlier.hashes[:place][::-1])
            cuts.append((start, end))
            opening, closing = later.breaks[start:start + CHANCE], later.breaks[end - CHANCE + 1:end + 1][::-1]
            out.append((start + int(opening.argmax()), end - int(closing.argmax())))
        matched = {left[k] for k, _ in matches}
        begins, ends = np.array(cuts).T
        before = np.searchsorted(begins, later.starts[left], "right") - 1
        inside = (before >= 0) & (later.starts[left] + least <= np.maximum.accumulate(ends)[before])
        left = [i for i, cut in zip(left, inside) if not cut and i not in matched]
    return out


def without_words(text: str, spans: list[int]) -> tuple[str, list[int]]:
    """``text`` without the words of ``spans`` (start, end, start, end, ...), and the lines that lost words.

    Lines that lose all their words go, line end included.
    """
    left, changed, at = [], [], 0
    change = Counter(spans[::2])
    change.subtract(spans[1::2])
    depth = 0
    for place, line in enumerate(text.split("\n")):
        parts, cut, begin, end = [], False, 0, 0
        for word in re.finditer(WORD, line):
            depth += change.get(at, 0)
            at += 1
            if depth:
                if begin is not None and end:
                    parts.append(line[begin:end])
                cut, begin, end = True, None, 0
            else:
                begin, end = word.start() if begin is None else begin, word.end()
        if not cut:
            left.append(line)
            continue
        changed.append(place)
        if end:
            parts.append(line[begin:])
        if parts:
            left.append(" ".join(parts))
    return "\n".join(left), changed


def _known_small(rows: DataFrame) -> DataFrame:
    """``rows``, stored before and with few bytes each, as a broadcast if they are few enough."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def repeated_passages(docs: DataFrame, least_words: int = 30) -> DataFrame:
    """``doc_id, text_key, spans, earlier_ids`` for each text that repeats passages of earlier documents.

    ``text_key`` is the text's ``xxhash64``; ``spans`` holds starts and ends of passages in turn,
    counted in words, and is null for copies of a whole earlier text. Documents are ordered by id,
    and white space is not compared. Found are all passages of ``least_words`` words that begin a
    line in both documents, and elsewhere all that are ``NEIGHBOURS - 1`` words longer. Null texts
    and rows without an id never take part.
    """
    bound_batches(docs.sparkSession)
    texts = docs.where("doc_id is not null and text is not null").select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                batch = batch.sort_values("doc_id").drop_duplicates("text_key")
                owners, found = hashed_runs(batch["text"].tolist(), least_words)
                yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[owners], "run": found}).drop_duplicates()

    names = texts.select("doc_id", "text_key", F.length("text").alias("bytes"))
    firsts = names.groupBy("text_key", "bytes").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    copies = stored(names.join(firsts.where("first_id < last_id"), ["text_key", "bytes"]).where("doc_id > first_id").select(
        "doc_id", "text_key", F.array("first_id").alias("earlier_ids")), "passage-copies")

    held = stored(texts.mapInPandas(runs, "doc_id long, run long"), "passage-runs")
    shared = held.groupBy("run").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where(
        "first_id < last_id").drop("last_id")
    pairs = stored(held.join(shared, "run").where("doc_id > first_id").select("doc_id", "first_id").distinct().join(
        copies, "doc_id", "left_anti"), "passage-pairs")
    met = stored(pairs.select("doc_id").union(pairs.select("first_id")).distinct(), "passage-documents")
    met = stored(texts.join(_known_small(met), "doc_id", "left_semi"), "passage-texts")
    earlier = met.select(F.col("doc_id").alias("first_id"), F.col("text").alias("other"))
    both = pairs.join(met, "doc_id").join(earlier, "first_id")

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = lru_cache(maxsize=4)(read_words)  # many pairs in a row have the same earlier text
        for batch in batches:
            spans = [[x for span in common_passages(read(a, least_words), read(b, least_words), least_words) for x in span]
                     for a, b in zip(batch["text"], batch["other"])]
            out = batch[["doc_id", "text_key", "first_id"]].assign(spans=spans)
            yield out[out["spans"].map(len) > 0]

    found = both.mapInPandas(align, "doc_id long, text_key long, first_id long, spans array<int>")
    return found.groupBy("doc_id", "text_key").agg(
        F.flatten(F.collect_list("spans")).alias("spans"), F.array_sort(F.collect_set("first_id")).alias("earlier_ids")
    ).unionByName(copies.withColumn("spans", F.lit(None).cast("array<int>")))


def without_repeats(docs: DataFrame, least_words: int = 30, report: bool = True) -> DataFrame:
    """``docs`` with shared passages cut from the later documents, and what was cut.

    Adds ``removed_lines``, the places (from 0) of lines that lost all or some of their words,
    and ``earlier_ids``; both are empty for untouched documents, and replace columns of ``docs`` with
    these names. Without ``report`` the columns stay as they are. A text of which all words are
    cut becomes empty but for lines without a word. An empty table stays empty.
    """
    found = stored(repeated_passages(docs, least_words), "passage-spans")
    key = F.xxhash64("text")
    marked = _known_small(found.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).distinct())
    mark = (docs["doc_id"] == marked["id"]) & (F.xxhash64(docs["text"]) == marked["key"])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [without_words(text, spans.tolist()) for text, spans in zip(batch["text"], batch["spans"])]
            yield pd.DataFrame({"id": batch["doc_id"], "key": batch["text_key"], "left": [x for x, _ in done],
                                "removed": [x for _, x in done], "earlier": batch["earlier_ids"]})

    touched = docs.join(marked, mark, "left_semi")
    texts = touched.select("doc_id", key.alias("text_key"), "text")
    changed = texts.join(found.where("spans is not null"), ["doc_id", "text_key"]).dropDuplicates(["doc_id", "text_key"]).mapInPandas(
        cut, "id long, key long, left string, removed array<int>, earlier array<long>")
    copies = found.where("spans is null").dropDuplicates(["doc_id", "text_key"]).select(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key"), F.lit(None).cast("string").alias("left"),
        F.lit(None).cast("array<int>").alias("removed"), F.col("earlier_ids").alias("earlier"))
    changed = stored(changed.unionByName(copies), "passage-cuts")

    text, none = docs["text"], F.array()
    lines, whole = F.split(text, "\n", -1), changed["left"].isNull()
    long_enough = F.regexp_count(text, F.lit(WORD)) >= least_words

    def worded(line: Column) -> Column:
        return F.btrim(line, F.lit(SPACES)) != ""

    places = F.transform(lines, lambda line, i: F.when(worded(line), i))
    left = F.when(~whole, changed["left"]).when(long_enough, F.array_join(F.filter(lines, lambda x: ~worded(x)), "\n")).otherwise(text)
    removed = F.when(~whole, changed["removed"]).when(long_enough, F.array_compact(places)).otherwise(none)
    joined = touched.join(changed, (docs["doc_id"] == changed["id"]) & (F.xxhash64(text) == changed["key"]))
    added = {"removed_lines": removed, "earlier_ids": F.when(whole & ~long_enough, none).otherwise(changed["earlier"])} if report else {}
    columns = [c for c in docs.columns if c not in added]
    nothing = [none.cast("array<int>").alias("removed_lines"), none.cast("array<bigint>").alias("earlier_ids")] if report else []
    return docs.join(marked, mark, "left_anti").select(*columns, *nothing).unionByName(joined.select(
        *[left.alias(c) if c == "text" else docs[c] for c in columns], *[v.alias(c) for c, v in added.items()]))
