"""Near copies, importance resampling and source divergence against plain restatements.

All texts, names and identifiers here are made up for the tests.
"""

import hashlib
import math
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendcast.llm import divergence, importance, minmax_dedup
from tests.llm.test_operators import SCHEMA, WORD, odd_texts, prose

TO_LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


@pytest.fixture(scope="module")
def rows():
    """Odd rows, a group of near copies around one text, and a chain of slowly changing texts."""
    out = [(i, t, "en" if i and i % 2 else None, None if i == 8 else f"s{(i or 0) % 3}") for i, t in odd_texts()]
    base = prose(40, 120).split(" ")
    for i in range(40):
        words = list(base)
        for k in range(i % 7):
            words[(11 * i + 17 * k) % 120] = f"edit{i}x{k}"
        out.append((100 + i, " ".join(words), "xx", f"s{i % 4}"))
    for i in range(12):
        base = [*base[5:], *(f"step{i}x{k}" for k in range(5))]
        out.append((200 - i, " ".join(base), "xx", "s0"))
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, 0, 9, "d", "w", 7, "c", "b", 1, 2, "l") for r in rows], SCHEMA)


def shingles(text, n):
    words = WORD.findall((text or "").translate(TO_LOWER))
    return frozenset(tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))) if words else frozenset()


def groups_by_all_pairs(rows, n, percent):
    sets, parent = [shingles(r[1], n) for r in rows], list(range(len(rows)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                parent[root(i)] = root(j)
    ids = defaultdict(list)
    for i, r in enumerate(rows):
        ids[root(i)].append(r[0])
    return Counter((r[0], len(sets[i]), min((x for x in ids[root(i)] if x is not None), default=None)) for i, r in enumerate(rows)), len(ids)


@pytest.mark.parametrize("part", [minmax_dedup.PART_SHINGLES, 700])
def test_near_copies_equal_all_pairs(monkeypatch, docs, rows, part):
    monkeypatch.setattr(minmax_dedup, "PART_SHINGLES", part)  # the smaller one cuts blocks into parts
    found = minmax_dedup.near_copies(docs).collect()
    expected, groups = groups_by_all_pairs(rows, 2, 80)
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected
    assert sum(r.kept for r in found) == groups
    assert all(r.doc_id == r.component_id for r in found if r.kept)


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(5)
    grams = minmax_dedup._mix(rng.integers(1, 2 ** 60, 900, dtype=np.uint64)) >> np.uint64(16)
    a, b = np.unique(grams[:600]), np.unique(grams[300:])  # 300 of 900 in common
    x, y = minmax_dedup.minmax_signatures([a, b], 3000)
    assert abs((x == y).mean() - 1 / 3) < 0.03
    assert abs((x[:3000] == y[:3000]).mean() - (x[3000:] == y[3000:]).mean()) < 0.05


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(TO_LOWER))
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_resampling_equals_plain_version(spark, docs, rows):
    target = [prose(40, 30), None, "", "A b-c D"]
    found = importance.resampled(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30).collect()
    corpus, wanted = Counter(), Counter()
    for r in rows:
        corpus.update(runs(r[1])[1])
    for t in target:
        wanted.update(runs(t)[1])
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    expected, enough = [], 0
    for i, text, *_ in rows:
        words, buckets = runs(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((corpus[b] + 1) * (t_all + 10_000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append((i, len(buckets), weight, score, words >= 20))
        enough += words >= 20
    ordered = sorted((e for e in expected if e[4]), key=lambda e: (-e[3], e[0] is None, e[0] or 0))[:enough * 30 // 100]
    assert Counter(tuple(r)[:4] for r in found) == Counter(e[:4] for e in expected)
    assert [tuple(r)[:4] for r in sorted((r for r in found if r.rank), key=lambda r: r.rank)] == [e[:4] for e in ordered]
    assert sorted(r.rank for r in found if r.rank) == list(range(1, len(ordered) + 1))


@pytest.mark.parametrize("block", [importance.BLOCK_ROWS, 7])
def test_radix_sort_orders_all_64_bit_numbers(monkeypatch, spark, block):
    monkeypatch.setattr(importance, "BLOCK_ROWS", block)
    keys = [(a, b) for a in (0, -1, 1, 2 ** 62, -2 ** 63, 4096, 4095) for b in (5, -5, 2 ** 63 - 1, 5)]
    table = spark.createDataFrame(keys, "a long, b long").repartition(3)
    got = sorted(importance.radix_sorted(table, [F.col("a"), F.col("b")]).collect(), key=lambda r: r["at"])
    assert [(r.a, r.b) for r in got] == sorted(keys) and [r["at"] for r in got] == list(range(len(keys)))


def plain_audit(rows, least, top):
    docs_with, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(TO_LOWER))
        docs_with[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    out = []
    for lang, held in docs_with.items():
        kept = [w for w, n in held.items() if n >= least]

        def shares(count):
            return {w: 1 + 10 ** 9 * (count[w] + 5) // (sum(count[x] for x in kept) + 5 * len(kept)) for w in kept}

        sources = [s for x, s in counts if x == lang]
        p, q = {s: shares(counts[lang, s]) for s in sources}, shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(abs(p[s][w] - p[o][w]) for w in kept), o) for o in sources if o != s]
            terms = [(q[w] - p[s][w], w) for w in kept if counts[lang, s][w] and p[s][w] > q[w]]
            out += [(lang, s, part, item, -v, i + 1) for part, found in (("pair", pairs), ("term", terms))
                    for i, (v, item) in enumerate(sorted(found)) if part == "pair" or i < top]
    return Counter(out)


@pytest.mark.parametrize("least,words", [(3, divergence.SLICE_WORDS), (1, 900), (500, 900)])
def test_audit_equals_plain_version(monkeypatch, docs, rows, least, words):
    monkeypatch.setattr(divergence, "SLICE_WORDS", words)  # the smaller one deals the words into slices
    found = divergence.source_divergence(docs, least_docs=least, top=6).collect()
    assert Counter(map(tuple, found)) == plain_audit(rows, least, 6)


def test_shares_are_exact_for_any_count(spark):
    counts = [(n, 3 * n + 7) for n in (0, 1, 9223372031, 9223372032, 4 * 10 ** 17)]
    table = spark.createDataFrame(counts, "count long, total long")
    found = table.select("*", divergence._share(table["count"], table["total"], F.lit(11)).alias("share")).collect()
    assert {(r["count"], r["share"]) for r in found} == {(n, 1 + 10 ** 9 * (n + 5) // (total + 55)) for n, total in counts}


def test_empty_tables(docs):
    nothing = docs.where("false")
    assert minmax_dedup.near_copies(nothing).count() == 0
    assert importance.resampled(nothing, nothing).count() == 0
    assert divergence.source_divergence(nothing).count() == 0
    assert importance.resampled(docs, nothing).count() == docs.count()
