"""Find all documents whose sets of word n-grams are alike, with a prefix-tree join.

A pair of sets with Jaccard similarity of at least ``t`` shares at least ``t`` of each set. So
with any common order of the n-grams, the first ``n - ceil(t n) + 1`` of each set have one in
common. Three steps narrow the documents down before sets meet:

1. n-grams in the order of their hashes: a document must share enough of its first ones;
2. what is left is ordered by frequency, rarest first: documents that share one of their first
   n-grams form a block;
3. in each block the sets lie in a prefix tree, with the most common n-grams at the root. A set
   is compared with all sets below a node at once, and leaves a subtree as soon as what remains
   cannot reach the similarity.

None of the steps loses a pair. Sets travel as packed arrays, so Spark moves few, large rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.common import bound_batches, stored
from spendcast.llm.components import connected_components

TOKENS_PER_TASK = 2_000_000
BROADCAST_ROWS = 2_000_000
BLOCK_DOCUMENTS = 4_000
TEXT_BYTES = 500_000
BASE = 0x9E3779B97F4A7C15 | 1


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers byte by byte: all first bytes, all second bytes, and so on, which compresses well."""
    return np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base % 2 ** 64, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class NgramHasher:
    """Sorted 48-bit hashes of the distinct word n-grams of texts; A to Z count as lower case."""

    def __init__(self, n: int):
        self.n, self.up, self.down = n, _powers(BASE, 0), _powers(BASE, 0)
        self.lower = np.arange(256, dtype=np.uint64) + np.uint64(1)
        self.lower[65:91] += np.uint64(32)
        self.space = np.zeros(256, bool)
        self.space[[32, *range(9, 14)]] = True
        self.places = _mix(np.arange(1, n + 2, dtype=np.uint64)) | np.uint64(1)

    def sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Texts of any length; those with fewer than ``n`` words have one n-gram, those without words none."""
        data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
        if len(self.up) < len(data):
            self.up, self.down = _powers(BASE, len(data)), _powers(pow(BASE, -1, 2 ** 64), len(data))
        blank = self.space[data]
        edge = np.flatnonzero(np.diff(np.concatenate(([True], blank)).astype(np.int8)))
        starts, ends = edge[::2], edge[1::2]
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.lower[data] * self.up[:len(data)], dtype=np.uint64)))
        words = _mix((total[ends] - total[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))
        grams = np.zeros(max(len(words) - self.n + 1, 0), np.uint64)
        for i in range(self.n):
            grams += words[i:len(grams) + i] * self.places[i]
        grams = _mix(grams) >> np.uint64(16)
        borders = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
        out = []
        for first, last in zip(borders, borders[1:]):
            if 0 < last - first < self.n:
                terms = np.append(words[first:last] * self.places[:last - first], self.places[last - first] ^ self.places[-1])
                out.append(_mix(terms.sum(dtype=np.uint64, keepdims=True)) >> np.uint64(16))
            else:
                out.append(np.unique(grams[first:max(last - self.n + 1, first)]))
        return out


def ngram_sets(docs: DataFrame, n: int) -> DataFrame:
    """``ref, doc_id, size, sum_a, sum_b, grams`` per row; ``ref`` numbers the rows, the sums identify the set.

    Of equal sets within a batch only the first carries its n-grams.
    """
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, row, seen = NgramHasher(n), TaskContext.get().partitionId() << 40, set()
        for batch in batches:
            texts, out, at = [t.encode("utf-8", "surrogatepass") for t in batch["text"]], [], 0
            while at < len(texts):
                end, size = at, 0
                while end < len(texts) and (end == at or size + len(texts[end]) < TEXT_BYTES):
                    size, end = size + len(texts[end]), end + 1
                for grams in hasher.sets(texts[at:end]):
                    key = (len(grams), int(grams.sum(dtype=np.uint64).astype(np.int64)),
                           int(_mix(grams).sum(dtype=np.uint64).astype(np.int64)))
                    out.append((row, *key, None if key in seen or not key[0] else pack(grams)))
                    seen.add(key)
                    row += 1
                at = end
            seen.clear()
            yield pd.DataFrame(out, columns=["ref", "size", "sum_a", "sum_b", "grams"]).assign(doc_id=batch["doc_id"].astype("Int64").values)

    bound_batches(docs.sparkSession)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        build, "ref long, size long, sum_a long, sum_b long, grams binary, doc_id long")


def by_gram(sets: DataFrame, tasks: int, first: str | None = None) -> DataFrame:
    """Deal the n-grams of ``sets`` (``ref, grams``) out by value: ``task, grams, refs``.

    With ``first``, only that many n-grams of each row take part.
    """
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams = [unpack(g) for g in batch["grams"]]
            if first:
                grams = [g[:k] for g, k in zip(grams, batch[first])]
            if not grams:
                continue
            refs = np.repeat(batch["ref"].to_numpy().astype(np.uint64), [len(g) for g in grams])
            grams = np.concatenate(grams)
            task = (_mix(grams) % np.uint64(tasks)).astype(np.int64)
            order = np.lexsort((grams, task))
            ends = np.cumsum(np.bincount(task, minlength=tasks))
            yield pd.DataFrame([(i, pack(grams[o]), pack(refs[o])) for i, o in enumerate(np.split(order, ends[:-1])) if len(o)],
                               columns=["task", "grams", "refs"])

    return sets.mapInPandas(deal, "task long, grams binary, refs binary")


def _shared_grams(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """N-grams that several documents hold, their documents, frequencies and first documents, sorted by n-gram."""
    grams = np.concatenate([unpack(g) for g in rows["grams"]])
    refs = np.concatenate([unpack(r) for r in rows["refs"]])
    order = np.lexsort((refs, grams))
    grams, refs = grams[order], refs[order]
    starts = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    counts = np.diff(np.append(starts, len(grams)))
    many = np.repeat(counts > 1, counts)
    return grams[many], refs[many], np.repeat(counts, counts)[many], np.repeat(refs[starts], counts)[many]


def shared_by_document(dealt: DataFrame, tasks: int) -> DataFrame:
    """``ref, shared, grams``: the n-grams that other documents also hold, rarest first, and their number.

    Each task answers each other task in one row, so the rows do not grow with the documents.
    """
    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        grams, refs, counts, _ = _shared_grams(rows)
        task = (_mix(refs) % np.uint64(tasks)).astype(np.int64)
        order = np.argsort(task, kind="stable")
        ends = np.cumsum(np.bincount(task, minlength=tasks))
        return pd.DataFrame([(i, pack(refs[o]), pack(grams[o]), pack(counts[o]))
                             for i, o in enumerate(np.split(order, ends[:-1])) if len(o)],
                            columns=["task", "refs", "grams", "counts"])

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        refs, grams, counts = (np.concatenate([unpack(x) for x in rows[c]]) for c in ("refs", "grams", "counts"))
        order = np.lexsort((grams, counts, refs))
        owners, starts = np.unique(refs[order], return_index=True)
        return pd.DataFrame([(int(ref), len(o), pack(grams[o])) for ref, o in zip(owners, np.split(order, starts[1:]))],
                            columns=["ref", "shared", "grams"])

    answers = dealt.groupBy("task").applyInPandas(answer, "task long, refs binary, grams binary, counts binary")
    return answers.groupBy("task").applyInPandas(gather, "ref long, shared long, grams binary")


def _first_holders(rows: pd.DataFrame) -> pd.DataFrame:
    _, refs, _, first = _shared_grams(rows)
    pairs = np.unique(np.stack([refs, first], 1)[refs != first], axis=0).astype(np.int64)
    return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})


class PrefixTree:
    """Sets as paths of n-gram numbers; a node holds the run of numbers that all sets below it share.

    A node also knows the sizes of these sets and whether they are all linked: then ``group`` is
    one of them, and -1 otherwise. Sets linked only later may leave a -1 behind, which costs
    time but no link.
    """

    def __init__(self):
        self.root = self._node(np.zeros(0, np.int64))

    @staticmethod
    def _node(run: np.ndarray) -> dict:
        return {"run": run, "next": {}, "sets": [], "low": math.inf, "high": 0, "group": None}

    def add(self, path: np.ndarray, size: int, number: int, root_of) -> None:
        node, at = self.root, 0
        while True:
            node["low"], node["high"] = min(node["low"], size), max(node["high"], size)
            if node["group"] is None:
                node["group"] = number
            elif node["group"] >= 0 and root_of(node["group"]) != root_of(number):
                node["group"] = -1
            if at == len(path):
                node["sets"].append((number, size))
                return
            child = node["next"].get(path[at])
            if child is None:
                child = node["next"][path[at]] = self._node(path[at:])
            else:
                run, rest = child["run"], path[at:at + len(child["run"])]
                same = run[:len(rest)] == rest
                agree = len(rest) if same.all() else int(same.argmin())
                if agree < len(run):  # split the run where the paths part
                    upper = self._node(run[:agree])
                    upper["low"], upper["high"], upper["group"] = child["low"], child["high"], child["group"]
                    upper["next"][run[agree]] = child
                    child["run"] = run[agree:]
                    node["next"][path[at]] = child = upper
            at += len(child["run"])
            node = child

    def link(self, path: np.ndarray, size: int, number: int, held: np.ndarray, t: float, root_of, join) -> None:
        """Join ``number`` with each group that holds a set of similarity ``t``; ``held`` marks the n-grams of ``path``."""
        work = [(self.root, 0, 0)]
        while work:
            node, shared, passed = work.pop()
            if node["low"] * t > size or node["high"] < size * t:
                continue
            if node["group"] is None or node["group"] >= 0 and root_of(node["group"]) == root_of(number):
                continue
            run = node["run"]
            if len(run):
                shared += int(np.count_nonzero(held[run]))
                # numbers rise along a path, so what the set has up to here is passed for good
                passed = int(np.searchsorted(path, run[-1], "right"))
            smallest = max(node["low"], size * t)
            if (1 + t) * (shared + len(path) - passed) < t * (size + smallest) - 1e-9:
                continue
            for other, other_size in node["sets"]:
                if (1 + t) * shared >= t * (size + other_size) - 1e-9:
                    join(number, other)
            work.extend((child, shared, passed) for child in node["next"].values())


def join_block(paths: list[np.ndarray], sizes: list[int], t: float) -> list[int]:
    """For each set the smallest position that it is linked with, directly or through others.

    ``paths`` hold the n-grams that several sets share, ``sizes`` count all n-grams of a set.
    """
    grams, numbers, counts = np.unique(np.concatenate(paths), return_inverse=True, return_counts=True)
    rank = np.empty(len(grams), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(grams))
    parts = np.split(rank[numbers], np.cumsum([len(p) for p in paths])[:-1])
    parent, held, tree = list(range(len(paths))), np.zeros(len(grams), bool), PrefixTree()

    def root_of(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def join(x: int, y: int) -> None:
        x, y = root_of(x), root_of(y)
        parent[max(x, y)] = min(x, y)

    for number, (part, size) in enumerate(zip(parts, sizes)):
        path = np.sort(part)
        held[path] = True
        tree.link(path, size, number, held, t, root_of, join)
        held[path] = False
        tree.add(path, size, number, root_of)
    return [root_of(x) for x in range(len(paths))]


def similar_documents(docs: DataFrame, n: int = 5, t: float = 0.75) -> DataFrame:
    """``doc_id, n_shingles, component`` per row; rows with the same component are linked.

    Two documents link if the Jaccard similarity of their sets of word ``n``-grams is at least
    ``t``; links chain. A text with fewer words is one n-gram. Null texts and texts without
    words have no n-gram and no link. Rows with equal sets link, repeated ids included. The
    component is the smallest row number in it, which carries no meaning of its own.
    """
    spark = docs.sparkSession
    sets = stored(ngram_sets(docs, n), "ngram-sets")
    total = sets.agg(F.sum("size")).first()[0] or 0
    tasks = 1 + total // TOKENS_PER_TASK

    # 1. of its first n-grams by hash, a document must share a fifth of what any partner demands
    least = F.ceil(F.col("size") * t - 1e-9)
    carried = sets.where("grams is not null")
    first = carried.select("ref", "grams", (F.col("size") - least + 1 + F.floor(F.col("size") * 0.2)).alias("first"))
    shared = shared_by_document(by_gram(first, tasks, "first"), tasks).select("ref", "shared")
    hopeful = carried.drop("grams").join(shared, "ref").where(F.col("shared") >= 1 + F.floor(F.col("size") * t * 0.2 - 1e-9))
    chosen = stored(hopeful.groupBy("size", "sum_a", "sum_b").agg(F.min("ref").alias("ref")).select("ref"), "ngram-hopeful")
    if chosen.count() <= BROADCAST_ROWS:
        chosen = F.broadcast(chosen)
    left = stored(carried.select("ref", "size", "grams").join(chosen, "ref", "left_semi"), "ngram-left")

    # 2. frequencies among these, then blocks of documents that share one of their rarest n-grams
    rare = F.col("shared") - F.ceil(F.col("size") * t - 1e-9) + 1
    ordered = stored(shared_by_document(by_gram(left, tasks), tasks).join(left.select("ref", "size"), "ref").select(
        "ref", "size", rare.alias("rare"), "grams").where("rare > 0"), "ngram-ordered")
    holders = by_gram(ordered.select("ref", "grams", "rare"), tasks, "rare").groupBy("task").applyInPandas(_first_holders, "a long, b long")
    blocks = stored(connected_components(holders), "ngram-blocks")

    # 3. large blocks are cut into parts, and every two parts meet
    parts = blocks.groupBy("component").agg(F.ceil(F.count(F.lit(1)) * 2 / BLOCK_DOCUMENTS).alias("parts"))
    members = blocks.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    meetings = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least(other, F.col("part")).alias("low"), F.greatest(other, F.col("part")).alias("high")))
    dealt = members.select(F.col("node").alias("ref"), "component", F.explode(meetings).alias("meeting")).join(ordered, "ref")

    def join_sets(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "ref"])
        refs = rows["ref"].to_numpy()
        roots = join_block([unpack(g) for g in rows["grams"]], rows["size"].tolist(), t)
        return pd.DataFrame({"a": refs, "b": refs[roots]})

    links = dealt.groupBy("component", "meeting").applyInPandas(join_sets, "a long, b long")
    found = connected_components(links)

    # equal sets share the component of the one that took part
    same = ["size", "sum_a", "sum_b"]
    groups = sets.where("size > 0").groupBy(*same).agg(F.min("ref").alias("own"))
    joined = sets.where("size > 0").select("ref", *same).join(found, F.col("ref") == F.col("node")).groupBy(*same).agg(F.min("component").alias("linked"))
    groups = stored(groups.join(joined, same, "left").select(*same, F.coalesce("linked", "own").alias("component")), "ngram-groups")
    return sets.drop("grams").join(groups, same, "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "ref").alias("component"))
