"""Find near copies by min-max hashing: both ends of each permutation go into the signature.

A permutation orders the shingles of a set. Two sets agree on the first shingle with a chance
that equals their Jaccard similarity, and on the last one likewise, so keeping both halves the
hash evaluations for a signature of a given length. The two ends of a pair of sets rarely agree
by the same luck, which makes the estimate vary less than that of separate permutations.

Runs of ``ROWS`` signature values form bands. Sets that agree on a band are candidates, candidates
chain into blocks, and links within a block are confirmed on the full sets. The most typical set
of a block is compared with all others first. In a group of near copies it settles nearly all of
them, and only the rest is compared with everything, so work follows the size of the group and
not its square. Blocks of any size are cut into parts of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendcast.llm.common import stored
from spendcast.llm.components import connected_components
from spendcast.llm.ngram_join import _mix, ngram_sets, unpack

# 20 bands of minima and 20 of maxima. A pair of sets at 80 % similarity shares none of them
# with a chance of (1 - 0.8**6)**40, about 5 in a million.
ROWS = 6
PERMUTATIONS = 120
# Shingles that are compared at once, in a task that holds part of a large block.
PART_SHINGLES = 1_000_000
LEADERS = 8
BROADCAST_ROWS = 2_000_000


def permutation_factors(count: int) -> np.ndarray:
    """Odd factors; multiplied by one of them modulo 2**64, hashed shingles stand in another order."""
    return _mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def minmax_signatures(sets: list[np.ndarray], permutations: int = PERMUTATIONS) -> np.ndarray:
    """One row per set (none empty): its minimum under every permutation, then its maximum."""
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    grams, out = np.concatenate(sets), np.empty((len(sets), 2 * permutations), np.uint64)
    for k, factor in enumerate(permutation_factors(permutations)):
        placed = grams * factor
        out[:, k] = np.minimum.reduceat(placed, starts)
        out[:, permutations + k] = np.maximum.reduceat(placed, starts)
    return out


def band_keys(signatures: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One key per band of ``rows`` signature values; keys of different bands never meet on purpose."""
    bands = signatures.reshape(len(signatures), -1, rows)
    keys = np.broadcast_to(np.arange(1, bands.shape[1] + 1, dtype=np.uint64), bands.shape[:2])
    for row in range(rows):
        keys = _mix(keys * np.uint64(0xD6E8FEB86659FD93) + bands[:, :, row])
    return keys.view(np.int64)


def confirmed_groups(sets: list[np.ndarray], percent: int, asks: np.ndarray | None = None) -> np.ndarray:
    """For each set the smallest position that links reach from it.

    Sets link if their Jaccard similarity is at least ``percent`` / 100. With ``asks``, only links
    of the sets marked there count. Without, all links do: the most typical set is compared with
    all others, then every set that is not yet joined with it.
    """
    sizes, groups = np.array([len(s) for s in sets]), np.arange(len(sets))
    _, grams, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    typical = np.argsort(-np.add.reduceat(counts[grams], starts) / sizes, kind="stable")
    held = np.zeros(len(counts), np.int64)
    for i in typical if asks is None else np.flatnonzero(asks):
        if asks is None and i != typical[0] and groups[i] == groups[typical[0]]:
            continue
        mine = grams[starts[i]:starts[i] + sizes[i]]
        held[mine] = 1
        shared = np.add.reduceat(held[grams], starts)
        held[mine] = 0
        linked = np.unique(groups[100 * shared >= percent * (sizes + sizes[i] - shared)])
        if len(linked) > 1:
            groups[np.isin(groups, linked)] = linked[0]
    return groups


def _candidates(sets: DataFrame) -> DataFrame:
    """``ref, first, weight`` for sets that share bands: the first set of a band, and how full their bands are."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams = [unpack(g) for g in batch["grams"]]
            for part in np.split(np.arange(len(grams)), np.flatnonzero(np.diff(np.cumsum([len(g) for g in grams]) // 200_000)) + 1):
                if len(part):
                    keys = band_keys(minmax_signatures([grams[i] for i in part]))
                    yield pd.DataFrame({"ref": batch["ref"].to_numpy()[part], "keys": list(keys)})

    same = ["size", "sum_a", "sum_b"]
    carried = sets.where("grams is not null")
    chosen = carried.groupBy(*same).agg(F.min("ref").alias("ref")).select("ref")
    signed = carried.select("ref", "grams").mapInPandas(sign, "ref long, keys array<long>").join(chosen, "ref", "left_semi")
    bands = stored(signed, "minmax-signatures").select("ref", F.explode("keys").alias("key"))
    shared = bands.groupBy("key").agg(F.min("ref").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return stored(bands.join(shared, "key").groupBy("ref", "first").agg(F.sum("n").alias("weight")), "minmax-candidates")


def _links(rows: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` within each ``block, meeting`` of ``ref, grams, asks``; null ``asks`` compares all."""
    def confirm(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["ref", "asks"], ascending=[True, False]).drop_duplicates("ref")
        asks = None if part["asks"].isna().all() else part["asks"].to_numpy(bool)
        groups = confirmed_groups([unpack(g) for g in part["grams"]], percent, asks)
        refs = part["ref"].to_numpy()
        return pd.DataFrame({"block": part["block"].to_numpy(), "a": refs, "b": refs[groups]})[groups != np.arange(len(refs))]

    return rows.select("block", "meeting", "ref", "grams", "asks").groupBy("block", "meeting").applyInPandas(
        confirm, "block long, a long, b long")


def _parts(total: str) -> F.Column:
    return F.ceil(F.col(total) / PART_SHINGLES)


def _every_part(rows: DataFrame, total: str, asks: bool, meeting: str) -> DataFrame:
    """``rows`` once for each part of a block; ``meeting`` names the meeting from the part ``p``."""
    parts = F.explode(F.sequence(F.lit(0).cast("bigint"), _parts(total) - 1))
    return rows.withColumn("p", parts).select("block", "ref", "grams", F.lit(asks).alias("asks"), F.expr(meeting).alias("meeting"))


def _large_block_links(members: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` in blocks too large for one task, from ``block, total, ref, size, weight, grams``.

    The sets with the fullest bands ask all parts of their block. The sets that this does not
    join with most of the block then ask all parts too.
    """
    members = members.withColumn("part", F.pmod(F.xxhash64("ref"), _parts("total")))
    fullest = F.row_number().over(Window.partitionBy("block").orderBy(F.desc("weight"), "ref"))
    leaders = members.select("block", "ref", "weight").withColumn("at", fullest).where(F.col("at") <= LEADERS).select("block", "ref")
    asked = members.select("block", "ref", "grams", F.lit(False).alias("asks"), F.col("part").alias("meeting"))
    asking = _every_part(members.join(leaders, ["block", "ref"], "left_semi"), "total", True, "p")
    first = stored(_links(asked.unionByName(asking), percent), "minmax-first-links")

    joined = members.select("block", "ref").join(connected_components(first.select("a", "b")), F.col("ref") == F.col("node"))
    most = joined.groupBy("block", "component").count().groupBy("block").agg(F.max_by("component", "count").alias("component"))
    settled = stored(joined.join(most, ["block", "component"], "left_semi").select("ref"), "minmax-settled")
    rest = members.join(settled, "ref", "left_anti")
    size = rest.groupBy("block").agg(F.sum("size").alias("left"))
    rest = rest.join(size, "block").withColumn("own", F.pmod(F.xxhash64("ref"), _parts("left")))
    asking = _every_part(rest, "total", True, "own * ceil(total / %d) + p" % PART_SHINGLES)
    asked = _every_part(members.join(size, "block"), "left", False, "p * ceil(total / %d) + part" % PART_SHINGLES)
    return first.select("a", "b").unionByName(_links(asked.unionByName(asking), percent).select("a", "b"))


def near_copies(docs: DataFrame, n: int = 2, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` per row of ``docs`` (``doc_id, text``).

    Rows link if the Jaccard similarity of their sets of word ``n``-grams is at least ``percent``
    / 100; links chain, and ``component_id`` is the smallest id that they reach. One row of each
    group is kept, that with this id. A text with fewer than ``n`` words is one n-gram. Null texts
    and texts without words have none and no link. Rows that repeat an id count as copies like any
    others, and rows without an id are kept only if their group has no id. Other columns are
    ignored; an empty table gives an empty result.
    """
    same = ["size", "sum_a", "sum_b"]
    sets = stored(ngram_sets(docs, n), "minmax-sets")
    pairs = _candidates(sets)
    blocks = connected_components(pairs.select(F.col("ref").alias("a"), F.col("first").alias("b"))).select(
        F.col("node").alias("ref"), F.col("component").alias("block"))
    weights = stored(pairs.groupBy("ref").agg(F.sum("weight").alias("weight")).join(blocks, "ref"), "minmax-blocks")
    if weights.count() <= BROADCAST_ROWS:
        weights = F.broadcast(weights)
    members = stored(sets.select("ref", "size", "grams").join(weights, "ref"), "minmax-members")
    totals = members.groupBy("block").agg(F.sum("size").alias("total"))
    members = members.join(totals, "block")
    small = members.where(F.col("total") <= PART_SHINGLES).select(
        "block", "ref", "grams", F.lit(None).cast("boolean").alias("asks"), F.lit(0).cast("bigint").alias("meeting"))
    links = _links(small, percent).select("a", "b")
    large = members.where(F.col("total") > PART_SHINGLES)
    if totals.where(F.col("total") > PART_SHINGLES).limit(1).count():
        links = links.unionByName(_large_block_links(large, percent))
    found = connected_components(links)

    # equal sets share the component of the one that took part
    winner = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "ref")
    groups = sets.where("size > 0").groupBy(*same).agg(F.min("ref").alias("own"), F.min(winner).alias("winner"))
    groups = groups.join(found, F.col("own") == F.col("node"), "left").select(*same, "winner", F.coalesce("component", "own").alias("component"))
    groups = stored(groups, "minmax-groups")
    best = groups.groupBy("component").agg(F.min("winner").alias("best"))
    groups = groups.join(best, "component").select(*same, "best")
    return sets.drop("grams").join(groups, same, "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("best").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("component_id"),
        F.coalesce(F.col("best.ref") == F.col("ref"), F.lit(True)).alias("kept"))
