"""Exact deduplication against a minimal perfect hash of all digests seen so far.

The index is split into buckets by digest. Each bucket hashes its digests to as many slots as
it has digests. A slot holds the full digest and where its winner lies, so a lookup compares
all bytes and never takes a new text for an old one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.llm.common import SPACES, stored

DIGESTS_PER_BUCKET = 50_000
LOOKUPS_PER_TASK = 200_000
INDEX_SCHEMA = "bucket long, levels array<int>, bits binary, digests binary, winners array<long>, copies array<long>"


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, points, row`` per row, ``row`` being a number of its own: SHA-256 of the text without white space, and its length in code points."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.unhex(F.sha2(F.translate(text, SPACES, ""), 256)).alias("digest"),
                       F.length(text).alias("points"), F.monotonically_increasing_id().alias("row"))


def places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """A slot candidate for each digest (rows of 32 bytes) at one level of the hash."""
    words = np.ascontiguousarray(digests).view(np.uint64)
    x = words[:, 0] ^ (words[:, 1] * np.uint64(2 * level + 1)) ^ (words[:, 2] >> np.uint64(level % 61))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return ((x ^ (x >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


def perfect_hash(digests: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Level sizes and their bits, one set bit per distinct digest.

    At each level the digests that have a place to themselves keep it; the others go on to
    the next level. A digest's slot is the number of set bits before its own.
    """
    sizes, bits, level = [], [], 0
    while len(digests):
        size = int(1.5 * len(digests)) + 1
        at = places(digests, level, size)
        taken = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        bits.append(taken)
        digests, level = digests[~taken[at]], level + 1
    return sizes, np.concatenate(bits) if bits else np.zeros(0, bool)


def slots(digests: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The slot of each digest, or -1 where no level has a bit; only members' slots are certain."""
    rank, found, start = np.cumsum(bits) - 1, np.full(len(digests), -1, np.int64), 0
    for level, size in enumerate(sizes):
        left = np.flatnonzero(found < 0)
        at = start + places(digests[left], level, size)
        hit = bits[at]
        found[left[hit]] = rank[at[hit]]
        start += size
    return found


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(map(bytes, column)), np.uint8).reshape(-1, 32)


def _bucket_index(rows: pd.DataFrame) -> pd.DataFrame:
    digests = _matrix(rows["digest"])
    sizes, bits = perfect_hash(digests)
    order = np.argsort(slots(digests, sizes, bits))
    return pd.DataFrame({
        "bucket": [rows["bucket"].iloc[0]], "levels": [sizes], "bits": [np.packbits(bits).tobytes()],
        "digests": [digests[order].tobytes()], "winners": [rows["winner"].to_numpy(object)[order].tolist()],
        "copies": [rows["copies"].to_numpy()[order].tolist()]})


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets))


def build_index(digests: DataFrame) -> tuple[DataFrame, int]:
    """Index of the distinct digests of ``doc_id, digest, points``, and its number of buckets.

    The winner among equal texts has the most code points, then the smallest id; a row with a
    null id wins only if all ids are null.
    """
    best = F.max_by("doc_id", F.struct(F.col("doc_id").isNotNull(), "points", -F.col("doc_id")))
    distinct = stored(digests.groupBy("digest").agg(best.alias("winner"), F.count(F.lit(1)).alias("copies")),
                      "dedup-distinct")
    buckets = 1 + distinct.count() // DIGESTS_PER_BUCKET
    rows = distinct.withColumn("bucket", _bucket(buckets))
    return stored(rows.groupBy("bucket").applyInPandas(_bucket_index, INDEX_SCHEMA), "dedup-index"), buckets


def _look_up(rows: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    out = rows[["doc_id", "digest", "row"]].assign(keep_id=None, copies=None)
    if len(rows) and len(index):
        entry, wanted = index.iloc[0], _matrix(rows["digest"])
        sizes = [int(s) for s in entry["levels"]]
        bits = np.unpackbits(np.frombuffer(entry["bits"], np.uint8), count=sum(sizes)).astype(bool)
        held = np.frombuffer(entry["digests"], np.uint8).reshape(-1, 32)
        slot = slots(wanted, sizes, bits)
        known = (slot >= 0) & (held[slot] == wanted).all(axis=1)
        winners, copies = np.array(entry["winners"], object), np.array(entry["copies"], object)
        out["keep_id"] = np.where(known, winners[slot], None)
        out["copies"] = np.where(known, copies[slot], None)
    return out


def look_up(digests: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """``doc_id, digest, row, keep_id, copies`` per row of ``digests``; ``copies`` is null for texts not in the index.

    A bucket with many lookups, such as that of a much copied text, is dealt over several tasks.
    """
    rows = digests.select("doc_id", "digest", "row", _bucket(buckets).alias("bucket"))
    parts = stored(rows.groupBy("bucket").agg((1 + F.floor(F.count(F.lit(1)) / LOOKUPS_PER_TASK)).alias("parts")),
                   "dedup-parts")
    dealt = rows.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts")))
    copies = parts.select("bucket", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    held = index.join(copies, "bucket")
    return dealt.groupBy("bucket", "part").cogroup(held.groupBy("bucket", "part")).applyInPandas(
        _look_up, "doc_id long, digest binary, row long, keep_id long, copies long")


def deduplicate(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Which row stays for each text: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal if they agree without ASCII white space; null counts as empty. With a
    ``history``, a text that it holds gives way to the winner there, and ``group_size`` counts
    the rows there; the remaining texts are grouped among themselves. Without one, the rows of
    ``docs`` are their own history. Of rows that repeat the
    winner's id and text one is kept, that with the most code points. Other columns are ignored; an
    empty table gives an empty result.
    """
    digests = stored(text_digests(docs), "dedup-digests")
    index, buckets = build_index(digests if history is None else text_digests(history))
    found = look_up(digests, index, buckets)
    columns = ["doc_id", "keep_id", F.col("copies").alias("group_size"), "digest", "row"]
    known = found.where("copies is not null").select(*columns)
    chosen = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    if history is not None:
        found = stored(found, "dedup-found")
        known = found.where("copies is not null").select(*columns)
        fresh = digests.join(found.where("copies is null").select("digest").distinct(), "digest", "left_semi")
        best = F.max_by("doc_id", F.struct(F.col("doc_id").isNotNull(), "points", -F.col("doc_id")))
        groups = fresh.groupBy("digest").agg(best.alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        known = known.withColumn("kept", F.lit(False)).unionByName(
            fresh.join(groups, "digest").select("doc_id", "keep_id", "group_size", "digest", "row", chosen.alias("kept")))
    else:
        known = known.withColumn("kept", chosen)
    repeats = stored(digests.groupBy("doc_id", "digest").agg(
        F.max_by("row", F.struct("points", -F.col("row"))).alias("one"), F.count(F.lit(1)).alias("n")).where("n > 1").select(
            F.col("doc_id").alias("id"), F.col("digest").alias("text"), "one"), "dedup-repeats")
    known = known.join(repeats, known["doc_id"].eqNullSafe(repeats["id"]) & (known["digest"] == repeats["text"]), "left")
    return known.select("doc_id", "keep_id", "group_size", (F.col("kept") & F.coalesce(F.col("one") == F.col("row"), F.lit(True))).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))
