"""Draw the documents that look most like a target text collection, by importance resampling.

Runs of one to three words fall into hash buckets. Each bucket's gain compares its share in the
target with that in the corpus, a document's weight sums the gains of its runs, and noise seeded
by its id turns the highest scores into a weighted draw without replacement. The gains are one
array of fixed size, however many different runs there are.

Ranks come from a distributed radix sort, least significant digit first. Every pass is a stable
counting sort: rows are counted per digit and block of positions, running sums give each count
its first new position, and rows keep their order within it. So no task ever holds more than a
block, whatever the scores look like, and equal scores cost nothing extra.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendcast.llm.common import bound_batches, stored

BUCKETS = 10_000
LONGEST_RUN = 3
DIGIT_BITS = 12
BLOCK_ROWS = 1 << 17
SIGN = -1 << 63
# A to Z become lower case; ASCII characters that are neither letter nor digit separate words.
TO_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def run_buckets(text: str, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words of ``text``, and the bucket of each run of one to three words."""
    words = text.encode("utf-8", "surrogatepass").translate(TO_WORDS).split(b" ")
    words = [w for w in words if w]
    # a checksum goes on from that of the run without its last word
    sums, ends, out = list(map(crc32, words)), [b" " + w for w in words], []
    for length in range(1, LONGEST_RUN + 1):
        out += sums
        sums = list(map(crc32, ends[length:], sums))
    return len(words), np.array(out, np.int64) % buckets


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all ``texts`` (column ``text``) fall into each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(run_buckets(text, buckets)[1], minlength=buckets)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    bound_batches(texts.sparkSession)
    rows = texts.where("text is not null").select("text").mapInPandas(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one per bucket
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of each bucket's smoothed share in the target over that in the corpus, rounded down."""
    size, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_corpus + size) / ((s + 1.0) * (all_target + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """A thousand times a Gumbel number that depends on the seed and the id alone, rounded down."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def counting_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """``rows`` with new positions ``at`` (from 0, gapless), ordered by ``digit`` and then by the old ones."""
    rows = rows.withColumns({"_digit": digit, "_block": F.floor(F.col("at") / BLOCK_ROWS)})
    cells = rows.groupBy("_digit", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    digits = cells.groupBy("_digit").agg(F.sum("_n").alias("_n")).select(  # at most 2**DIGIT_BITS rows
        "_digit", F.coalesce(F.sum("_n").over(before.orderBy("_digit")), F.lit(0)).alias("_first"))
    cells = cells.withColumn("_before", F.coalesce(F.sum("_n").over(before.partitionBy("_digit").orderBy("_block")), F.lit(0)))
    within = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("at")) - 1
    moved = rows.withColumn("_within", within).join(cells.drop("_n"), ["_digit", "_block"]).join(F.broadcast(digits), "_digit")
    return moved.withColumn("at", F.col("_first") + F.col("_before") + F.col("_within")).drop(
        "_digit", "_block", "_first", "_before", "_within")


def radix_sorted(rows: DataFrame, keys: list[Column]) -> DataFrame:
    """``rows`` with their place ``at`` (from 0) in the ascending order of ``keys``, 64-bit numbers without null.

    Digits that all rows share are skipped. Rows that agree on all keys keep an arbitrary order.
    Every pass is stored, so a lost executor repeats one pass at most.
    """
    rows = stored(rows.withColumn("at", F.monotonically_increasing_id()), "radix-rows")
    unsigned = [key.cast("long").bitwiseXOR(F.lit(SIGN)) for key in keys]
    ends = rows.agg(*[end(key.cast("long")) for key in keys for end in (F.min, F.max)]).first()
    passed = False
    for i in reversed(range(len(keys))):
        if ends[2 * i] is None:
            continue
        low, high = ends[2 * i] - SIGN, ends[2 * i + 1] - SIGN
        for shift in range(0, 64, DIGIT_BITS):
            if low >> shift != high >> shift or not passed:
                digit = F.shiftrightunsigned(unsigned[i], shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
                rows, passed = stored(counting_pass(rows, digit), "radix-pass"), True
    return rows


def resampled(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42, least_words: int = 20) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` per row of ``docs`` (``doc_id, text``).

    ``target`` has a column ``text``. Of the rows with at least ``least_words`` words, ``percent``
    in a hundred (rounded down) are drawn by the highest scores; they carry ranks from 1, the others
    null. Ties go to the smaller id, rows without an id last. Null and empty texts have no runs,
    weight 0 and are never drawn. Rows that repeat an id get equal noise and ranks of their own.
    An empty target or table is allowed; other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
            found = [run_buckets(text) for text in batch["text"]]
            out = pd.DataFrame({"doc_id": pd.array(ids, "Int64"), "words": [n for n, _ in found],
                                "n_features": [len(b) for _, b in found], "weight": [int(gains[b].sum()) for _, b in found]})
            yield out.assign(score=out["weight"] + [noise(i, seed) for i in ids])

    scored = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        score, "doc_id long, words long, n_features long, weight long, score long"), "resampling-scores")
    enough = F.col("words") >= least_words
    ranked = radix_sorted(scored.where(enough), [-F.col("score"), F.col("doc_id").isNull().cast("long"), F.coalesce("doc_id", F.lit(0))])
    drawn = ranked.count() * percent // 100
    rank = F.when(F.col("at") < drawn, F.col("at") + 1)
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, rank.alias("rank")).unionByName(
        scored.where(~enough).select(*columns, F.lit(None).cast("long").alias("rank")))
