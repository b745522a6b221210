"""Assign records to weighted shards by rendezvous hashing.

Every shard draws a score for every record key; the best score wins. The draws of one shard
do not depend on the other shards, so a new shard only takes records into itself, a removed
shard only gives its own away, and the others keep theirs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of each record, in proportion to the weights.

    A shard's score is ``-ln(u) / weight`` with ``u`` uniform from a hash of key and shard;
    the smallest score wins, ties go to the lower shard. Keys that are equal share a shard;
    a null key counts as a key of its own. Shards of weight 0 get nothing.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a positive weight")

    def score(shard: int, weight: float) -> Column:
        # 52 bits of the hash, moved half a step off 0 and 1 so that the logarithm is finite
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(shard), F.coalesce(F.xxhash64(key), F.lit(0))), 12)
        return F.struct((-F.ln((bits + F.lit(0.5)) / F.lit(2.0 ** 52)) / F.lit(float(weight))).alias("score"),
                        F.lit(shard).alias("shard"))

    scores = [score(i, w) for i, w in enumerate(weights) if w > 0]
    best = F.least(*scores) if len(scores) > 1 else scores[0]
    return best["shard"]
