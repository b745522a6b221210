"""Join helpers: null-safe equi-join conditions and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.config import broadcast_max_rows


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str],
                 right_keys: list[str] | None = None) -> Column:
    """Equality on every key where null matches null."""
    right_keys = right_keys or keys
    cond = None
    for lk, rk in zip(keys, right_keys):
        term = left[lk].eqNullSafe(right[rk])
        cond = term if cond is None else cond & term
    return cond


def bounded_broadcast(df: DataFrame, row_bound: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when its size is proven small.

    ``row_bound`` is an upper bound of the row count (for example the row count of the raw
    table the frame derives from, which a Parquet scan answers from file footers). Without
    it the frame itself is counted. Above the limit the frame is returned unchanged and the
    planner chooses a shuffle join.
    """
    spark = df.sparkSession
    bound = row_bound if row_bound is not None else df.count()
    if bound <= broadcast_max_rows(spark):
        return F.broadcast(df)
    return df


# Rows of large tables that one task joins or sums.
TASK_ROWS = 500_000


def bounded_tasks(*tables: DataFrame) -> int:
    """A number of tasks that grows with the rows of stored tables, so that none outgrows its memory.

    Parquet tables answer the count from their footers.
    """
    least = int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, sum(t.count() for t in tables) // TASK_ROWS + 1)


def join_large(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Null-safe join of two stored tables on all of ``keys``, which stand once in the result."""
    tasks = bounded_tasks(left, right)
    # nulls within structs are equal to each other
    sides = [df.select(F.struct(*keys).alias("_key"), *[c for c in df.columns if c not in keys]).repartition(tasks, "_key")
             for df in (left, right)]
    return sides[0].join(sides[1], "_key", how).select("_key.*", "*").drop("_key")


SALTS = 32


def hot_share(spark: SparkSession) -> float:
    """Share of all rows above which a key is hot: twice an average shuffle partition, 1 % at most.

    At most half as many keys as there are shuffle partitions can be hot, which bounds the
    broadcast set of hot keys.
    """
    return min(0.01, 2 / int(spark.conf.get("spark.sql.shuffle.partitions")))


def salted_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str,
                extra: Column | None = None, salts: int = SALTS) -> DataFrame:
    """Null-safe equi-join on one key that spreads the rows of hot keys over ``salts`` tasks.

    Rows per key are counted with a map-side partial aggregation; keys above the
    ``hot_share`` of all rows are hot. A hot key's left rows get a salt from all their values, which a repeated
    task computes alike, and its right rows are repeated once per salt; other keys keep salt 0. Every left row still meets each matching right row exactly once. ``extra`` is an
    optional further join condition on left columns.
    """
    counts = left.groupBy(F.col(left_key).alias("_hk")).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_t"))
    hot = F.broadcast(counts.crossJoin(F.broadcast(total))
                      .where(F.col("_n") > F.col("_t") * hot_share(left.sparkSession))
                      .select("_hk", F.lit(True).alias("_hot")))

    tagged = left.join(hot, left[left_key].eqNullSafe(hot["_hk"]), "left").drop("_hk")
    salted_left = tagged.withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(*[tagged[c] for c in left.columns]),
                                              F.lit(salts))).otherwise(F.lit(0)).cast("int")
    ).drop("_hot")
    spread = right.join(hot, right[right_key].eqNullSafe(hot["_hk"]), "left").drop("_hk")
    salted_right = spread.withColumn(
        "_salt_r", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                             .otherwise(F.array(F.lit(0))))).drop("_hot")
    cond = salted_left[left_key].eqNullSafe(salted_right[right_key]) \
        & (salted_left["_salt"] == salted_right["_salt_r"])
    if extra is not None:
        cond = cond & extra
    return salted_left.join(salted_right, cond, how).drop("_salt", "_salt_r")


def lookup_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str,
                row_bound: int, extra: Column | None = None) -> DataFrame:
    """Join a fact table to a lookup on one null-safe key.

    The lookup is broadcast when ``row_bound`` (an upper bound of its rows) is within the
    broadcast limit; otherwise the join shuffles, with hot keys salted. A stream, whose keys
    cannot be counted ahead, then joins without salts. ``extra`` is an optional further join
    condition on left columns.
    """
    small = row_bound <= broadcast_max_rows(left.sparkSession)
    if small or left.isStreaming:
        cond = left[left_key].eqNullSafe(right[right_key])
        if extra is not None:
            cond = cond & extra
        return left.join(F.broadcast(right) if small else right, cond, how)
    return salted_join(left, right, left_key, right_key, how, extra)
