"""Helpers shared by the corpus operators: white space, stored tables and distributed numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendcast.config import new_run_dir

# ASCII white space: space and the controls from tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Send texts to Python workers in batches of about 4 MB, unless the session sets a size itself.

    Each of an executor's tasks holds a batch several times over: in the JVM, as Arrow data and
    as Python strings. The setting stays for the rest of the session.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "4m")


def free_name(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores before it as no column of ``df`` has it."""
    held = {c.lower() for c in df.columns}
    while name.lower() in held:
        name = "_" + name
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the cluster's shared folder and read it back.

    This cuts the lineage (a lost executor costs no recomputation), and joins against the
    stored table are planned with its true size.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: list[str], order: list[str], column: str,
             rows_per_block: int = 50_000) -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... without holding a group in one task.

    Rows fall into blocks by a hash of the ``order`` columns. Each block is numbered by
    itself and starts after the rows of the blocks before it. Equal rows are interchangeable,
    so a repeated task gives the same result. ``df`` is read three times; store it first if
    it is costly. Group columns must not be null.
    """
    blocks = 1 + df.count() // rows_per_block
    keys = [*group, "_block"]
    spread = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = spread.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).select(
        *keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return (spread.withColumn("_within", within).join(starts, keys)
            .withColumn(column, F.col("_first") + F.col("_within"))
            .drop("_block", "_first", "_within"))
