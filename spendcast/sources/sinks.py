"""Writers of job outputs: Parquet tables, header CSV and text manifests.

Every writer takes an explicit save mode, so replacing and appending are both deliberate.
Writers return the table read back from storage, which cuts the lineage of what follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# CSV settings that return every value unchanged: RFC 4180 quoting, no trimming on either
# side, multi-line fields, microsecond timestamps and UTF-8 text.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_parquet(df: DataFrame, path: str, mode: str, partition_by: list[str] | None = None
                  ) -> DataFrame:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path)


# A setting that lets a task write into several partition folders at once instead of sorting its rows.
OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


# The rows of a load batch lie close together in the files, so a few full scan tasks would hold them
# all. This many scan tasks per core still give every core a part of the batch.
SCAN_TASKS = "spark.sql.files.minPartitionNum"
BATCH_TASKS_PER_CORE = 8


def write_outcomes(outcomes: DataFrame, path: str, mode: str = "error", batch: bool = False) -> None:
    """Write both outcomes of curation as one Parquet table partitioned by ``outcome``.

    Every task keeps a file of each outcome open. Its rows are then not sorted by outcome first,
    which would need memory for all of them. With ``batch`` the outcomes are those of one of many
    load batches, and more and smaller tasks scan the bookings.
    """
    spark = outcomes.sparkSession
    settings = {OPEN_WRITERS: "8"}
    if batch:
        settings[SCAN_TASKS] = str(BATCH_TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        outcomes.write.mode(mode).partitionBy("outcome").parquet(path)
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# Fields may hold line breaks, so one task reads a whole CSV file; more rows go into further files.
CSV_FILE_ROWS = 200_000


def write_csv(df: DataFrame, path: str, mode: str) -> None:
    """Write header CSV; ``mode`` is ``overwrite`` to replace earlier output."""
    df.write.mode(mode).options(**CSV_OPTIONS).option("maxRecordsPerFile", CSV_FILE_ROWS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` back with an explicit schema."""
    return spark.read.options(**CSV_OPTIONS).option("mode", "FAILFAST").schema(schema).csv(path)


def write_text_lines(df: DataFrame, column: str, path: str, mode: str) -> None:
    """Write one text line per row of a string column; an empty frame writes an empty folder."""
    df.select(column).write.mode(mode).text(path)
