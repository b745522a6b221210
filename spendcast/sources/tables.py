"""Typed readers of the input tables.

Every reader applies an explicit schema, so column types never depend on what a scan
infers. Tables are Parquet by default; ``read_csv_table`` reads the spreadsheet exports the
purchasing system produces (Latin-1 text with a header line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendcast import schemas

TABLE_SCHEMAS: dict[str, StructType] = {
    "bookings": schemas.BOOKINGS,
    "item_mapping": schemas.ITEM_MAPPING,
    "categories": schemas.CATEGORIES,
    "item_corrections": schemas.ITEM_CORRECTIONS,
    "exam_train": schemas.EXAM,
    "exam_test": schemas.EXAM,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Fact tables grow with the data; the others are lookups of bounded size.
FACT_TABLES = {"bookings", "exam_train", "exam_test"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a folder of Parquet tables with its explicit schema."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    return spread(df) if name in FACT_TABLES else df


# Scans of more tasks than this are never dealt out again, however many cores there are.
SPREAD_MAX_TASKS = 16


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan of a few tasks over the cluster's cores.

    A small table stored as one or a few row groups is read by a few tasks; a round-robin
    repartition lets every core work on it. A scan that keeps more than half of the cores busy
    stays as it is, since shuffling the whole table would cost more than the idle cores. A scan
    task reads at most ``spark.sql.files.maxPartitionBytes``, so at most half of
    ``SPREAD_MAX_TASKS`` times that size is ever shuffled for this.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() <= min(parallelism, SPREAD_MAX_TASKS):
        return df.repartition(parallelism)
    return df


def read_csv_text(spark: SparkSession, path: str, headers: dict[str, str],
                  encoding: str = "ISO-8859-1", multi_line: bool = False) -> DataFrame:
    """Columns of a header CSV export as text, untrimmed.

    ``headers`` maps each result column to its header in the file, so the order of the
    columns and further ones do not matter. Files are split over tasks unless
    ``multi_line`` is set, which files with line breaks inside fields need: then one task
    reads each file, so export large tables as several files.
    """
    raw = (spark.read.option("header", True).option("encoding", encoding)
           .option("escape", '"').option("multiLine", multi_line)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    return raw.select(*[raw[f"`{header}`"].cast("string").alias(c) for c, header in headers.items()])


def read_csv_table(spark: SparkSession, path: str, schema: StructType,
                   encoding: str = "ISO-8859-1", header_names: dict[str, str] | None = None,
                   multi_line: bool = False) -> DataFrame:
    """Read a header CSV export and cast it to the columns of ``schema``.

    ``header_names`` maps a schema column to its header text in the file when they differ
    (for example ``{"gross_amount": "Gross Amount"}``). A value that does not cast is null;
    ``export_jobs.curate_exports`` reports such values instead.
    """
    headers = {f.name: (header_names or {}).get(f.name, f.name) for f in schema.fields}
    text = read_csv_text(spark, path, headers, encoding, multi_line)
    return text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


class Inputs:
    """The four curation inputs of one folder, read lazily with their schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @property
    def bookings(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "bookings")

    @property
    def item_mapping(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "item_mapping")

    @property
    def categories(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "categories")

    @property
    def item_corrections(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "item_corrections")
