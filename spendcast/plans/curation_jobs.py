"""Curation jobs: each reads a folder of input tables and returns its result table.

Jobs that must persist their output write it under a fresh run folder of the shared output
root (see ``spendcast.config``) and return the table read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spendcast import schemas
from spendcast.config import new_run_dir
from spendcast.functions.dates import parse_booking_date
from spendcast.functions.text import clean_text, normalise_name, strip_text
from spendcast.functions.joins import lookup_join, null_safe_on
from spendcast.operators import curate as cur
from spendcast.operators.amounts import booking_lines, double_bookings, suspect_amounts
from spendcast.operators.names import closest_names
from spendcast.plans.stages import SpendStages
from spendcast.sources import sinks
from spendcast.sources.tables import read_table

# Columns that curation hands on without using them.
CARRIED = ["category", "category_id", "stand_name", "cost_center"]


def write_curation(stages: SpendStages, out_dir: str, mode: str = "overwrite") -> tuple[str, str]:
    """Write the curated table and its quarantine from one scan of the bookings.

    Both outcomes land in one Parquet table partitioned by ``outcome``; the curated table
    is its ``outcome=curated`` folder and the quarantine its ``outcome=quarantined`` folder.
    Returns the two folders.
    """
    table = f"{out_dir}/curation"
    sinks.write_outcomes(stages.outcomes, table, mode)
    return f"{table}/outcome=curated", f"{table}/outcome=quarantined"


def read_curated(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(wide_schema()).parquet(folder).select(*schemas.CURATED_COLUMNS)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    wide = spark.read.schema(wide_schema()).parquet(folder)
    return wide.select(*[F.col(cur.RAW_PREFIX + c).alias(c) for c in schemas.RAW_BOOKING_COLUMNS],
                       "reason")


def read_outcomes(spark: SparkSession, table: str) -> DataFrame:
    """Both outcomes of a stored curation, also where one of them has no rows."""
    schema = StructType(wide_schema().fields + [StructField("outcome", StringType())])
    return spark.read.schema(schema).parquet(table)


def wide_schema() -> StructType:
    """Schema of the stored curation outcomes: curated columns, raw columns and reason."""
    fields = list(schemas.CURATED.fields)
    fields += [StructField(cur.RAW_PREFIX + f.name, f.dataType) for f in schemas.BOOKINGS.fields]
    fields.append(StructField("reason", StringType()))
    return StructType(fields)


def curate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the bookings, write the curated table and the quarantine, return the curated rows."""
    stages = SpendStages(spark, data_dir)
    curated_dir, _ = write_curation(stages, new_run_dir(spark, "curate_bookings"))
    return read_curated(spark, curated_dir)


def quarantine_rejected_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every booking line that curation drops, with its first reason."""
    stages = SpendStages(spark, data_dir)
    _, quarantine_dir = write_curation(stages, new_run_dir(spark, "quarantine"))
    return read_quarantine(spark, quarantine_dir)


def strict_curate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curation that rejects lines whose item has more than one allowed mapping."""
    stages = SpendStages(spark, data_dir, strict=True)
    curated_dir, _ = write_curation(stages, new_run_dir(spark, "strict_curate_bookings"))
    return read_curated(spark, curated_dir)


def typed_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging scan: cleaned text, corrected item names, parsed dates with a status."""
    return SpendStages(spark, data_dir).typed


def active_item_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usable item mapping, each distinct normalised mapping once."""
    return SpendStages(spark, data_dir).active_mapping


def latest_booking_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest loaded version of every booking line, raw values untouched."""
    return cur.latest_versions(read_table(spark, data_dir, "bookings"))


def ambiguous_item_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw item names with more than one allowed mapping row, and their booking rows."""
    stages = SpendStages(spark, data_dir)
    allowed = stages.allowed_mapping
    names = (allowed.groupBy("item_name")
             .agg(F.count(F.lit(1)).alias("n_mappings"),
                  F.array_sort(F.collect_set("item_name_standard")).alias("item_names_standard"))
             .where(F.col("n_mappings") > 1))
    rows = (stages.typed.where(F.col("date_status") == "ok")
            .groupBy("item_name").agg(F.count(F.lit(1)).alias("booking_rows")))
    right = rows.withColumnRenamed("item_name", "_b_item_name")
    joined = names.join(right, null_safe_on(names, right, ["item_name"], ["_b_item_name"]),
                        "left")
    return joined.select("item_name", F.col("n_mappings").cast("long"), "item_names_standard",
                         F.coalesce("booking_rows", F.lit(0)).cast("long").alias("booking_rows"))


def unmapped_item_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend of item names that no active mapping row covers."""
    stages = SpendStages(spark, data_dir)
    names = stages.active_mapping.select(F.col("item_name").alias("_map_item_name")) \
        .where(F.col("_map_item_name").isNotNull()).distinct()
    typed = stages.typed.where((F.col("date_status") == "ok") & F.col("item_name").isNotNull())
    unmapped = lookup_join(typed, names, "item_name", "_map_item_name", "left_anti",
                           stages.inputs.item_mapping.count())
    return (unmapped.groupBy("item_name")
            .agg(F.count(F.lit(1)).alias("booking_rows"),
                 F.coalesce(F.sum("gross_amount"), F.lit(0)).cast(schemas.MONEY)
                 .alias("gross_amount"),
                 F.min("booking_date").alias("first_date"),
                 F.max("booking_date").alias("last_date")))


def suggest_item_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For item names without a mapping, the nearly identical names that have one."""
    unmapped = unmapped_item_spend(spark, data_dir).select("item_name", "booking_rows", "gross_amount")
    return closest_names(unmapped, active_item_mapping(spark, data_dir)).select(
        "item_name", "suggested_name", "distance", "booking_rows", "gross_amount")


def likely_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of booking lines that were probably one purchase."""
    # stored, since the comparison reads the lines twice
    lines = latest_curated(spark, data_dir).select("entry_id", *schemas.SERIES_KEYS, "booking_date", "gross_amount")
    return double_bookings(SpendStages(spark, data_dir).materialise(lines, "latest-lines"))


def latest_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows of the latest version of every booking line, without the columns in ``CARRIED``."""
    left_out = {c: F.lit(None).cast("string") for c in CARRIED}
    latest = cur.latest_versions(read_table(spark, data_dir, "bookings").withColumns(left_out))
    return SpendStages(spark, data_dir, bookings=latest).curated


def suspect_booking_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking lines far above what their item usually costs, with the month that they distort."""
    stages = SpendStages(spark, data_dir)
    return suspect_amounts(stages.materialise(booking_lines(latest_curated(spark, data_dir)), "booking-lines"))


def curated_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated rows as header CSV (replacing the folder) and read them back."""
    stages = SpendStages(spark, data_dir)
    folder = new_run_dir(spark, "curated_csv") + "/curated_csv"
    sinks.write_csv(stages.curated, folder, mode="overwrite")
    return sinks.read_csv(spark, folder, schemas.CURATED)


def mapping_coverage_by_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per property: booked spend, spend reaching the curated table, and rejected spend."""
    stages = SpendStages(spark, data_dir)
    money = schemas.MONEY
    booked = stages.typed.select("property_name", "gross_amount", F.lit("booked").alias("_kind"))
    # Curated and rejected spend both come from the one-pass curation outcomes.
    outcomes = stages.outcomes
    accepted = F.col("outcome") == "curated"
    curated_or_rejected = outcomes.select(
        F.when(accepted, F.col("property_name"))
        .otherwise(clean_text(cur.RAW_PREFIX + "property_name")).alias("property_name"),
        F.when(accepted, F.col("gross_amount"))
        .otherwise(F.col(cur.RAW_PREFIX + "gross_amount")).alias("gross_amount"),
        F.when(accepted, F.lit("curated")).otherwise(F.lit("rejected")).alias("_kind"))
    both = booked.unionByName(curated_or_rejected)

    def part(kind):
        return F.coalesce(F.sum(F.when(F.col("_kind") == kind, F.col("gross_amount"))),
                          F.lit(0)).cast(money)

    return both.groupBy("property_name").agg(part("booked").alias("booked_amount"),
                                             part("curated").alias("curated_amount"),
                                             part("rejected").alias("rejected_amount"))


def bad_booking_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking-date texts that do not parse, with their row counts."""
    bookings = read_table(spark, data_dir, "bookings")
    text = clean_text("booking_date")
    bad = bookings.select(text.alias("booking_date_text")) \
        .where(F.col("booking_date_text").isNotNull()
               & parse_booking_date(F.col("booking_date_text")).isNull())
    return bad.groupBy("booking_date_text").agg(F.count(F.lit(1)).alias("rows"))


def item_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised item names that arrive under two or more raw spellings."""
    bookings = read_table(spark, data_dir, "bookings")
    named = bookings.select(F.col("item_name").alias("raw"),
                            normalise_name("item_name").alias("item_name")) \
        .where(F.col("item_name").isNotNull())
    return (named.groupBy("item_name")
            .agg(F.count_distinct("raw").alias("spellings"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("spellings") >= 2))


def duplicate_booking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking lines delivered more than once: exact repeats versus changed re-sends."""
    bookings = read_table(spark, data_dir, "bookings")
    amount = F.col("gross_amount")
    # one row per version first, so that the second step only counts
    versions = bookings.groupBy("entry_id", "loaded_at").agg(
        F.count(F.lit(1)).alias("rows"), F.min(amount).alias("low"), F.max(amount).alias("high"),
        F.count_if(amount.isNull()).alias("nulls"))
    low, high, nulls = F.min("low"), F.max("high"), F.sum("nulls")
    changed = (low != high) | (low.isNotNull() & (nulls > 0))
    return (versions.groupBy("entry_id")
            .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("versions"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"),
                 F.coalesce(changed, F.lit(False)).alias("amount_changed"))
            .where(F.col("rows") >= 2))


def item_transactions_lookup(spark: SparkSession, data_dir: str,
                             item_name_standard: str | None = None) -> DataFrame:
    """All curated rows of one standard item (by default the item with the most rows)."""
    stages = SpendStages(spark, data_dir)
    curated = stages.curated
    if item_name_standard is None:
        top = (curated.groupBy("item_name_standard").count()
               .orderBy(F.desc("count"), F.asc_nulls_last("item_name_standard")).limit(1)
               .collect())
        item_name_standard = top[0][0] if top else None
    wanted = F.lower(strip_text(F.lit(item_name_standard).cast("string")))
    return curated.where(F.col("item_name_standard") == wanted)
