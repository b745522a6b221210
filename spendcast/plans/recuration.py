"""A stored curated table that follows changes of its lookup tables.

The mapping sheet, the allow-list and the corrections decide together what becomes of each raw
item name. ``name_rules`` writes that down, one row per name, and is stored beside the curated
table. After a change, only names whose rule differs are affected, and only their bookings are
curated again.

The table is merged on read. A refresh writes the new rows of the affected names and the names
themselves, and readers skip older rows with these names. Versions become visible when they are
committed, so an interrupted refresh leaves the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spendcast import schemas
from spendcast.functions.joins import lookup_join
from spendcast.functions.text import normalise_name
from spendcast.operators import curate as cur
from spendcast.plans.curation_jobs import wide_schema
from spendcast.plans.incremental_jobs import BatchLog
from spendcast.sources import sinks

STANDARD = ["item_name_standard", "category_standard", "category_id_standard"]
RULES = "name string, corrected string, mappings array<struct<item_name_standard:string,category_standard:string,category_id_standard:string>>"
REPLACED = "outcome string, name string, version string"


def name_rules(mapping: DataFrame, categories: DataFrame, corrections: DataFrame) -> DataFrame:
    """What curation does with each normalised raw item name that a lookup table holds.

    ``corrected`` is the name after correction. ``mappings`` are its allowed standard values, sorted;
    the array is empty if all are disallowed, and null if the name has no active mapping. Names
    without a row keep their name and have no mapping.
    """
    active = cur.flag_allowed(cur.active_item_mapping(mapping), categories)
    mapped = active.groupBy(F.col("item_name").alias("mapped")).agg(F.array_sort(F.collect_set(
        F.when(F.col("allowed"), F.struct(*STANDARD)))).alias("mappings"))
    wrong = cur.correction_lookup(corrections)
    names = active.select(F.col("item_name").alias("name")).union(wrong.select("wrong_name")).distinct()
    corrected = names.join(wrong, F.col("name") == F.col("wrong_name"), "left").select(
        "name", F.when(F.col("wrong_name").isNull(), F.col("name")).otherwise(F.col("right_name")).alias("corrected"))
    return corrected.join(mapped, corrected["corrected"].eqNullSafe(mapped["mapped"]), "left").select("name", "corrected", "mappings")


def affected_names(before: DataFrame, after: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Corrected names whose curated rows may change, and the raw names of all their bookings.

    Other spellings of an affected name are affected too, since curated rows carry the corrected
    name only.
    """
    rule = F.struct("corrected", "mappings")
    both = before.select("name", rule.alias("old"), F.lit(None).alias("new")).unionByName(
        after.select("name", F.lit(None).alias("old"), rule.alias("new"))).groupBy("name").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    alone = F.struct(F.col("name").alias("corrected"), F.lit(None).cast(before.schema["mappings"].dataType).alias("mappings"))
    both = both.select("name", F.coalesce("old", alone).alias("old"), F.coalesce("new", alone).alias("new"))
    changed = both.where(~F.col("old").eqNullSafe(F.col("new")))
    corrected = changed.select("old.corrected").union(changed.select("new.corrected")).distinct()
    known = both.select("name", F.explode(F.array("old.corrected", "new.corrected")).alias("to"))
    spellings = known.join(corrected, F.col("to").eqNullSafe(F.col("corrected")), "left_semi").select("name")
    # an affected name that no lookup table holds is its own only spelling
    unlisted = corrected.join(both, F.col("corrected").eqNullSafe(F.col("name")), "left_anti").select(F.col("corrected").alias("name"))
    return corrected.withColumnRenamed("corrected", "name"), spellings.union(unlisted).distinct()


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows that ``before`` holds more often than ``after`` (``removed``) or less often (``added``).

    One row per missing or extra copy; nulls are equal to nulls.
    """
    counted = before.withColumn("n", F.lit(-1)).unionByName(after.withColumn("n", F.lit(1))).groupBy(*before.columns).agg(F.sum("n").alias("n"))
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), F.abs("n")))
    return counted.where("n != 0").withColumn("copy", copies).select(
        F.when(F.col("n") > 0, "added").otherwise("removed").alias("change"), *before.columns)


class MappedCuration:
    """The curated table and quarantine under ``state_dir``, kept in line with their lookup tables."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir
        self.log = BatchLog(spark, state_dir)

    def refresh(self, bookings: DataFrame, mapping: DataFrame, categories: DataFrame, corrections: DataFrame) -> DataFrame:
        """Bring the table in line with the lookup tables and return the rows that left or entered.

        The first call curates all ``bookings``, later ones those of affected names. These must be
        the same bookings. Without a change nothing is written.
        """
        versions = sorted(self.log.committed())
        rules = sinks.write_parquet(name_rules(mapping, categories, corrections), self._new_folder("rules"), "error")
        nothing = self.curated().limit(0)
        if not versions:
            version = self._new_version(versions)
            self._write(version, bookings, mapping, categories, corrections)
        else:
            stored = self.spark.read.schema(RULES).parquet(f"{self.state_dir}/rules-of/{versions[-1]}")
            corrected, names = affected_names(stored, rules)
            corrected = sinks.write_parquet(corrected, self._new_folder("corrected"), "error")
            names = sinks.write_parquet(names, self._new_folder("names"), "error")
            count = names.count()
            if not count:
                return row_changes(nothing, nothing)
            before = lookup_join(self.curated(), corrected, "item_name", "name", "left_semi", count)
            version = self._new_version(versions)
            named = bookings.withColumn("_booked_name", normalise_name("item_name"))
            affected = lookup_join(named, names, "_booked_name", "name", "left_semi", count).drop("_booked_name")
            self._write(version, affected, mapping, categories, corrections)
            replaced = corrected.select(F.lit("curated").alias("outcome"), "name").union(names.select(F.lit("quarantined"), "name"))
            replaced.withColumn("version", F.lit(version)).write.parquet(f"{self.state_dir}/replaced/{version}")
        rules.write.parquet(f"{self.state_dir}/rules-of/{version}")
        after = cur.curated_part(self._outcomes([version]))
        if versions:
            changes = sinks.write_parquet(row_changes(before, after), self._new_folder("changes"), "error")
        else:  # every row is new, so none needs to be compared or stored again
            changes = after.select(F.lit("added").alias("change"), "*")
        self.log.commit(version)
        return changes

    def _new_folder(self, name: str) -> str:
        return f"{self.state_dir}/{name}/{uuid.uuid4().hex}"

    @staticmethod
    def _new_version(versions: list[str]) -> str:
        """Sorts after all earlier ones, and no interrupted attempt has used it."""
        return f"{len(versions) + 1:06d}-{uuid.uuid4().hex}"

    def _write(self, version: str, bookings: DataFrame, mapping: DataFrame, categories: DataFrame, corrections: DataFrame) -> None:
        outcomes = cur.curate_with_rejects(bookings, mapping, categories, corrections)
        sinks.write_outcomes(outcomes, f"{self.state_dir}/outcomes/version={version}")

    def _outcomes(self, versions: list[str]) -> DataFrame:
        schema = StructType([*wide_schema().fields, StructField("version", StringType()), StructField("outcome", StringType())])
        if not versions:
            return self.spark.createDataFrame([], schema)
        root = f"{self.state_dir}/outcomes"
        return self.spark.read.schema(schema).option("basePath", root).parquet(*[f"{root}/version={v}" for v in versions])

    def _current(self, outcome: str, name: Column) -> DataFrame:
        """Rows of one outcome that no later version replaces; ``name`` is what its names are compared with."""
        versions = sorted(self.log.committed())
        rows = self._outcomes(versions).where(F.col("outcome") == outcome)
        if len(versions) < 2:
            return rows
        replaced = self.spark.read.schema(REPLACED).parquet(*[f"{self.state_dir}/replaced/{v}" for v in versions[1:]])
        latest = replaced.where(F.col("outcome") == outcome).groupBy(F.col("name").alias("_replaced")).agg(F.max("version").alias("_since"))
        joined = lookup_join(rows.withColumn("_name", name), latest, "_name", "_replaced", "left", replaced.count())
        return joined.where(F.col("_since").isNull() | (F.col("version") >= F.col("_since"))).select(*rows.columns)

    def curated(self) -> DataFrame:
        return cur.curated_part(self._current("curated", F.col("item_name")))

    def quarantine(self) -> DataFrame:
        return cur.quarantine_part(self._current("quarantined", normalise_name(cur.RAW_PREFIX + "item_name")))
