"""What recent months will have cost once their late and corrected bookings have arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.functions.dates import month_index
from spendcast.functions.text import clean_text
from spendcast.operators.series import money_sum
from spendcast.plans.stages import SpendStages
from spendcast.schemas import MONEY

# Months after which a month's spend is taken as complete, and months held back to compare with.
MONTHS_TO_COMPLETE = 12


def spend_movements(stages: SpendStages) -> DataFrame:
    """How the known spend of every property and month moved with each month's loads.

    A version of a booking line adds its amount in the month of its load and takes it away in
    that of the next version's. Adding up the movements until the end of any month gives the
    spend as it was known then, so the bookings are read once for all of these months.
    """
    # rows equal in entry id and load time are copies
    versions = stages.bookings.dropDuplicates(["entry_id", "loaded_at"])
    curated = SpendStages(stages.spark, stages.inputs.data_dir, bookings=versions).curated
    # only a small part of the lines has a second version
    times = F.col("times")
    replaced = (stages.bookings.groupBy("entry_id")
                .agg(F.array_sort(F.collect_set("loaded_at")).alias("times"))
                .where(F.size(times) > 1)
                .select("entry_id", F.explode(F.arrays_zip(
                    F.slice(times, 1, F.size(times) - 1).alias("loaded_at"),
                    F.slice(times, 2, F.size(times) - 1).alias("replaced_at"))).alias("v"))
                .select("entry_id", "v.loaded_at", "v.replaced_at"))
    added = F.struct(month_index("loaded_at").alias("known_month"), F.lit(1).alias("sign"))
    taken = F.when(F.col("replaced_at").isNotNull(),
                   F.struct(month_index("replaced_at").alias("known_month"), F.lit(-1).alias("sign")))
    moved = (curated.join(replaced, ["entry_id", "loaded_at"], "left")
             .select(clean_text("property_name").alias("property_name"),
                     F.last_day("booking_date").alias("booking_month"), "gross_amount",
                     F.inline(F.array_compact(F.array(added, taken)))))
    return (moved.groupBy("property_name", "booking_month", "known_month")
            .agg(money_sum(F.col("gross_amount") * F.col("sign")).alias("amount"),
                 F.sum("sign").alias("rows")))


def completion_growth(movements: DataFrame, known_until: int) -> DataFrame:
    """Per age in months, the factor by which a month's known spend still grows.

    Each step from one age to the next is the median growth of the months that had made that step
    by ``known_until``; a factor is the product of the steps that remain. Both frames hold at
    most one row per month and age.
    """
    age = F.col("known_month") - month_index("booking_month")
    ages = F.explode(F.sequence(F.greatest(age, F.lit(0)), F.lit(MONTHS_TO_COMPLETE))).alias("age")
    spend = (movements.where(age <= MONTHS_TO_COMPLETE)
             .select("booking_month", "amount", ages)
             .where(month_index("booking_month") + F.col("age") <= known_until)
             .groupBy("booking_month", "age").agg(F.sum("amount").cast("double").alias("amount")))
    later = F.lead("amount").over(Window.partitionBy("booking_month").orderBy("age"))
    steps = (spend.withColumn("later", later).where((F.col("amount") > 0) & (F.col("later") > 0))
             .groupBy("age").agg(F.median(F.col("later") / F.col("amount")).alias("step")))
    return (steps.select("step", F.explode(F.sequence(F.lit(0), "age")).alias("age"))
            .groupBy("age").agg(F.product("step").alias("growth")))


def complete_recent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known, expected and final spend of every property in twelve months.

    The months end a year before the latest load, and the expectation uses only what was known
    then, so ``final_amount`` shows how good it was.
    """
    stages = SpendStages(spark, data_dir)
    newest = stages.bookings.agg(month_index(F.max("loaded_at"))).first()[0]
    known_until = (newest or 0) - MONTHS_TO_COMPLETE
    movements = stages.materialise(spend_movements(stages), "movements")
    known = F.col("known_month") <= known_until
    age = F.lit(known_until) - month_index("booking_month")
    recent = (movements.where(age.between(0, MONTHS_TO_COMPLETE - 1))
              .groupBy("property_name", "booking_month")
              .agg(money_sum(F.when(known, F.col("amount"))).alias("known_amount"),
                   money_sum("amount").alias("final_amount"),
                   F.sum(F.when(known, F.col("rows"))).alias("known_rows"))
              .where("known_rows > 0").withColumn("age", age))
    growth = F.broadcast(completion_growth(movements, known_until))
    return (recent.join(growth, "age", "left")
            .select("property_name", "booking_month", "known_amount",
                    (F.col("known_amount").cast("double") * F.coalesce("growth", F.lit(1.0)))
                    .alias("expected_amount"), F.col("final_amount").cast(MONEY)))
