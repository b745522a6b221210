"""The usual range of amounts per category and year, from quantile sketches that merge.

A sketch of ``SKETCH_SIZE`` holds up to that many amounts exactly. Beyond, its quantiles are off by
less than 0.002 in rank in 99 of 100 cases, also after any number of merges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.schemas import MONEY

SKETCH_SIZE = 2000
RANGE = {"low": 0.1, "middle": 0.5, "high": 0.9}
SUMMARY = "category_standard string, booking_year int, sketch binary"


def summarised(curated: DataFrame) -> DataFrame:
    """One sketch per category and year of the amounts in ``curated``; null amounts don't count."""
    cents = (F.col("gross_amount") * 100).cast("bigint")
    return (curated.where(F.col("gross_amount").isNotNull())
            .groupBy("category_standard", F.year("booking_date").alias("booking_year"))
            .agg(F.kll_sketch_agg_bigint(cents, SKETCH_SIZE).alias("sketch")))


def merged(summaries: DataFrame) -> DataFrame:
    """Several sketches of a category and year as one."""
    return summaries.groupBy("category_standard", "booking_year").agg(
        F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))


def typical_range(summaries: DataFrame) -> DataFrame:
    """Number of amounts, and the amounts below which a tenth, half and nine tenths of them lie."""
    def amount(share: float) -> Column:
        cents = F.kll_sketch_get_quantile_bigint("sketch", F.lit(share))
        return (cents.cast("decimal(20,0)") / 100).cast(MONEY)

    return summaries.select("category_standard", "booking_year", F.kll_sketch_get_n_bigint("sketch").alias("amounts"),
                            *[amount(share).alias(name) for name, share in RANGE.items()])
