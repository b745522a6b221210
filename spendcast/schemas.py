"""Explicit schemas of the input tables and of the curated table."""

from pyspark.sql.types import (
    DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)

BOOKINGS = StructType([
    StructField("entry_id", LongType()),
    StructField("booking_date", StringType()),
    StructField("gross_amount", MONEY),
    StructField("category", StringType()),
    StructField("category_id", StringType()),
    StructField("property_name", StringType()),
    StructField("item_name", StringType()),
    StructField("stand_name", StringType()),
    StructField("cost_center_name", StringType()),
    StructField("cost_center", StringType()),
    StructField("loaded_at", TimestampNTZType()),
])

# Free-text columns of a booking line; all of them are trimmed and null-tokened.
BOOKING_TEXT_COLUMNS = ["category", "category_id", "property_name", "item_name", "stand_name",
                        "cost_center_name", "cost_center"]

ITEM_MAPPING = StructType([
    StructField("item_name", StringType()),
    StructField("item_name_standard", StringType()),
    StructField("category_standard", StringType()),
    StructField("category_id_standard", StringType()),
    StructField("remove_flag", StringType()),
])

CATEGORIES = StructType([
    StructField("category", StringType()),
    StructField("category_id", StringType()),
])

ITEM_CORRECTIONS = StructType([
    StructField("wrong_name", StringType()),
    StructField("right_name", StringType()),
])

EXAM = StructType([
    StructField("student_id", LongType()),
    StructField("gender", StringType()),
    StructField("race_ethnicity", StringType()),
    StructField("parental_level_of_education", StringType()),
    StructField("lunch", StringType()),
    StructField("test_preparation_course", StringType()),
    StructField("reading_score", IntegerType()),
    StructField("writing_score", IntegerType()),
    StructField("math_score", IntegerType()),
])

CURATED = StructType([
    StructField("entry_id", LongType()),
    StructField("booking_date", DateType()),
    StructField("gross_amount", MONEY),
    StructField("category", StringType()),
    StructField("category_id", StringType()),
    StructField("property_name", StringType()),
    StructField("item_name", StringType()),
    StructField("stand_name", StringType()),
    StructField("cost_center_name", StringType()),
    StructField("cost_center", StringType()),
    StructField("loaded_at", TimestampNTZType()),
    StructField("category_standard", StringType()),
    StructField("item_name_standard", StringType()),
    StructField("category_id_standard", StringType()),
])

CURATED_COLUMNS = CURATED.fieldNames()
RAW_BOOKING_COLUMNS = BOOKINGS.fieldNames()

# The four dimensions that identify a time series.
SERIES_KEYS = ["property_name", "cost_center_name", "category_standard", "item_name_standard"]
