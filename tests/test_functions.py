import datetime as dt

from pyspark.sql import functions as F

from spendcast.functions import dates as D
from spendcast.functions.labels import series_label, split_label
from spendcast.functions.text import VISIBLE_ENDS, canonical_id, clean_text, is_numeric_zero, normalise_name


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_clean_text_trims_unicode_space_and_nulls_tokens(spark):
    rows = [("\t Soup  bowl ",), ("  NA ",), ("None",), ("nan",), ("",), ("none",), (None,)]
    df = spark.createDataFrame(rows, "x string")
    got = [r[0] for r in df.select(clean_text("x")).collect()]
    assert got == ["Soup  bowl", None, None, None, None, "none", None]


def test_normalise_name_lower_cases(spark):
    assert one(spark, normalise_name("x"), "  Dark RUM deluxe\t") == "dark rum deluxe"


def test_canonical_id_and_numeric_zero(spark):
    df = spark.createDataFrame([("12345.0",), (" 12345 ",), ("123.05",), (None,)], "x string")
    assert [r[0] for r in df.select(canonical_id("x")).collect()] == \
        ["12345", "12345", "123.05", None]
    flags = spark.createDataFrame([("0",), ("0.0",), ("00",), (" 0 ",), ("1",), ("1.0",), ("",),
                                   (None,), ("zero",)], "x string")
    assert [r[0] for r in flags.select(is_numeric_zero("x")).collect()] == \
        [True, True, True, True, False, False, False, False, False]


def test_parse_booking_date_shapes(spark):
    texts = ["2024-03-05", "2024-03-05 13:45:00", "2023-02-30", "14.07.2023", "2024/03/05",
             "2022-1-7", "yesterday", "2024-03-05T13:45:00"]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(D.parse_booking_date(F.col("x"))).collect()]
    assert got == [dt.date(2024, 3, 5), dt.date(2024, 3, 5)] + [None] * 6


def test_week_labels_of_hand_worked_months(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(91)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    labels = df.select(F.least(D.week_end("d"), D.last_sunday("d")).alias("w")) \
        .groupBy("w").count().collect()
    counts = {r["w"]: r["count"] for r in labels}
    assert counts[dt.date(2024, 1, 28)] == 10 and counts[dt.date(2024, 1, 7)] == 7
    assert counts[dt.date(2024, 2, 4)] == 4 and counts[dt.date(2024, 2, 25)] == 11
    assert counts[dt.date(2024, 3, 3)] == 3 and counts[dt.date(2024, 3, 31)] == 7


def test_week_of_month_and_its_sunday(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 31),),
                                (dt.date(2024, 9, 30),)], "d date")
    got = df.select(D.week_of_month("d"), D.week_of_month_sunday("d")).collect()
    assert [tuple(r) for r in got] == [(1, dt.date(2024, 1, 7)), (5, dt.date(2024, 2, 4)),
                                       (6, dt.date(2024, 10, 6))]


def test_month_index_recency(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 31), dt.date(2024, 5, 1))], "a date, b date")
    assert df.select(D.month_index("b") - D.month_index("a")).first()[0] == 4


def test_series_label_and_split(spark):
    df = spark.createDataFrame([("Hotel A", None, "Dairy", "milk__whole")],
                               "a string, b string, c string, d string")
    label = df.select(series_label("a", "b", "c", "d").alias("l"))
    assert label.first()["l"] == "Hotel A__nan__Dairy__milk__whole"
    parts = label.select(*split_label("l", ["a", "b", "c", "d"])).first()
    assert tuple(parts) == ("Hotel A", "nan", "Dairy", "milk__whole")
    short = spark.createDataFrame([("x__y",)], "l string").select(
        *split_label("l", ["a", "b", "c", "d"])).first()
    assert tuple(short) == ("x", "y", None, None)


def test_most_texts_are_cleaned_without_trimming(spark):
    texts = ["Soup", "a b", "NA ", "NA", "NAs", "\u00a0x", "x\u3000", "\u00e9", "a\nb", "a\n", "x", " "]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    assert [r[0] for r in df.select(clean_text("x")).collect()] == [
        "Soup", "a b", None, None, "NAs", "x", "x", "\u00e9", "a\nb", "a", "x", None]
    needs_trimming = ~F.col("x").rlike("^" + VISIBLE_ENDS)
    assert [r[0] for r in df.where(needs_trimming).collect()] == ["NA ", "\u00a0x", "x\u3000", "\u00e9", "a\nb", "a\n", " "]


def test_booking_dates_need_a_real_day_and_time(spark):
    texts = {"2023-02-28": dt.date(2023, 2, 28), "2023-02-28 23:59:59": dt.date(2023, 2, 28), "2023-02-30": None,
             "2023-02-28 24:00:00": None, "2023-02-28 10:60:00": None, "2023-02-28\n": None, "2023-2-28": None}
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    assert [r[0] for r in df.select(D.parse_booking_date("x")).collect()] == list(texts.values())
