"""Small input tables built by the tests; all values are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from spendcast import schemas


def bookings(spark, rows):
    """Rows of (entry_id, booking_date, amount, property, item, cost centre[, loaded_at])."""
    out = []
    for r in rows:
        entry_id, date_text, amount, prop, item, cc = r[:6]
        loaded = r[6] if len(r) > 6 else dt.datetime(2024, 1, 1) + dt.timedelta(minutes=entry_id)
        out.append((entry_id, date_text, None if amount is None else Decimal(str(amount)),
                    "Cat", "1", prop, item, None, cc, "CC1", loaded))
    return spark.createDataFrame(out, schemas.BOOKINGS)


def mapping(spark, rows):
    """Rows of (item_name, item_name_standard, category_standard, category_id, flag)."""
    return spark.createDataFrame(rows, schemas.ITEM_MAPPING)


def categories(spark, ids=("11111", "22222")):
    return spark.createDataFrame([(f"Cat {i}", f" {i} ") for i in ids], schemas.CATEGORIES)


def corrections(spark, rows=()):
    return spark.createDataFrame(list(rows), schemas.ITEM_CORRECTIONS)
