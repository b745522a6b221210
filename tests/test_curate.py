import datetime as dt
from collections import Counter
from decimal import Decimal

from spendcast import schemas
from spendcast.operators import curate as cur
from spendcast.sources import sinks
from tests import tables


def _inputs(spark):
    b = tables.bookings(spark, [
        (1, "2024-01-05", 10, "Hotel A", "  Milk WHOLE\t", "Kitchen"),
        (2, "2024-01-06 08:00:00", 5, "Hotel A", "cheese", "Kitchen"),
        (3, "2024-02-30", 7, "Hotel A", "milk whole", "Kitchen"),
        (4, None, 7, "Hotel A", "milk whole", "Kitchen"),
        (5, "NA", 7, "Hotel A", "milk whole", "Kitchen"),
        (6, "2024-01-07", 3, "Hotel A", "unknown thing", "Kitchen"),
        (7, "2024-01-07", 4, "Hotel A", "wine red", "Bar"),
        (8, "2024-01-08", None, "Hotel A", None, "Bar"),
        (9, "2024-01-09", 2, "Hotel A", "chese", "Kitchen"),
        (9, "2024-01-09", 2, "Hotel A", "chese", "Kitchen"),
    ])
    m = tables.mapping(spark, [
        ("Milk whole", "Milk Whole", "Dairy", "11111.0", "0.0"),
        ("milk whole ", "milk whole", "Dairy", "11111", "0"),      # same after normalising
        ("cheese", "cheese", "Dairy", " 11111", "00"),
        ("cheese", "cheddar", "Dairy", "11111", "0"),              # second mapping: counts twice
        ("wine red", "red wine", "Wine", "99999", "0"),            # category not allowed
        (None, "misc", "Dairy", "11111", "0"),                     # null name matches null
        ("milk whole", "ignored", "Dairy", "11111", "1"),
        ("milk whole", "ignored", "Dairy", "11111", ""),
        ("milk whole", "ignored", "Dairy", "11111", None),
    ])
    c = tables.categories(spark, ["11111"])
    k = tables.corrections(spark, [("CHESE", "  Cheese ")])
    return b, m, c, k


def test_active_mapping_normalises_and_filters(spark):
    _, m, _, _ = _inputs(spark)
    rows = {tuple(r) for r in cur.active_item_mapping(m).collect()}
    assert rows == {("milk whole", "milk whole", "Dairy", "11111"),
                    ("cheese", "cheese", "Dairy", "11111"),
                    ("cheese", "cheddar", "Dairy", "11111"),
                    ("wine red", "red wine", "Wine", "99999"),
                    (None, "misc", "Dairy", "11111")}


def test_curated_rows_and_quarantine_reasons(spark):
    b, m, c, k = _inputs(spark)
    curated = cur.curate(b, m, c, k)
    got = sorted((r.entry_id, r.item_name_standard) for r in curated.collect())
    assert got == [(1, "milk whole"), (2, "cheddar"), (2, "cheese"), (8, "misc"),
                   (9, "cheddar"), (9, "cheddar"), (9, "cheese"), (9, "cheese")]
    assert curated.schema == schemas.CURATED
    reasons = {r.entry_id: r.reason for r in cur.quarantine(b, m, c, k).collect()}
    assert reasons == {3: "bad_date", 4: "missing_date", 5: "missing_date", 6: "unmapped_item",
                       7: "category_not_allowed"}
    raw_item = cur.quarantine(b, m, c, k).where("entry_id = 1").count()
    assert raw_item == 0


def test_every_booking_is_curated_or_quarantined_once(spark):
    b, m, c, k = _inputs(spark)
    outcomes = cur.curate_with_rejects(b, m, c, k)
    curated_ids = {r.entry_id for r in cur.curated_part(outcomes).collect()}
    quarantined = [r.entry_id for r in cur.quarantine_part(outcomes).collect()]
    assert len(quarantined) == len(set(quarantined))
    assert curated_ids.isdisjoint(quarantined)
    assert curated_ids | set(quarantined) == {r.entry_id for r in b.collect()}


def test_strict_mode_rejects_ambiguous_items(spark):
    b, m, c, k = _inputs(spark)
    strict = cur.curate(b, m, c, k, strict=True)
    assert sorted(r.entry_id for r in strict.collect()) == [1, 8]
    reasons = {r.entry_id: r.reason for r in cur.quarantine(b, m, c, k, strict=True).collect()}
    assert reasons[2] == "ambiguous_mapping" and reasons[9] == "ambiguous_mapping"


def test_latest_versions_keeps_greatest_load_time(spark):
    t0 = dt.datetime(2024, 1, 1)
    b = tables.bookings(spark, [
        (1, "2024-01-01", 10, "H", "x", "K", t0),
        (1, "2024-01-01", 12, "H", "x", "K", t0 + dt.timedelta(days=3)),
        (1, "2024-01-01", 12, "H", "x", "K", t0 + dt.timedelta(days=3)),
        (2, "2024-01-02", 1, "H", "y", "K", t0),
        (2, "2024-01-02", 1, "H", "y", "K", t0),
    ])
    got = sorted((r.entry_id, r.gross_amount) for r in cur.latest_versions(b).collect())
    assert got == [(1, Decimal("12.00")), (2, Decimal("1.00"))]


def test_curated_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up text with commas, quotes, tabs, a line break and accented letters.
    rows = [(1, dt.date(2024, 1, 5), Decimal("-3.50"), 'Cat, "quoted"', "1", "Hôtel Zürich",
             "tab\there", None, "line\nbreak", "CC", dt.datetime(2024, 1, 6, 7, 8, 9, 123456),
             "Dairy", "crème fraîche", "11111"),
            (2, dt.date(2024, 1, 6), None, None, None, None, None, None, None, None,
             dt.datetime(2024, 1, 6), None, None, None)]
    df = spark.createDataFrame(rows, schemas.CURATED)
    folder = scratch + "/csv"
    sinks.write_csv(df, folder, mode="overwrite")
    sinks.write_csv(df, folder, mode="overwrite")
    back = sinks.read_csv(spark, folder, schemas.CURATED)
    assert sorted(back.collect()) == sorted(df.collect())


def test_shuffled_lookup_joins_with_salted_hot_items_match_broadcast(spark, sf001):
    from spendcast.sources.tables import Inputs

    i = Inputs(spark, sf001)

    def outcomes():
        return Counter(tuple(r) for r in cur.curate_with_rejects(
            i.bookings, i.item_mapping, i.categories, i.item_corrections).collect())

    def strict():
        return Counter(tuple(r) for r in cur.curate(
            i.bookings, i.item_mapping, i.categories, i.item_corrections, strict=True).collect())

    broadcast_rows, broadcast_strict = outcomes(), strict()
    spark.conf.set("spendcast.broadcast.maxRows", "0")
    try:
        assert outcomes() == broadcast_rows
        assert strict() == broadcast_strict
    finally:
        spark.conf.unset("spendcast.broadcast.maxRows")


def test_salted_join_splits_a_hot_group_of_copies(spark):
    from spendcast.functions.joins import salted_join
    # Made-up lines: a third of them are copies of one line of a hot item.
    left = spark.createDataFrame([(1, "hot")] * 60 + [(k, f"item{k}") for k in range(120)]
                                 + [(999, None)], "id int, item string")
    right = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("item7", "c"), (None, "n")],
                                  "name string, std string")
    got = salted_join(left, right, "item", "name", "left", salts=8)
    counts = Counter((r.item, r.std) for r in got.collect())
    assert counts[("hot", "a")] == 60 and counts[("hot", "b")] == 60
    assert counts[("item7", "c")] == 1 and counts[(None, "n")] == 1
    assert counts[("item8", None)] == 1 and sum(counts.values()) == 60 * 2 + 120 + 1
