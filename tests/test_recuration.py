"""A stored curated table after its lookup tables change; all rows are made up for the tests."""

from collections import Counter

from spendcast.operators import curate as cur
from spendcast.plans.recuration import MappedCuration, row_changes
from tests import tables


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_table_follows_its_lookups(spark, scratch):
    items = ["Tea", " tea", "Teh", "teh", "milk", "rye", None, "cake", "rye", "unknown"]
    bookings = tables.bookings(spark, [(i, "2024-01-05" if i != 3 else "soon", i + 1, "P", item, "C") for i, item in enumerate(items)])
    bookings = bookings.union(bookings.where("entry_id = 0"))
    tea, milk, rye = ("tea", "Tea", "Drinks", "11111", "0"), ("milk", "Milk", "Drinks", "11111", "0"), ("rye", "Rye", "Bread", "22222", "0")
    none, cake = (None, "Nothing", "Bread", "22222", "0"), ("cake", "Cake", "Sweets", "99999", "0")
    states = [
        ([tea, milk, rye, cake], []),
        ([tea, milk, rye, cake], [("TEH", "tea")]),                       # a misspelt name gets its mapping
        ([tea, milk, rye, cake], [("TEH", "tea")]),                       # nothing changes
        ([(*tea[:4], "1"), milk, rye, none], [("TEH", "tea")]),           # removed, and a mapping of missing names
        ([tea, milk, (*rye[:3], "11111", "0"), rye], [("teh", "milk"), ("milk", "rye")]),
        ([tea, milk], [("tea", "milk"), ("teh", None)]),
    ]
    job, categories = MappedCuration(spark, scratch + "/state"), tables.categories(spark)
    before = Counter()
    for mapping, corrections in states:
        inputs = tables.mapping(spark, mapping), categories, tables.corrections(spark, corrections)
        changes = rows(job.refresh(bookings, *inputs))
        after = rows(cur.curate(bookings, *inputs))
        assert rows(job.curated()) == after
        assert rows(job.quarantine()) == rows(cur.quarantine(bookings, *inputs))
        assert changes == Counter({("added", *r): n for r, n in (after - before).items()}) + Counter(
            {("removed", *r): n for r, n in (before - after).items()})
        before = after
    assert len(job.log.committed()) == 5


def test_only_bookings_of_affected_items_are_curated_again(spark, scratch, monkeypatch):
    bookings = tables.bookings(spark, [(i, "2024-01-05", 1, "P", "tea" if i < 3 else "milk", "C") for i in range(9)])
    tea, milk = ("tea", "Tea", "Drinks", "11111", "0"), ("milk", "Milk", "Drinks", "11111", "0")
    job, seen, curate = MappedCuration(spark, scratch + "/state"), [], cur.curate_with_rejects
    monkeypatch.setattr(cur, "curate_with_rejects", lambda b, *rest: seen.append(b.count()) or curate(b, *rest))
    for mapping in ([tea, milk], [("tea", "Green tea", *tea[2:]), milk]):
        job.refresh(bookings, tables.mapping(spark, mapping), tables.categories(spark), tables.corrections(spark))
    assert seen == [9, 3]


def test_changes_count_copies(spark):
    before = spark.createDataFrame([(1, None), (1, None), (2, "b")], "a int, b string")
    after = spark.createDataFrame([(1, None), (3, "c"), (3, "c"), (2, "b")], "a int, b string")
    assert rows(row_changes(before, after)) == Counter({("removed", 1, None): 1, ("added", 3, "c"): 2})


def test_first_refresh_reports_all_rows_without_storing_them_again(spark, tmp_path):
    bookings = tables.bookings(spark, [(i, "2024-01-05", 1, "P", "tea", "C") for i in (1, 2, 2)])
    mapping = tables.mapping(spark, [("tea", "Tea", "Drinks", "11111", "0")])
    job = MappedCuration(spark, str(tmp_path))
    changes = job.refresh(bookings, mapping, tables.categories(spark), tables.corrections(spark, []))
    assert sorted((r.change, r.entry_id) for r in changes.collect()) == [("added", 1), ("added", 2), ("added", 2)]
    assert not (tmp_path / "changes").exists()
