import datetime as dt
from decimal import Decimal

from pyspark.sql.readwriter import DataFrameWriter

from spendcast import schemas
from spendcast.operators import curate as cur
from spendcast.sources import sinks
from spendcast.sources.tables import read_csv_table, spread

HEADERS = {"entry_id": "Entry", "booking_date": "Booking Date", "gross_amount": "Gross Amount",
           "category": "Category", "category_id": "CategoryID",
           "property_name": "Property name", "item_name": "Item name",
           "stand_name": "stand_name", "cost_center_name": "Cost Center Name",
           "cost_center": "Cost center", "loaded_at": "Loaded"}


def test_latin1_export_is_read_by_header_names(spark, scratch):
    # A made-up export: Latin-1 text, quoted commas, an extra column and null tokens.
    path = scratch + "/export.csv"
    lines = [
        "Entry,Booking Date,Gross Amount,Category,CategoryID,Property name,Item name,"
        "stand_name,Cost Center Name,Cost center,Loaded,Ignored",
        '1,2024-01-05,12.50,Dairy,11111,Hôtel Zürich,"Crème, fraîche",n/a,Küche,CC1,'
        "2024-01-06 07:00:00,x",
        "2,NA,-3.10,None,,Hôtel Zürich,  milk\t,,Bar,CC2,2024-01-07 08:00:00,y",
    ]
    with open(path, "w", encoding="latin-1") as f:
        f.write("\n".join(lines) + "\n")
    df = read_csv_table(spark, path, schemas.BOOKINGS, header_names=HEADERS)
    rows = sorted(df.collect())
    assert df.schema == schemas.BOOKINGS
    assert rows[0].item_name == "Crème, fraîche" and rows[0].property_name == "Hôtel Zürich"
    assert rows[0].gross_amount == Decimal("12.50")
    assert rows[0].loaded_at == dt.datetime(2024, 1, 6, 7, 0)
    typed = {r.entry_id: r for r in cur.typed_bookings(
        df, spark.createDataFrame([], schemas.ITEM_CORRECTIONS)).collect()}
    assert typed[1].stand_name is None and typed[1].item_name == "crème, fraîche"
    assert typed[2].date_status == "missing" and typed[2].category is None
    assert typed[2].item_name == "milk"


def test_long_csv_tables_are_written_as_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "CSV_FILE_ROWS", 2)
    df = spark.range(5).selectExpr("id", "concat('line ', id, '\\nnext') AS text").coalesce(1)
    sinks.write_csv(df, str(tmp_path / "csv"), "overwrite")
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 3
    back = sinks.read_csv(spark, str(tmp_path / "csv"), df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_outcomes_are_written_without_sorting_them(spark, tmp_path, monkeypatch):
    seen, parquet = [], DataFrameWriter.parquet

    def record(writer, *args, **kwargs):
        seen.append(spark.conf.get(sinks.OPEN_WRITERS))
        parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record)
    df = spark.range(6).selectExpr("id", "if(id % 2 = 0, 'curated', 'quarantined') AS outcome").coalesce(1)
    before = spark.conf.get(sinks.OPEN_WRITERS)
    sinks.write_outcomes(df, str(tmp_path / "outcomes"))
    assert int(seen[0]) >= 2 and spark.conf.get(sinks.OPEN_WRITERS) == before
    assert sorted(spark.read.parquet(str(tmp_path / "outcomes")).collect()) == sorted(df.collect())
    assert spark.read.parquet(str(tmp_path / "outcomes/outcome=curated")).count() == 3


def test_only_scans_that_leave_half_of_the_cores_idle_are_dealt_out_again(spark):
    cores = spark.sparkContext.defaultParallelism
    busy, idle = spark.range(0, 100, 1, cores - 1), spark.range(0, 100, 1, 1)
    assert spread(busy) is busy
    assert spread(idle).rdd.getNumPartitions() == cores
