"""Jobs that keep tables current while files land; all delivered rows are made up for these tests."""

import datetime as dt
import os

import pytest

from stratum.plans import jobs, live
from stratum.plans import vendors as V
from stratum.sinks.tables import overwrite_table, save_table
from stratum.sources.schemas import TRIP_COLUMNS

RATES = "event_id;currency_id;currency;value;timestamp"
VENDORS = "VendorID;name;city;email;ownerID;operation;sequenceNum"


def deliver(folder, name, *lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as f:
        f.write("\n".join(lines) + "\n")


def tick(event, price, time, extra=""):
    return f'{{"event_id": {event}, "stock_id": "S", "price": {price}, "nok_id": 1, "timestamp": "{time}Z"{extra}}}'


def test_candles_follow_late_and_repeated_ticks_and_rates(spark, scratch):
    early, late, rates, state = (f"{scratch}/{n}" for n in ("early", "late", "rates", "state"))
    os.makedirs(late)
    deliver(rates, "r1.csv", RATES, "1;1;NOK;10;2024-01-01 00:00:00")
    deliver(early, "t1.json", tick(1, 5, "2024-01-02T09:00:00"), tick(2, 7, "2024-01-02T10:00:00"), tick(3, -1, "2024-01-02T11:00:00"))
    run = lambda: [tuple(r) for r in jobs.run_candles(spark, [early, late], rates, state).orderBy("date").collect()]
    day, march = dt.date(2024, 1, 2), dt.date(2024, 3, 1)
    assert run() == [(day, "S", 1, 50, 70, 50, 70, None, 2)]
    # A repeated line, an earlier tick with a volume, and a volume that is no number.
    deliver(late, "t2.json", tick(2, 7, "2024-01-02T10:00:00"), tick(4, 6, "2024-01-02T08:00:00", ', "volume": 30'))
    deliver(early, "t3.json", tick(5, 9, "2024-03-01T08:00:00", ', "volume": "350 pcs"'), "no json")
    expected = [(day, "S", 1, 60, 70, 50, 70, 30, 3), (march, "S", 1, 90, 90, 90, 90, None, 1)]
    assert run() == expected == run()
    # A new rate changes only what comes after it.
    deliver(rates, "r2.csv", RATES, "2;1;NOK;20;2024-02-01 00:00:00")
    assert run() == [expected[0], (march, "S", 1, 180, 180, 180, 180, None, 1)]
    # A correction that takes the rate away takes the candle with it.
    deliver(rates, "r3.csv", RATES, "3;1;NOK;;2024-02-01 00:00:00")
    assert run() == expected[:1]


def test_tables_follow_files_that_land_while_the_job_runs(spark, scratch):
    at = live.Landings(*(f"{scratch}/{n}" for n in ("trips", "vendors", "ticks", "rates")))
    trip = lambda vendor: ",".join({"VendorID": vendor, "tpep_pickup_datetime": "2024-01-02 08:00:00", "total_amount": "9"}.get(c, "") for c in TRIP_COLUMNS)
    header = ",".join(TRIP_COLUMNS)
    deliver(at.trips, "t1.csv", header, trip("1"))
    deliver(at.vendors, "v1.csv", VENDORS, "1;A;x;;7;INSERT;1")
    kpis = lambda: {tuple(r) for r in spark.table("gold_taxi_trips_monthly_kpi").select("VendorID", "ownerID", "total_trips").collect()}
    query = live.keep_tables(spark, at, f"{scratch}/state", {"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        assert kpis() == {("1", 7, 1)}
        deliver(at.trips, "t2.csv", header, trip("1"), trip("2"))
        deliver(at.ticks, "p1.json", tick(1, 5, "2024-01-02T09:00:00"))
        query.processAllAvailable()
        assert kpis() == {("1", 7, 2), ("2", None, 1)}
    finally:
        query.stop()
    # A run over the same files changes nothing.
    names = live.update_tables(spark, at, f"{scratch}/state")
    assert len(names) == 13 and kpis() == {("1", 7, 2), ("2", None, 1)}
    assert {n: spark.table(n).count() for n in live.GROWING} == {
        "bronze_taxi_trips": 3, "silver_taxi_trips": 3, "bronze_vendor": 1,
        "raw_stock_price": 1, "cleansed_stockprices": 1, "raw_currency": 0,
    }


def test_statements_hold_each_owners_trips_in_order(spark, scratch):
    owned = spark.createDataFrame(
        [("1", "2024-01-02 09:00:00", 2.0, 7), ("2", "2024-01-01 09:00:00.5", None, 7), ("1", "2024-01-01 09:00:00", 1.0, -3), ("1", None, 1.0, None)],
        "VendorID string, pickup string, total_amount double, ownerID int",
    ).selectExpr("*", "timestamp(pickup) tpep_pickup_datetime", "timestamp(null) tpep_dropoff_datetime", "total_amount fare_amount")
    folder = V.write_owner_statements(owned, scratch)
    assert sorted(f for f in os.listdir(folder) if not f.endswith(".crc")) == ["owner_-3.csv", "owner_7.csv"]
    assert open(f"{folder}/owner_7.csv").read().splitlines() == [
        "VendorID;tpep_pickup_datetime;tpep_dropoff_datetime;fare_amount;total_amount",
        "2;2024-01-01 09:00:00.5;;;",
        "1;2024-01-02 09:00:00;;2.0;2.0",
    ]
    assert V.write_owner_statements(owned.where("ownerID = 7"), scratch) != folder
    assert spark.table(V.OWNER_STATEMENTS).count() == 2
    nothing = V.write_owner_statements(owned.limit(0), scratch)
    assert V.statement_totals(spark, nothing).count() == spark.table(V.OWNER_STATEMENTS).count() == 0


def test_a_table_keeps_its_rows_until_new_ones_are_complete(spark):
    assert save_table(spark.range(3), "tests.moved").count() == 3
    with pytest.raises(Exception, match="made-up failure"):
        save_table(spark.range(2).selectExpr("id + int(raise_error('made-up failure')) AS id"), "tests.moved")
    assert spark.table("tests.moved").count() == 3
    assert save_table(spark.range(2), "tests.moved").count() == 2
    assert save_table(spark.range(1).selectExpr("id", "1 AS more"), "tests.moved").columns == ["id", "more"]


def test_a_failed_write_leaves_the_folder_of_a_table_alone(spark, scratch):
    overwrite_table(spark.range(3), scratch, "a.b")
    with pytest.raises(Exception, match="made-up failure"):
        overwrite_table(spark.range(2).selectExpr("id + int(raise_error('made-up failure')) AS id"), scratch, "a.b")
    assert spark.read.parquet(f"{scratch}/a/b").count() == 3
    assert overwrite_table(spark.range(5).selectExpr("id", "id % 2 AS p"), scratch, "a.b", ["p"]).count() == 5
