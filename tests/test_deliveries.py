"""Late, missing and oddly written deliveries; the rows are made up for these tests."""

import os

import pytest
from stratum.plans import jobs
from stratum.plans.vendors import owner_monthly_revenue
from stratum.sinks.tables import save_table
from stratum.streaming import feeds
from stratum.streaming.board import keep_price_board
from stratum.streaming.evolve import evolving_result, ingest_ticks_evolving, run_until_complete
from stratum.streaming.ingest import append_files, read_stream

TRIPS = "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount,congestion_surcharge"
TRIP = "12.0,2024-03-01 10:00:00,2024-03-01 10:10:00,1,2,1,N,1,2,1,9.5,0,0,0,0,0,10,0"
VENDORS = "VendorID;name;city;email;ownerID;operation;sequenceNum\n12;A;B;c@example.com;7;INSERT;1"
RATES = ["event_id;currency_id;currency;value;timestamp", "1;1;NOK;10.0;2024-03-01 00:00:00", "2;1;NOK;11.0;2024-03-03 00:00:00"]
TICK = '{"event_id":1,"stock_id":"X","price":2.0,"currency":"usd","nok_id":1,"timestamp":"2024-03-02T00:00:00Z"%s}'


def deliver(folder, name, text, days_old=0):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as f:
        f.write(text + "\n")
    stamp = os.stat(f"{folder}/{name}").st_mtime - 86400 * days_old
    os.utime(f"{folder}/{name}", (stamp, stamp))


@pytest.mark.parametrize("fmt", ["csv", "json", "text"])
def test_old_file_arriving_late_is_taken(spark, scratch, fmt):
    text = {"csv": "1", "json": '{"a":1}', "text": "1"}[fmt]
    schema = "value string" if fmt == "text" else "a int"
    run = lambda: append_files(read_stream(spark, fmt, f"{scratch}/in", schema), f"{scratch}/out", f"{scratch}/ck").count()
    deliver(f"{scratch}/in", "new", text)
    assert run() == 1
    deliver(f"{scratch}/in", "old", text, days_old=30)
    assert run() == 2


@pytest.mark.parametrize("first", ["ticks", "rates"])
def test_prices_start_with_either_feed(spark, scratch, first):
    files = {"ticks": ("ticks_1_2024-03-02_000000.json", TICK % ""), "rates": ("currency_1_2024-03-03-000000.csv", "\n".join(RATES))}
    for feed in files:
        os.makedirs(f"{scratch}/{feed}")
    for feed in sorted(files, key=lambda f: f != first):
        deliver(f"{scratch}/{feed}", *files[feed])
        out = jobs.run_prices(spark, f"{scratch}/ticks", f"{scratch}/rates", f"{scratch}/state")
    assert [(str(r.date), r.usd_nok, r.avg_price_nok) for r in out.collect()] == [("2024-03-02", 10.0, 20.0)]


@pytest.mark.parametrize("first", ["trips", "vendors"])
def test_vendor_trips_start_with_either_feed(spark, scratch, first):
    files = {"trips": ("yellow_1_2024-04-01_000000.csv", f"{TRIPS}\n{TRIP}"), "vendors": ("vendor_1_2024-01-01_000000.csv", VENDORS)}
    for feed in files:
        os.makedirs(f"{scratch}/{feed}")
    for feed in sorted(files, key=lambda f: f != first):
        deliver(f"{scratch}/{feed}", *files[feed])
        out = jobs.run_vendor_trips(spark, f"{scratch}/trips", f"{scratch}/vendors", f"{scratch}/state")
    assert [(r.VendorID, r.ownerID) for r in out.collect()] == [("12.0", 7)]


def test_quoted_and_reordered_headers(spark, scratch):
    deliver(f"{scratch}/in", "vendor_1_2024-01-01_000000.csv", VENDORS)
    deliver(f"{scratch}/in", "vendor_2_2024-01-02_000000.csv", '"VendorID";"city";"name";"email";"ownerID";"operation";"sequenceNum"\n13;Oslo;Ole;x;8;INSERT;2')
    out = feeds.ingest_vendor_changes(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck")
    assert {(r.VendorID, r.name, r.city) for r in out.collect()} == {(12, "A", "B"), (13, "Ole", "Oslo")}


def test_new_fields_keep_their_type_and_stop_once_each(spark, scratch):
    fields = ["", "", ',"exchange":"O"', ',"exchange":"O","volume":null', ',"exchange":"O","volume":5']
    for i, more in enumerate(fields):
        deliver(f"{scratch}/in", f"ticks_{i}_2024-0{i + 1}-01_000000.json", TICK % more)
    run = lambda: ingest_ticks_evolving(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", f"{scratch}/schema")
    assert run_until_complete(run) == 2
    out = evolving_result(spark, f"{scratch}/out")
    assert dict(out.dtypes)["volume"] == "bigint" and out.count() == 5
    assert len([d for d in os.listdir(f"{scratch}/out") if d.startswith("batch=")]) == 1


def test_table_name_keeps_old_rows_until_new_ones_are_complete(spark):
    save_table(spark.range(3), "gold.tries")
    assert spark.table("gold.tries").count() == 3
    with pytest.raises(Exception, match="made up"):
        save_table(spark.range(5).selectExpr("raise_error('made up') AS id"), "gold.tries")
    assert spark.table("gold.tries").count() == 3
    save_table(spark.table("gold.tries").limit(1), "gold.tries")
    assert spark.table("gold.tries").count() == 1


def test_articles_without_authors_and_images_have_all_columns(spark, scratch):
    from stratum.plans.articles import FLAT_COLUMNS, read_articles

    deliver(f"{scratch}/in", "articles_1.json", '{"status":"OK","response":{"docs":[{"_id":"a","word_count":3,"new":1}]}}')
    before = spark.conf.get("spark.sql.caseSensitive")
    try:
        flat = read_articles(spark, f"{scratch}/in")
        assert flat.columns == [*FLAT_COLUMNS, "response_0_docs_1_new_2"]
        assert dict(flat.dtypes)["response_0_docs_1_word_count_2"] == "bigint" and flat.count() == 1
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def test_board_follows_new_rates_and_ignores_late_ticks(spark, scratch):
    os.makedirs(f"{scratch}/ticks"), os.makedirs(f"{scratch}/rates")
    show = lambda: [tuple(r)[2:] for r in keep_price_board(spark, f"{scratch}/ticks", f"{scratch}/rates", scratch, table="gold.board").collect()]
    assert show() == []
    deliver(f"{scratch}/ticks", "ticks_1.json", TICK % "")
    assert show() == [(2.0, 1, None, None)]
    deliver(f"{scratch}/rates", "rates_1.csv", "\n".join(RATES[:2]))
    assert show() == [(2.0, 1, 10.0, 20.0)]
    deliver(f"{scratch}/rates", "rates_2.csv", "\n".join([RATES[0], RATES[2]]))
    deliver(f"{scratch}/ticks", "ticks_2.json", (TICK % "").replace("03-02", "03-01").replace("2.0", "9.0"))
    assert show() == [(2.0, 1, 11.0, 22.0)]


def test_xml_changes_keep_their_text(spark, scratch):
    rows = "<change><VendorID>1</VendorID><name> Ås &amp; Co </name><city></city><sequenceNum>4</sequenceNum></change>" * 2
    deliver(f"{scratch}/in", "vendor_1.xml", f"<changes>{rows}</changes>")
    for _ in range(2):
        out = feeds.ingest_vendor_changes_xml(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck")
        assert [tuple(r) for r in out.collect()] == [(1, " Ås & Co ", None, None, None, None, 4)] * 2


def test_trips_count_for_the_owner_at_pickup(spark):
    history = spark.sql(
        "SELECT 1 AS VendorID, stack(2, 7, timestamp'2024-01-01', timestamp'2024-03-01', 8, timestamp'2024-03-01', NULL) AS (ownerID, __START_AT, __END_AT)"
    )
    times = ["2023-12-31 23:00:00", "2024-02-29 23:59:59", "2024-03-01 00:00:00", "2024-12-01 00:00:00", None]
    rows = [("1.0", t) for t in times] + [("9", times[1])]
    trips = spark.createDataFrame(rows, "VendorID string, at string").selectExpr(
        "VendorID", "CAST(at AS timestamp) AS tpep_pickup_datetime", "CAST(at AS timestamp) AS tpep_dropoff_datetime",
        "1.0D AS fare_amount", "2.0D AS total_amount",
    )
    found = {(r.ownerID, r.trip_month): r.total_trips for r in owner_monthly_revenue(trips, history).collect()}
    assert found == {(None, "2023-12"): 1, (7, "2024-02"): 1, (8, "2024-03"): 1, (8, "2024-12"): 1, (None, None): 1, (None, "2024-02"): 1}
