"""Streams over landing files written here: exactly once, drift, incremental CDC, exports."""

import gzip
import json
import os

import pytest

from stratum import paths
from stratum.plans import vendors as V
from stratum.sinks.export import export_file
from stratum.sources.schemas import TRIP_COLUMNS, VENDOR_DDL
from stratum.streaming import cdc, evolve, feeds

VENDOR_HEADER = "VendorID;name;city;email;ownerID;operation;sequenceNum"


def write(folder, name, lines, mtime=None):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path


def test_vendor_stream_once_across_runs_and_keeps_text(spark, scratch):
    land = f"{scratch}/land"
    # made-up vendor change lines; the second keeps stray blanks and a Norwegian letter
    write(land, "vendor_1_2024-01-01_000000.csv", [VENDOR_HEADER, "1;A;x;;1;INSERT;1", "1;A;x;;1;INSERT;1"], 1_000)
    t1 = feeds.ingest_vendor_changes(spark, land, f"{scratch}/raw", f"{scratch}/ck")
    assert t1.count() == 2
    write(land, "vendor_2_2024-01-02_000000.csv", [VENDOR_HEADER, "2;  Sør ;y;e;2;UPDATE;2", ";;;;;TRUNCATE;0"], 2_000)
    t2 = feeds.ingest_vendor_changes(spark, land, f"{scratch}/raw", f"{scratch}/ck")
    rows = sorted(t2.collect(), key=lambda r: r["sequenceNum"])
    assert len(rows) == 4 and rows[0]["operation"] == "TRUNCATE" and rows[0]["VendorID"] is None
    assert rows[-1]["name"] == "  Sør "
    # a rerun with nothing new adds nothing
    assert feeds.ingest_vendor_changes(spark, land, f"{scratch}/raw", f"{scratch}/ck").count() == 4


def test_vendor_stream_refuses_new_columns(spark, scratch):
    land = f"{scratch}/land"
    write(land, "vendor_1_2024-01-01_000000.csv", [VENDOR_HEADER + ";extra", "1;A;x;;1;INSERT;1;z"])
    for _ in range(2):
        with pytest.raises(Exception, match="extra"):
            feeds.ingest_vendor_changes(spark, land, f"{scratch}/raw", f"{scratch}/ck")


def test_trip_stream_types_by_position(spark, scratch):
    land = f"{scratch}/land"
    head = ",".join(TRIP_COLUMNS)
    # made-up trips: 'N/A' and '2.0' do not parse as INT; the 19th field is dropped
    write(
        land,
        "yellow_1_2024-02-01_030000.csv",
        [head + ",airport_fee", "7,2024-01-01 10:00:00,2024-01-01 10:10:00,2.0,1.5,1,N,1,2,1,N/A,0,0.5,0,0,1,9.5,2.5,1.75"],
    )
    df = feeds.ingest_trips(spark, land, f"{scratch}/t", f"{scratch}/ck")
    r = df.collect()[0]
    assert r["passenger_count"] is None and r["fare_amount"] is None and r["total_amount"] == 9.5
    assert len(df.columns) == 18
    flagged = feeds.read_csv_enforced(spark, land, feeds.trip_stream_ddl(), TRIP_COLUMNS, ",")
    assert flagged.collect()[0]["malformed"] is True


def test_ticks_add_columns_stop_once_per_field(spark, scratch):
    land = f"{scratch}/land"
    write(land, "ticks_1_2024-01-01_000000.json", ['{"event_id":1,"price":2.5,"timestamp":"2024-01-01T00:00:00Z"}'], 1_000)
    write(land, "ticks_2_2024-01-02_000000.json", ['{"event_id":2,"price":"n/a","exchange":"X"}', '{"event_id":3,'], 2_000)
    write(land, "ticks_3_2024-01-03_000000.json", ['{"event_id":4,"exchange":"Y","volume":7}'], 3_000)
    target, ck, loc = f"{scratch}/t", f"{scratch}/ck", f"{scratch}/schema"
    stops = evolve.run_until_complete(lambda: evolve.ingest_ticks_evolving(spark, land, target, ck, loc))
    assert stops == 2
    df = evolve.evolving_result(spark, target)
    assert df.columns[-2:] == ["exchange", "volume"]
    assert dict(df.dtypes)["volume"] == "bigint"
    got = sorted((r["event_id"] or 0, r["exchange"], r["volume"]) for r in df.collect())
    assert got == [(0, None, None), (1, None, None), (2, "X", None), (4, "Y", 7)]


def test_fail_on_new_fields_every_rerun(spark, scratch):
    land = f"{scratch}/land"
    write(land, "ticks_1_2024-01-01_000000.json", ['{"event_id":1,"volume":3}'])
    for _ in range(2):
        with pytest.raises(Exception, match="volume"):
            evolve.fail_on_new_fields(spark, land, f"{scratch}/t", f"{scratch}/ck")
    assert not paths.list_dirs(spark, f"{scratch}/t")


def test_incremental_history_equals_rebuild(spark, scratch):
    land = f"{scratch}/land"
    files = [
        ["1;A;x;;1;INSERT;1", "2;B;y;;2;INSERT;2"],
        ["1;C;x;;1;UPDATE;5", "3;D;z;;3;INSERT;3"],
        ["1;Z;x;;1;UPDATE;3", "2;;;;;DELETE;4", ";;;;;TRUNCATE;2"],  # late event and a truncate
    ]
    state = f"{scratch}/state"
    all_rows = []
    for i, lines in enumerate(files):
        write(land, f"vendor_{i}_2024-01-0{i + 1}_000000.csv", [VENDOR_HEADER] + lines, 1_000 * (i + 1))
        all_rows += lines
        hist = cdc.maintain_vendor_table(spark, land, state, "history", buckets=4)
        latest = cdc.maintain_vendor_table(spark, land, state + "-1", "latest", buckets=4)
        rebuilt = feeds.read_csv_enforced(spark, land, VENDOR_DDL, V.CHANGE_COLUMNS, ";").drop("malformed")
        assert sorted(map(tuple, hist.collect())) == sorted(map(tuple, V.vendor_history(rebuilt).collect()))
        assert sorted(map(tuple, latest.collect())) == sorted(map(tuple, V.latest_vendors(rebuilt).collect()))


def test_export_single_named_file(spark, scratch):
    df = spark.createDataFrame([("2024-01", 3, 1.25), (None, 1, None)], "m string, n bigint, x double").repartition(3)
    for fmt, gz, name in [("csv", True, "k.csv.gz"), ("json", False, "k.json"), ("parquet", True, "k.parquet")]:
        folder = f"{scratch}/{fmt}"
        path = export_file(df, folder, "k", fmt, compress=gz)
        assert sorted(os.listdir(folder)) == [name] and path.endswith(name)
    with gzip.open(f"{scratch}/csv/k.csv.gz", "rt") as f:
        assert f.readline().strip() == "m;n;x"
    with open(f"{scratch}/json/k.json") as f:
        assert any('"m":null' in line for line in f)
    stamped = export_file(df, f"{scratch}/stamp", "vendors", "csv", add_timestamp=True)
    assert os.path.basename(stamped).startswith("vendors_20") and stamped.endswith(".csv")
    with pytest.raises(ValueError):
        export_file(df, scratch, "k", "xml")


def test_batch_failing_after_write_replays_cleanly(spark, scratch):
    from stratum.streaming.ingest import append_batches, read_batches, read_stream

    land = f"{scratch}/land"
    write(land, "a_2024-01-01_000000.txt", ["x", "y"], 1_000)
    write(land, "b_2024-01-02_000000.txt", ["z"], 2_000)
    failed = []

    def handle(batch, batch_id):
        batch.write.mode("overwrite").parquet(f"{scratch}/out/batch={batch_id}")
        if not failed:
            failed.append(batch_id)
            raise RuntimeError("made-up failure after writing, for the test")
        return None

    def stream():
        return read_stream(spark, "text", land, max_files_per_trigger=1)

    with pytest.raises(Exception, match="made-up failure"):
        append_batches(stream(), f"{scratch}/unused", f"{scratch}/ck", handle)
    append_batches(stream(), f"{scratch}/unused", f"{scratch}/ck", handle)
    assert sorted(r["value"] for r in read_batches(spark, f"{scratch}/out").collect()) == ["x", "y", "z"]


def test_fold_new_rows_sums_each_row_once(spark, scratch):
    from pyspark.sql import functions as F

    from stratum.streaming.ingest import append_files, fold_new_rows, read_stream

    land = f"{scratch}/land"
    schema = "k string, v long"

    def ingest():
        return append_files(read_stream(spark, "csv", land, schema, {"header": "true"}), f"{scratch}/t", f"{scratch}/ck")

    def partial(df):
        return df.groupBy("k").agg(F.sum("v").alias("s"), F.count(F.lit(1)).alias("n"))

    write(land, "a.csv", ["k,v", "x,1", "y,2", "x,3"], 1_000)
    t = ingest()
    fold_new_rows(spark, f"{scratch}/t", t.schema, partial, f"{scratch}/p", f"{scratch}/ck2")
    write(land, "b.csv", ["k,v", "x,10", "z,5"], 2_000)
    t = ingest()
    parts = fold_new_rows(spark, f"{scratch}/t", t.schema, partial, f"{scratch}/p", f"{scratch}/ck2")
    parts = fold_new_rows(spark, f"{scratch}/t", t.schema, partial, f"{scratch}/p", f"{scratch}/ck2")
    got = {r["k"]: (r["s"], r["n"]) for r in parts.groupBy("k").agg(F.sum("s").alias("s"), F.sum("n").alias("n")).collect()}
    assert got == {"x": (14, 3), "y": (2, 1), "z": (5, 1)}


def test_incremental_equals_rebuild_for_random_split_and_order(spark, scratch, small):
    import random

    rnd = random.Random(11)
    rows = V.delivered_changes(spark, small).collect()
    rnd.shuffle(rows)
    parts = [rows[i::6] for i in range(6)]  # six files, each mixing old and new sequence numbers

    def text(v):
        return "" if v is None else str(v)

    land = f"{scratch}/land"
    state = f"{scratch}/state"
    delivered = []
    order = list(range(6))
    rnd.shuffle(order)
    for run, group in enumerate([order[:2], order[2:3], order[3:]]):
        for i in group:
            lines = [VENDOR_HEADER] + [";".join(text(v) for v in r) for r in parts[i]]
            write(land, f"vendor_{i}_2024-01-0{i + 1}_000000.csv", lines, 1_000 * (run + 1) + i)
            delivered += parts[i]
        hist = cdc.maintain_vendor_table(spark, land, state, "history", buckets=5)
        latest = cdc.maintain_vendor_table(spark, land, state + "-1", "latest", buckets=5)
        so_far = spark.createDataFrame(delivered, V.delivered_changes(spark, small).schema)
        assert sorted(map(tuple, hist.collect()), key=repr) == sorted(
            map(tuple, V.vendor_history(so_far).collect()), key=repr
        )
        assert sorted(map(tuple, latest.collect()), key=repr) == sorted(
            map(tuple, V.latest_vendors(so_far).collect()), key=repr
        )


def test_prices_job_refreshes_changed_months_only_yet_equals_full_recompute(spark, scratch):
    from stratum.plans import jobs
    from stratum.plans import prices as P

    ticks, rates, state = f"{scratch}/ticks", f"{scratch}/rates", f"{scratch}/state"
    head = "event_id;currency_id;currency;value;timestamp"

    def tick(i, day, price=100.0, nok=1):
        # made-up ticks for the test
        return json.dumps({"event_id": i, "stock_id": "KRONECOIN", "price": price, "currency": "usd", "nok_id": nok,
                           "timestamp": f"{day}T12:00:00Z"})

    write(rates, "currency_1_2024-01-01-000000.csv",
          [head, "1;1;NOK;10.0;2024-01-01 00:00:00", "2;1;NOK;11.0;2024-03-01 00:00:00", "3;1;NOK;12.0;2024-05-01 00:00:00"], 1_000)
    write(ticks, "ticks_1_2024-01-01_000000.json",
          [tick(1, "2024-01-15"), tick(2, "2024-02-15"), tick(3, "2024-03-15"), tick(4, "2024-04-15"), '{"event_id":5,'], 1_000)
    all_ticks, all_rates = [], []

    def full():
        t = P.parse_ticks(spark.read.text(ticks), "value")
        r = spark.read.option("sep", ";").option("header", True).schema(P_RATE_SCHEMA).csv(rates)
        return sorted(map(tuple, P.daily_average(P.convert_ticks(P.clean_ticks(t), P.rate_history(r))).collect()), key=repr)

    got = sorted(map(tuple, jobs.run_prices(spark, ticks, rates, state).collect()), key=repr)
    assert got == full()
    # a late rate changes February's matches; a late January tick and a new June tick arrive
    write(rates, "currency_2_2024-02-01-000000.csv", [head, "4;1;NOK;20.0;2024-02-01 00:00:00"], 2_000)
    write(ticks, "ticks_2_2024-06-01_000000.json", [tick(6, "2024-01-20", 50.0), tick(7, "2024-06-15")], 2_000)
    got = sorted(map(tuple, jobs.run_prices(spark, ticks, rates, state).collect()), key=repr)
    assert got == full()
    assert any(r[1] == 20.0 for r in got)
    # a run with nothing new changes nothing
    assert sorted(map(tuple, jobs.run_prices(spark, ticks, rates, state).collect()), key=repr) == got


P_RATE_SCHEMA = "event_id BIGINT, currency_id INT, currency STRING, value DOUBLE, timestamp TIMESTAMP"


def test_csv_landing_binds_columns_by_header_name(spark, scratch):
    from stratum.sources.landing import read_csv_landing, read_landing

    land = f"{scratch}/land"
    write(land, "a.csv", ["x;y", "1;2"])
    write(land, "b.csv", ["y;x;z", "20;10;30"])
    write(land, "c.csv", ["x;y", " 5 ;"])  # blanks kept, empty field is NULL
    df = read_csv_landing(spark, land)
    got = sorted((r["x"], r["y"], r["z"]) for r in df.collect())
    assert got == [(" 5 ", None, None), ("1", "2", None), ("10", "20", "30")]
    with pytest.raises(ValueError):
        read_landing(spark, "xml", land)


def test_widened_field_keeps_its_type(spark, scratch):
    land = f"{scratch}/land"
    write(land, "ticks_1_2024-01-01_000000.json", ['{"event_id":1,"lot":5}'], 1_000)
    write(land, "ticks_2_2024-01-02_000000.json", ['{"event_id":2,"lot":"five"}'], 2_000)
    target, ck, loc = f"{scratch}/t", f"{scratch}/ck", f"{scratch}/schema"
    assert evolve.run_until_complete(lambda: evolve.ingest_ticks_evolving(spark, land, target, ck, loc)) == 1
    df = evolve.evolving_result(spark, target)
    assert dict(df.dtypes)["lot"] == "bigint"
    assert sorted((r["event_id"], r["lot"]) for r in df.collect()) == [(1, 5), (2, None)]


def test_command_line_runs_the_trips_job(spark, scratch):
    from stratum.__main__ import main

    land = f"{scratch}/land"
    head = ",".join(TRIP_COLUMNS)
    # made-up trips for the test
    write(land, "yellow_1_2024-02-01_030000.csv", [head, "7,2024-01-01 10:00:00,2024-01-01 10:10:00,1,1.5,1,N,1,2,1,9.0,0,0.5,0,0,1,12.5,2.5"])
    assert main(["trips-batch", "--landing", land, "--warehouse", f"{scratch}/wh"]) == 0
    monthly = spark.read.parquet(f"{scratch}/wh/gold/monthly_taxi_kpis").collect()
    assert [(r["trip_month"], r["total_trips"], r["avg_trip_duration"]) for r in monthly] == [("2024-01", 1, 600.0)]


def test_export_queries_read_back_the_report(spark, small):
    from stratum.plans import exports, trips

    want = sorted(map(tuple, trips.trips_monthly_kpis_query(spark, small).collect()), key=repr)
    for query in (exports.export_csv_query, exports.export_json_query, exports.export_parquet_query):
        got = sorted(map(tuple, query(spark, small).collect()), key=repr)
        assert [g[:2] for g in got] == [w[:2] for w in want]
        assert all(g[2:] == pytest.approx(w[2:]) if None not in g + w else g == w for g, w in zip(got, want))
    named = exports.export_named_query(spark, small).collect()
    assert len(named) == 1 and named[0]["file_name"].startswith("vendors_")
    assert named[0]["rows"] == V.vendor_current_query(spark, small).count()


def test_concurrent_exports_to_one_folder(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor

    df = spark.createDataFrame([(i, f"v{i}") for i in range(50)], "k int, v string").repartition(4)
    folder = f"{scratch}/out"
    with ThreadPoolExecutor(max_workers=3) as pool:
        done = list(pool.map(lambda n: export_file(df, folder, f"part{n}", "csv"), range(3)))
    assert sorted(os.listdir(folder)) == ["part0.csv", "part1.csv", "part2.csv"]
    for path in done:
        back = spark.read.option("sep", ";").option("header", True).csv(path)
        assert back.count() == 50


def test_streams_of_columnar_and_binary_files(spark, scratch):
    from stratum.streaming.ingest import append_files, read_stream

    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    for fmt in ("parquet", "orc"):
        df.write.format(fmt).save(f"{scratch}/in-{fmt}")
        out = append_files(read_stream(spark, fmt, f"{scratch}/in-{fmt}", df.schema), f"{scratch}/out-{fmt}", f"{scratch}/ck-{fmt}")
        assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    write(f"{scratch}/bin", "a.bin", ["æøå"])
    schema = "path string, modificationTime timestamp, length long, content binary"
    files = append_files(read_stream(spark, "binaryFile", f"{scratch}/bin", schema), f"{scratch}/out-bin", f"{scratch}/ck-bin")
    row = files.collect()[0]
    assert bytes(row["content"]).decode("utf-8") == "æøå\n" and row["length"] == len(row["content"])
    with pytest.raises(ValueError):
        read_stream(spark, "avro", f"{scratch}/bin")


def test_export_in_parallel_parts(spark, scratch):
    df = spark.createDataFrame([(i,) for i in range(100)], "k int").repartition(3)
    done = export_file(df, f"{scratch}/parts", "big", "json", compress=True, single_file=False)
    names = sorted(os.listdir(f"{scratch}/parts"))
    assert names == ["big_part00000.json.gz", "big_part00001.json.gz", "big_part00002.json.gz"] and len(done) == 3
    assert spark.read.json(f"{scratch}/parts").count() == 100


def test_landing_schema_by_format(spark, scratch):
    from stratum.sources.landing import landing_schema

    write(f"{scratch}/j", "a.json", ['{"a":1,"b":{"c":2.5}}'])
    assert landing_schema(spark, "json", f"{scratch}/j").simpleString() == "struct<a:string,b:struct<c:string>>"
    assert landing_schema(spark, "json", f"{scratch}/j", all_strings=False).simpleString() == (
        "struct<a:bigint,b:struct<c:double>>"
    )
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{scratch}/p/part=1")
    spark.createDataFrame([("y",)], "y string").write.parquet(f"{scratch}/p/part=2")
    assert sorted(landing_schema(spark, "parquet", f"{scratch}/p").fieldNames()) == ["part", "x", "y"]


def test_rows_carry_their_file_and_delivery_stamp(spark, scratch):
    import datetime as dt

    from stratum.sources.landing import read_text_landing, with_file_columns

    write(f"{scratch}/t", "feed_1_2024-03-05_061500.txt", ["one", "two"])
    rows = with_file_columns(read_text_landing(spark, f"{scratch}/t")).collect()
    assert {(r["file_name"], r["file_ts"]) for r in rows} == {
        ("feed_1_2024-03-05_061500.txt", dt.datetime(2024, 3, 5, 6, 15))
    }
