"""CSV streams bound by header name, on small made-up files."""

import json

import pytest
from test_streaming import write
from stratum.streaming import evolve, feeds
from stratum.sources.landing import read_csv_landing
from stratum.sources.schemas import TRIP_COLUMNS


def test_new_trip_columns_in_one_place_stay_apart(spark, scratch):
    land, base = f"{scratch}/land", ",".join(["1"] * len(TRIP_COLUMNS))
    write(land, "y_1_2024-01-01_000000.csv", [",".join([*TRIP_COLUMNS, "airport_fee"]), f"{base},2.5"], 1_000)
    write(land, "y_2_2024-01-02_000000.csv", [",".join([*TRIP_COLUMNS, "cbd_fee"]), f"{base},0.75"], 2_000)
    run = lambda: evolve.ingest_trips_evolving(spark, land, f"{scratch}/t", f"{scratch}/ck", f"{scratch}/schema")
    assert evolve.run_until_complete(run) == 2
    got = {(r.airport_fee, r.cbd_fee) for r in evolve.evolving_result(spark, f"{scratch}/t").collect()}
    assert got == {(2.5, None), (None, 0.75)}


def test_rates_in_another_column_order(spark, scratch):
    land = f"{scratch}/land"
    write(land, "currency_1_2024-01-01-000000.csv", ["currency_id;event_id;value;currency;timestamp", "1;900;10.5;NOK;2024-01-01 00:00:00"])
    got = feeds.ingest_rates(spark, land, f"{scratch}/t", f"{scratch}/ck").first()
    assert (got.event_id, got.currency_id, got.currency, got.value) == (900, 1, "NOK", 10.5)
    write(land, "currency_2_2024-01-02-000000.csv", ["event_id;surprise", "1;2"])
    with pytest.raises(Exception, match="surprise"):
        feeds.ingest_rates(spark, land, f"{scratch}/t", f"{scratch}/ck")


def test_batch_reader_groups_files_by_header(spark, scratch):
    land = f"{scratch}/land"
    write(land, "a 1+2%.csv", ["x;y", "1;2"])
    write(land, "b.csv", ["", "y;x", "4;3", "", "6;5"])
    write(land, "c.csv", ["x;y"])
    write(land, "d.csv", ["z;x", '7;"8', '9"'])
    write(land, "e.csv", [])
    got = read_csv_landing(spark, land)
    assert {tuple(r[c] for c in "xyz") for r in got.collect()} == {("1", "2", None), ("3", "4", None), ("5", "6", None), ("8", None, "7"), (None, None, '9"')}
