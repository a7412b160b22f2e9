"""Maintained tables touch only the keys a delivery changed; the rows are made up for these tests."""

import glob
import os

from stratum.plans import prices as P
from stratum.sources.schemas import RATE_DDL
from stratum.streaming import cdc
from stratum.streaming.feeds import ingest_rates

VENDORS = "VendorID;name;city;email;ownerID;operation;sequenceNum"
RATES = "event_id;currency_id;currency;value;timestamp"


def deliver(folder, name, *lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as f:
        f.write("\n".join(lines) + "\n")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_only_changed_vendors_are_rebuilt_and_written(spark, scratch):
    land, state = f"{scratch}/in", f"{scratch}/state"
    deliver(land, "vendor_1_2024-01-01_000000.csv", VENDORS, "1;A;x;;1;INSERT;1", "2;B;y;;2;INSERT;2", ";N;y;;2;INSERT;2")
    files = lambda: {f for f in glob.glob(f"{state}/history/*/*.parquet")}
    cdc.maintain_vendor_table(spark, land, state)
    first = files()
    deliver(land, "vendor_2_2024-01-02_000000.csv", VENDORS, "2;;;;;DELETE;4", ";M;y;;2;UPDATE;3", ";;;;;TRUNCATE;9")
    table = cdc.maintain_vendor_table(spark, land, state)
    # Vendor 1 has a bucket of its own, whose file stays; Spark reads the folder as it is.
    assert len(first & files()) == 1 and spark.read.parquet(*(first & files())).first().VendorID == 1
    assert rows(spark.read.parquet(f"{state}/history").drop("key_bucket")) == rows(table)
    expected = [(1, "A", "x", None, 1, 1, None), (2, "B", "y", None, 2, 2, 4), (None, "M", "y", None, 2, 3, None), (None, "N", "y", None, 2, 2, 3)]
    assert rows(table) == sorted(expected, key=repr)
    before, after = cdc.before_and_after(spark, state, "history", since=0)
    assert {r.VendorID for r in before.union(after).collect()} == {2, None}
    assert rows(before) == sorted([(2, "B", "y", None, 2, 2, None), (None, "N", "y", None, 2, 2, None)], key=repr)


def test_deleted_vendor_stays_away(spark, scratch):
    land, state = f"{scratch}/in", f"{scratch}/state"
    deliver(land, "vendor_1_2024-01-01_000000.csv", VENDORS, "1;A;x;;1;INSERT;1", "2;B;y;;2;INSERT;2")
    deliveries = ["2;;;;;DELETE;4", "1;C;x;;1;UPDATE;5", "3;D;x;;1;INSERT;6", ";;;;;TRUNCATE;5"]
    names = []
    for i, line in enumerate(["", *deliveries]):
        if line:
            deliver(land, f"vendor_{i + 1}_2024-01-0{i + 1}_000000.csv", VENDORS, line)
        table = cdc.maintain_vendor_table(spark, land, state, "latest")
        names.append(sorted(r.name for r in table.collect()))
    assert names == [["A", "B"], ["A"], ["C"], ["C", "D"], ["D"]]


def test_rate_history_reports_what_the_newest_file_changed(spark, scratch):
    land, raw, state = f"{scratch}/in", f"{scratch}/raw", f"{scratch}/state"

    def run():
        ingest_rates(spark, land, raw, f"{scratch}/ck")
        return cdc.maintain_rate_history(spark, raw, state)

    os.makedirs(land)
    assert run().count() == 0 and cdc.last_batch(spark, state) == -1
    first = ["1;1;NOK;10.0;2024-01-01 00:00:00", "2;1;NOK;11.0;2024-03-01 00:00:00", "3;2;SEK;9.0;2024-01-01 00:00:00"]
    deliver(land, "currency_1_2024-03-01-000000.csv", RATES, *first)
    run()
    since = cdc.last_batch(spark, state)
    # a late rate, a tie with a greater event, an exact repeat
    second = ["4;1;NOK;10.5;2024-02-01 00:00:00", "5;1;NOK;11.5;2024-03-01 00:00:00", first[2]]
    deliver(land, "currency_2_2024-03-02-000000.csv", RATES, *second)
    history = run()
    everything = spark.read.option("sep", ";").option("header", True).schema(RATE_DDL).csv(land)
    assert rows(history) == rows(P.rate_history(everything))
    changes = cdc.rate_history_changes(spark, state, since).collect()
    assert {(r.currency_id, r["__START_AT"].month, r.change, r.event_id) for r in changes} == {
        (1, 1, "changed", 1), (1, 2, "added", 4), (1, 3, "changed", 5)
    }
