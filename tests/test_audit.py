"""The quality log of delivered files, and reports on months and authors; made-up rows."""

import datetime as dt

from test_streaming import write

from stratum.plans import articles, trips
from stratum.sources.schemas import TRIP_COLUMNS
from stratum.streaming.audit import ingest_audited


def test_log_counts_each_file_once(spark, scratch):
    land = f"{scratch}/rates"
    write(land, "currency_1_2024-01-01-000000.csv", ["event_id;value", "1;2.5", "2;", "3;-1"], 1_000)
    run = lambda: {(r.file_name[:10], r.failing, r.total) for r in ingest_audited(spark, {"fx_rates": land}, f"{scratch}/st").collect()}
    assert run() == run() == {("currency_1", 2, 3)}
    write(land, "currency_2_2024-01-02-000000.csv", ["value;event_id", "7;4"], 2_000)
    assert run() == {("currency_1", 2, 3), ("currency_2", 0, 1)}
    raw = spark.read.parquet(f"{scratch}/st/raw/fx_rates")
    assert sorted((r.event_id, r.value) for r in raw.where("value IS NOT NULL").collect()) == [(1, 2.5), (3, -1.0), (4, 7.0)]


def test_month_restatements(spark):
    trip = lambda at, total, file: (*(at if c == "tpep_pickup_datetime" else total if c == "total_amount" else None for c in TRIP_COLUMNS), file)
    one, two = "y_9_2024-02-01_000000.csv", "y_1_2024-03-01_000000.csv"
    rows = [trip("2024-01-05 10:00:00", "5", one), trip("2024-01-05 10:00:00", "5", one), trip(None, None, one)]
    rows += [trip("2024-01-05 10:00:00", "5", two), trip("2024-01-06 10:00:00", "n/a", two), trip("2024-02-01 10:00:00", "1", two)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*TRIP_COLUMNS, "file_name"]))
    assert set(map(tuple, trips.month_restatements(df).collect())) == {
        ("2024-01", one, 2, 10.0, 0, 2, 10.0), ("2024-01", two, 2, 5.0, 1, 4, 15.0), (None, one, 1, None, 0, 1, None), ("2024-02", two, 1, 1.0, 0, 1, 1.0),
    }


def test_authors_monthly(spark):
    day = dt.datetime(2024, 1, 5)
    fact = spark.createDataFrame([("a", day, 5), ("a", day, 5), ("b", None, None), (None, day, 9), ("c", day, 7)], "article_id string, pub_date timestamp, word_count long")
    names = [("a", "X", "Y"), ("a", "X", None), ("b", "X", "Y"), ("b", None, None), (None, "X", "Y"), ("c", "X", "Y"), ("c", "X", "Y")]
    byline = spark.createDataFrame(names, "article_id string, byline_firstname string, byline_lastname string")
    got = set(map(tuple, articles.authors_monthly(fact, byline).collect()))
    assert got == {("X", "Y", "2024-01", 2, 1, 12), ("X", None, "2024-01", 1, 1, 5), ("X", "Y", None, 1, 0, None)}
