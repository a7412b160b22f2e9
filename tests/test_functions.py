"""Casts and time helpers on values built here, including malformed ones."""

import datetime as dt

from pyspark.sql import functions as F

from stratum.functions import (
    duration_seconds,
    file_stamp,
    lenient_float,
    lenient_int,
    strict_int,
    utc_timestamp,
)


def values(spark, col, rows):
    df = spark.createDataFrame([(r,) for r in rows], "x string")
    return [r[0] for r in df.select(col(F.col("x"))).collect()]


def test_integer_casts(spark):
    rows = ["2", "2.0", " 3 ", "-4", "+5", "12.5", "1e3", "N/A", "", None, "99999999999"]
    assert values(spark, lenient_int, rows) == [2, 2, 3, -4, 5, 12, None, None, None, None, None]
    assert values(spark, strict_int, rows) == [2, None, None, -4, 5, None, None, None, None, None, None]


def test_float_and_timestamp_casts(spark):
    assert values(spark, lenient_float, ["1.5", "-0.25", "N/A", None]) == [1.5, -0.25, None, None]
    got = values(spark, utc_timestamp, ["2024-03-01 10:00:00", "0000-00-00 00:00:00", "2024-02-30 00:00:00", None])
    assert got == [dt.datetime(2024, 3, 1, 10, 0), None, None, None]


def test_file_stamp(spark):
    names = [
        "yellow_000001_2024-03-01_030000.csv",
        "currency_0000001_2024-05-26-093600.csv",
        "ticks_1_2024-01-19_071200.json.gz",
        "articles_1_2024-05-02_000000_p03.json",
        "short.csv",
        "bad_2024-13-01_000000.csv",
        "noextension_2024-01-01_000000",
        None,
    ]
    got = values(spark, file_stamp, names)
    assert got == [
        dt.datetime(2024, 3, 1, 3, 0),
        dt.datetime(2024, 5, 26, 9, 36),
        dt.datetime(2024, 1, 19, 7, 12),
        None,
        None,
        None,
        dt.datetime(2024, 1, 1, 0, 0),
        None,
    ]


def test_duration_keeps_sign(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 9, 59, 30)), (None, dt.datetime(2024, 1, 1))],
        "a timestamp, b timestamp",
    )
    assert [r[0] for r in df.select(duration_seconds("b", "a")).collect()] == [-30, None]
