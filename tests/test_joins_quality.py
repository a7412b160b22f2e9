"""Interval join and weighted star aggregate against brute force; quality rules."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stratum.operators.joins import asof_join, interval_join, star_join, version_seconds, weighted_star_aggregate
from stratum.plans.prices import convert_ticks


def ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def test_interval_join_bounds(spark):
    ticks = spark.createDataFrame(
        [(1, 1, ts(1, 12)), (2, 1, ts(3)), (3, 1, ts(9)), (4, 3, ts(2)), (5, None, ts(2)), (6, 1, None), (7, 1, ts(1))],
        "id int, k int, t timestamp",
    )
    versions = spark.createDataFrame(
        [(1, 10.0, ts(1, 6), ts(3)), (1, 11.0, ts(3), ts(5)), (1, 12.0, ts(5), None)],
        "k2 int, v double, s timestamp, e timestamp",
    )
    for bucket in (3600, 86400, 10 * 86400):
        closed = interval_join(ticks, versions, "k", "k2", "t", "s", "e", "closed", bucket)
        half = interval_join(ticks, versions, "k", "k2", "t", "s", "e", "half_open", bucket)
        c = sorted((r["id"], r["v"]) for r in closed.collect())
        h = sorted((r["id"], r["v"]) for r in half.collect())
        # the boundary tick meets both closed versions; the open version never matches closed
        assert c == [(1, 10.0), (2, 10.0), (2, 11.0), (3, None), (4, None), (5, None), (6, None), (7, None)]
        assert h == [(1, 10.0), (2, 11.0), (3, 12.0), (4, None), (5, None), (6, None), (7, None)]


def test_asof_join_equals_comparing_all_versions(spark):
    random.seed(4)
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(hours=n)
    versions = []
    for key in range(6):  # with gaps, an open end for some, and versions of no length
        ends = sorted(random.sample(range(2000), 8))
        versions += [(key, f"{key}-{a}", day(a), day(b)) for a, b in zip(ends[::2], ends[1::2], strict=True)]
        versions += [(key, "last", day(ends[-1]), None)] * (key % 2) + [(key, "none", day(ends[0]), day(ends[0]))]
    far = [(-1, 1, dt.datetime(9999, 1, 1)), (-2, 0, dt.datetime(1900, 1, 1)), (-3, None, day(3)), (-4, 2, None), (-5, 2, None)]
    rows = [(i, random.randint(0, 7), day(random.randint(-50, 2100))) for i in range(600)] + far
    left = spark.createDataFrame(rows, "id int, k int, t timestamp")
    right = spark.createDataFrame(versions, "k2 int, v string, s timestamp, e timestamp")
    want = {(i, next((v for key, v, s, e in versions if key == k and t and s <= t and (e is None or t < e)), None)) for i, k, t in rows}
    for width in (3600, 86400, 90 * 86400):
        got = asof_join(left, right, "k", "k2", "t", "s", "e", width).collect()
        assert len(got) == len(rows) and {(r.id, r.v) for r in got} == want


def test_ticks_meet_few_versions_when_rates_come_every_minute(spark):
    minute = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(minutes=n)
    rates = [(1, float(n), minute(n), minute(n + 1)) for n in range(2880)] + [(1, 2880.0, minute(2880), None)]
    history = spark.createDataFrame(rates, "currency_id int, value double, __START_AT timestamp, __END_AT timestamp")
    assert version_seconds(history) == 60
    assert version_seconds(history, most=30) == 30
    assert version_seconds(history.where("__END_AT IS NULL")) == 86400
    ticks = spark.createDataFrame([(n, 1, minute(n + 0.5)) for n in range(0, 2880, 7)], "id int, nok_id int, timestamp timestamp")
    for bounds in ("closed", "half_open"):
        met = convert_ticks(ticks, history, bounds)
        assert {(r.id, r.usd_nok) for r in met.collect()} == {(n, float(n)) for n in range(0, 2880, 7)}
        plan = met._jdf.queryExecution().optimizedPlan().toString()
        assert "86400" not in plan  # a day holds 1,440 versions


def test_weighted_star_equals_joined_rows(spark):
    fact = spark.createDataFrame(
        [("a", "d1", 10), ("a", "d1", 10), ("b", "d1", None), ("c", "d2", 30), (None, "d2", 5)],
        "article_id string, day string, wc int",
    )
    d1 = spark.createDataFrame([("a", 1), ("a", 2), ("c", 1)], "article_id string, x int")
    d2 = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), (None, 9)], "article_id string, y int")
    got = weighted_star_aggregate(fact, "article_id", [d1, d2], {"day": F.col("day")}, "n", "wc", "avg_wc")
    joined = fact.join(d1, "article_id", "left").join(d2, "article_id", "left")
    want = joined.groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.avg("wc").alias("avg_wc"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_share_view_and_keyed_join(spark):
    from stratum.operators.joins import keyed_left_join
    from stratum.sinks.tables import share_view

    facts = spark.createDataFrame([("12",), ("12.0",), ("12.5",), ("x",), (None,)], "VendorID string")
    dim = share_view(spark.createDataFrame([(12, 7)], "VendorID int, ownerID int"), "current_owners")
    assert spark.table("current_owners").count() == 1
    got = sorted(keyed_left_join(facts, dim, "VendorID", "VendorID", key_as_int=True).collect(), key=repr)
    expected = [("12", 7), ("12.0", 7), ("12.5", None), ("x", None), (None, None)]
    assert [tuple(r) for r in got] == sorted(expected, key=repr)


def test_star_join_keeps_facts_and_multiplies_rows(spark):
    fact = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, n int")
    one = spark.createDataFrame([("a", "x"), ("a", "y"), (None, "z")], "k string, p string")
    two = spark.createDataFrame([("a", "u"), ("a", "v"), ("c", "w")], "k string, q string")
    got = sorted(map(tuple, star_join(fact, "k", [one, two]).collect()), key=repr)
    pairs = [("a", 1, p, q) for p in "xy" for q in "uv"]
    assert got == sorted([*pairs, ("b", 2, None, None), (None, 3, None, None)], key=repr)
