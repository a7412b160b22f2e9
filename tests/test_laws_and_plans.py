"""Laws the reports must keep, the general change API, and plan shapes."""

import pytest
from pyspark.sql import functions as F

from stratum.operators.cdc import apply_changes, current_rows
from stratum.operators.nested import expand_struct, explode_array
from stratum.plans import prices as P
from stratum.plans import trips as T
from stratum.plans import vendors as V


def test_monthly_equals_sum_of_daily(spark, small):
    typed = T.trips_clean_query(spark, small)
    partials = T.daily_partials(typed)
    daily = T.kpis_from_partials(partials, F.col("trip_date"), "trip_date")
    monthly = {r["trip_month"]: r for r in T.monthly_kpis(typed).collect()}
    summed = (
        daily.groupBy(F.date_format("trip_date", "yyyy-MM").alias("m"))
        .agg(F.sum("total_trips").alias("n"), F.sum("total_revenue").alias("rev"))
        .collect()
    )
    for r in summed:
        assert monthly[r["m"]]["total_trips"] == r["n"]
        if r["rev"] is not None:
            assert monthly[r["m"]]["total_revenue"] == pytest.approx(r["rev"], rel=1e-9)
    assert sum(m["total_trips"] for m in monthly.values()) == typed.count()


def test_rate_history_laws(spark, small):
    hist = P.rate_history_query(spark, small)
    open_per_currency = hist.groupBy("currency_id").agg(F.count_if(F.col("__END_AT").isNull()).alias("n"))
    assert {r["n"] for r in open_per_currency.collect()} == {1}
    assert hist.count() == hist.select("currency_id", "__START_AT").distinct().count()


def test_vendor_versions_never_overlap(spark, small):
    hist = V.vendor_history_query(spark, small).alias("a")
    other = V.vendor_history_query(spark, small).alias("b")
    overlap = hist.join(
        other,
        (F.col("a.VendorID") == F.col("b.VendorID"))
        & (F.col("a.__START_AT") < F.col("b.__START_AT"))
        & (F.col("a.__END_AT").isNull() | (F.col("a.__END_AT") > F.col("b.__START_AT"))),
    )
    assert overlap.count() == 0
    assert hist.where("__END_AT IS NULL").groupBy("VendorID").count().where("count > 1").count() == 0


def test_apply_changes_matches_vendor_tables(spark, small):
    changes = V.delivered_changes(spark, small)
    t1 = apply_changes(changes, ["VendorID"], "sequenceNum", stored_as_scd_type=1)
    assert sorted(map(tuple, t1.collect())) == sorted(map(tuple, V.scd1_latest_query(spark, small).collect()))
    t2 = apply_changes(changes, ["VendorID"], "sequenceNum", stored_as_scd_type=2, sequence_bucket=64)
    assert t2.columns == V.HISTORY_COLUMNS
    assert sorted(map(tuple, t2.collect()), key=str) == sorted(map(tuple, V.vendor_history_query(spark, small).collect()), key=str)
    assert current_rows(t2).count() == V.vendor_current_query(spark, small).count()
    t3 = apply_changes(
        changes, ["VendorID"], "sequenceNum", except_column_list=["operation", "sequenceNum", "email"]
    )
    assert "email" not in t3.columns


def test_explode_and_expand(spark):
    df = spark.createDataFrame([(1, [(1, "a"), (2, "b")]), (2, [])], "id int, xs array<struct<n:int,s:string>>")
    out = expand_struct(explode_array(df, "xs"), "xs", 1)
    assert out.columns == ["id", "xs_n_1", "xs_s_1"]
    assert sorted(map(tuple, out.collect()), key=str) == sorted([(1, 1, "a"), (1, 2, "b"), (2, None, None)], key=str)


PLAN_QUERIES = [
    P.prices_daily_avg_query,
    P.prices_daily_avg_half_open_query,
    V.vendor_history_query,
    V.cdc_ignore_nulls_query,
    T.trips_monthly_kpis_query,
]


@pytest.mark.parametrize("query", PLAN_QUERIES, ids=[q.__name__ for q in PLAN_QUERIES])
def test_plans_stay_in_the_jvm_without_pair_products(spark, small, query):
    plan = query(spark, small)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def _formatted_plan(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scans_read_only_needed_columns(spark, small):
    plan = _formatted_plan(T.monthly_kpis(T.clean_trips(T.delivered_raw_trips(spark, small))))
    assert (
        "ReadSchema: struct<tpep_pickup_datetime:string,tpep_dropoff_datetime:string,"
        "fare_amount:string,total_amount:string>" in plan
    )
    plan = _formatted_plan(V.vendor_history(V.delivered_changes(spark, small), width=None))
    assert "PushedFilters: [Or(IsNull(operation),Not(EqualTo(operation,TRUNCATE)))]" in plan


def test_apply_changes_tie_break_column(spark):
    rows = [
        (1, "A", 5, "INSERT", 1, 10),
        (1, "B", 5, "UPDATE", 1, 20),  # same sequence, later arrival wins by the tie-break column
        (2, "C", 5, "INSERT", 1, 30),
        (2, None, None, "DELETE", 1, 5),  # without a tie-break a delete would win this tie
    ]
    df = spark.createDataFrame(rows, "k int, name string, owner int, operation string, seq int, arrival int")
    out = apply_changes(df, ["k"], "seq", except_column_list=["operation", "seq", "arrival"], tie_break=["arrival"])
    assert sorted(map(tuple, out.collect())) == [(1, "B", 5), (2, "C", 5)]
    plain = apply_changes(df, ["k"], "seq", except_column_list=["operation", "seq", "arrival"])
    assert sorted(map(tuple, plain.collect())) == [(1, "B", 5)]


def test_apply_changes_can_require_keys_and_sequences(spark):
    df = spark.createDataFrame(
        [(1, "A", "INSERT", 1), (None, None, "TRUNCATE", 2), (None, "B", "INSERT", 3)],
        "k int, name string, operation string, sequenceNum int",
    )
    assert apply_changes(df, ["k"], "sequenceNum").count() == 1
    with pytest.raises(ValueError, match="1 events without a key"):
        apply_changes(df, ["k"], "sequenceNum", require_valid=True)
