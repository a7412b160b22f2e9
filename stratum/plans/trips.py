"""Trips: landing CSV -> raw text table -> typed table -> daily and monthly KPIs.

Raw keeps every field as written.  The typed table casts leniently (bad text
becomes NULL, never an error) and adds the trip duration; no row is removed.
KPIs per pickup day and month: trip count, average fare, revenue and
average duration, with NULLs skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions import (
    duration_seconds,
    file_stamp,
    lenient_float,
    lenient_int,
    month_label,
    to_day,
    strict_timestamp,
)
from stratum.operators.columns import cast_columns
from stratum.plans.common import feed_table
from stratum.session import checkpointed, use_pipeline_conf
from stratum.sinks.tables import save_table, table_writer
from stratum.sources.landing import read_csv_landing
from stratum.sources.schemas import TRIP_COLUMNS, TRIP_LATE_COLUMNS

RAW = "bronze.taxi_trips"
TYPED = "silver.taxi_trips"
DAILY = "gold.daily_taxi_kpis"
MONTHLY = "gold.monthly_taxi_kpis"

MONEY = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]

# How each raw text column is typed; unlisted columns stay text.
TRIP_CASTS = {
    "VendorID": lenient_int,
    "tpep_pickup_datetime": strict_timestamp,
    "tpep_dropoff_datetime": strict_timestamp,
    "passenger_count": lenient_int,
    "trip_distance": lenient_float,
    "RatecodeID": lenient_int,
    **{c: lenient_float for c in MONEY},
}

RAW_COLUMNS = TRIP_COLUMNS + TRIP_LATE_COLUMNS


def raw_trips(spark: SparkSession, landing: str) -> DataFrame:
    """Every trip CSV line as text, columns bound by header name."""
    df = read_csv_landing(spark, landing, delimiter=",", header=True)
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in RAW_COLUMNS])


def clean_trips(raw: DataFrame) -> DataFrame:
    """Lenient casts plus ``trip_duration`` (dropoff minus pickup, whole seconds)."""
    typed = cast_columns(raw, TRIP_CASTS)
    return typed.withColumn(
        "trip_duration", duration_seconds("tpep_dropoff_datetime", "tpep_pickup_datetime")
    ).select(*RAW_COLUMNS, "trip_duration")


def _kpi_aggs():
    return [
        F.count(F.lit(1)).alias("total_trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("trip_duration").alias("avg_trip_duration"),
    ]


def daily_kpis(typed: DataFrame) -> DataFrame:
    return typed.groupBy(to_day("tpep_pickup_datetime").alias("trip_date")).agg(*_kpi_aggs())


def monthly_kpis(typed: DataFrame) -> DataFrame:
    return typed.groupBy(month_label("tpep_pickup_datetime").alias("trip_month")).agg(*_kpi_aggs())


def daily_partials(typed: DataFrame) -> DataFrame:
    """Per pickup day: counts and sums from which day and month KPIs follow."""
    return typed.groupBy(to_day("tpep_pickup_datetime").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("fare_amount").alias("fare_sum"),
        F.count("fare_amount").alias("fare_n"),
        F.sum("total_amount").alias("revenue"),
        F.sum("trip_duration").alias("dur_sum"),
        F.count("trip_duration").alias("dur_n"),
    )


def kpis_from_partials(partials: DataFrame, label, label_name: str) -> DataFrame:
    """Roll day partials up to any coarser label (the day itself, or its month)."""
    g = partials.groupBy(label.alias(label_name)).agg(
        F.sum("n").alias("n"),
        F.sum("fare_sum").alias("fare_sum"),
        F.sum("fare_n").alias("fare_n"),
        F.sum("revenue").alias("revenue"),
        F.sum("dur_sum").alias("dur_sum"),
        F.sum("dur_n").alias("dur_n"),
    )
    return g.select(
        label_name,
        F.col("n").cast("bigint").alias("total_trips"),
        F.try_divide("fare_sum", "fare_n").alias("avg_fare"),
        F.col("revenue").alias("total_revenue"),
        F.try_divide(F.col("dur_sum").cast("double"), "dur_n").alias("avg_trip_duration"),
    )


def run_batch(spark: SparkSession, landing: str, warehouse: str | None = None) -> dict[str, DataFrame]:
    """The whole batch trips job; each table is replaced, never appended.

    Tables are folders under ``warehouse``, or named tables of the catalog without one.

    The typed table is scanned once: the daily table and the monthly table are
    both rolled up from one per-day partial aggregate.
    """
    use_pipeline_conf(spark)
    save = table_writer(warehouse)
    raw = save(raw_trips(spark, landing), RAW)
    typed = save(clean_trips(raw), TYPED)
    partials = checkpointed(daily_partials(typed))
    daily = save(kpis_from_partials(partials, F.col("trip_date"), "trip_date"), DAILY)
    monthly = save(kpis_from_partials(partials, F.date_format("trip_date", "yyyy-MM"), "trip_month"), MONTHLY)
    return {RAW: raw, TYPED: typed, DAILY: daily, MONTHLY: monthly}


def month_restatements(delivered: DataFrame) -> DataFrame:
    """How each file changed its months: ``trip_month, file_name``, its trips and revenue, and the totals so far.

    ``delivered`` has the raw trips with ``file_name``; files count in order of the stamp in their
    names.  ``resent_trips`` are those that an earlier file held already, the same in every column
    but ``airport_fee``.  Equal trips of a file are counted first, so that often repeated ones
    travel as one row.
    """
    at = F.struct(F.coalesce(file_stamp("file_name").cast("string"), F.lit("")).alias("stamp"), F.col("file_name").alias("name"))
    counted = delivered.groupBy(*TRIP_COLUMNS, at.alias("_at")).agg(F.count("*").alias("n"))
    first = F.min("_at").over(Window.partitionBy(*TRIP_COLUMNS))
    typed = cast_columns(counted.withColumn("_sent", F.col("_at") > first), {c: TRIP_CASTS[c] for c in ("tpep_pickup_datetime", "total_amount")})
    revenue = F.col("total_amount").cast("double") * F.col("n")
    files = typed.groupBy(month_label("tpep_pickup_datetime").alias("trip_month"), "_at").agg(
        F.sum("n").alias("new_trips"), F.sum(revenue).alias("new_revenue"), F.sum(F.when(F.col("_sent"), F.col("n")).otherwise(0)).alias("resent_trips")
    )
    so_far = Window.partitionBy("trip_month").orderBy("_at")
    return files.select(
        "trip_month",
        F.col("_at.name").alias("file_name"),
        "new_trips",
        "new_revenue",
        "resent_trips",
        F.sum("new_trips").over(so_far).alias("total_trips"),
        F.sum("new_revenue").over(so_far).alias("total_revenue"),
    )


# Warn rules on typed trips: name -> SQL predicate (a row passes only when TRUE).
TRIP_RULES = {
    "pickup is a valid time": "tpep_pickup_datetime IS NOT NULL",
    "dropoff not before pickup": "trip_duration >= 0",
    "pickup in 2024": "year(tpep_pickup_datetime) = 2024",
    "fare not negative": "fare_amount >= 0",
}


def quality_report(typed: DataFrame) -> DataFrame:
    """Rows failing each trip rule, and all rows; nothing is removed."""
    from stratum.operators.quality import violation_counts

    return violation_counts(typed, TRIP_RULES)


def delivered_raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered trip lines as the raw table holds them (file name dropped)."""
    return feed_table(spark, tables_dir, "trip_records").select(*RAW_COLUMNS)


def trips_clean_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed trips, stored as a table."""
    return save_table(clean_trips(delivered_raw_trips(spark, tables_dir)), TYPED)


def trips_daily_kpis_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return save_table(daily_kpis(clean_trips(delivered_raw_trips(spark, tables_dir))), DAILY)


def trips_monthly_kpis_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return save_table(monthly_kpis(clean_trips(delivered_raw_trips(spark, tables_dir))), MONTHLY)


def trips_quality_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_report(clean_trips(delivered_raw_trips(spark, tables_dir)))


def month_restatements_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_restatements(feed_table(spark, tables_dir, "trip_records"))


# Expected-result SQL (DuckDB) over the delivered ``trip_records`` feed.
TRIPS_CLEAN_SQL = """
SELECT
  TRY_CAST(regexp_extract(trim(VendorID), '^([+-]?[0-9]+)(\\.[0-9]*)?$', 1) AS INTEGER) AS VendorID,
  TRY_CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
  TRY_CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
  TRY_CAST(regexp_extract(trim(passenger_count), '^([+-]?[0-9]+)(\\.[0-9]*)?$', 1) AS INTEGER) AS passenger_count,
  TRY_CAST(trip_distance AS FLOAT) AS trip_distance,
  TRY_CAST(regexp_extract(trim(RatecodeID), '^([+-]?[0-9]+)(\\.[0-9]*)?$', 1) AS INTEGER) AS RatecodeID,
  store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
  TRY_CAST(fare_amount AS FLOAT) AS fare_amount,
  TRY_CAST(extra AS FLOAT) AS extra,
  TRY_CAST(mta_tax AS FLOAT) AS mta_tax,
  TRY_CAST(tip_amount AS FLOAT) AS tip_amount,
  TRY_CAST(tolls_amount AS FLOAT) AS tolls_amount,
  TRY_CAST(improvement_surcharge AS FLOAT) AS improvement_surcharge,
  TRY_CAST(total_amount AS FLOAT) AS total_amount,
  TRY_CAST(congestion_surcharge AS FLOAT) AS congestion_surcharge,
  airport_fee,
  CAST(epoch(TRY_CAST(tpep_dropoff_datetime AS TIMESTAMP)) - epoch(TRY_CAST(tpep_pickup_datetime AS TIMESTAMP)) AS BIGINT)
    AS trip_duration
FROM trip_records
"""

TRIPS_DAILY_KPIS_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date,
       CAST(count(*) AS BIGINT) AS total_trips,
       avg(CAST(fare_amount AS DOUBLE)) AS avg_fare,
       sum(CAST(total_amount AS DOUBLE)) AS total_revenue,
       avg(trip_duration) AS avg_trip_duration
FROM ({TRIPS_CLEAN_SQL}) t
GROUP BY 1
"""

TRIPS_MONTHLY_KPIS_SQL = f"""
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS trip_month,
       CAST(count(*) AS BIGINT) AS total_trips,
       avg(CAST(fare_amount AS DOUBLE)) AS avg_fare,
       sum(CAST(total_amount AS DOUBLE)) AS total_revenue,
       avg(trip_duration) AS avg_trip_duration
FROM ({TRIPS_CLEAN_SQL}) t
GROUP BY 1
"""

TRIPS_QUALITY_REPORT_SQL = f"""
SELECT r.rule, CAST(r.failing AS BIGINT) AS failing, CAST(r.total AS BIGINT) AS total FROM (
  SELECT unnest([
    {{'rule': 'pickup is a valid time', 'failing': count_if(NOT coalesce(tpep_pickup_datetime IS NOT NULL, false)), 'total': count(*)}},
    {{'rule': 'dropoff not before pickup', 'failing': count_if(NOT coalesce(trip_duration >= 0, false)), 'total': count(*)}},
    {{'rule': 'pickup in 2024', 'failing': count_if(NOT coalesce(year(tpep_pickup_datetime) = 2024, false)), 'total': count(*)}},
    {{'rule': 'fare not negative', 'failing': count_if(NOT coalesce(fare_amount >= 0, false)), 'total': count(*)}}
  ]) AS r FROM ({TRIPS_CLEAN_SQL}) t
) x
"""

MONTH_RESTATEMENTS_SQL = f"""
WITH t AS (
  SELECT *, (regexp_extract(file_name, '([0-9-]+_[0-9]+)[.]', 1), file_name) AS arrival FROM trip_records
), s AS (
  SELECT *, arrival > min(arrival) OVER (PARTITION BY {", ".join(TRIP_COLUMNS)}) AS sent FROM t
), f AS (
  SELECT strftime(TRY_CAST(tpep_pickup_datetime AS TIMESTAMP), '%Y-%m') AS trip_month, file_name, arrival, count(*) AS new_trips,
         sum(CAST(TRY_CAST(total_amount AS FLOAT) AS DOUBLE)) AS new_revenue, count_if(sent) AS resent_trips
  FROM s GROUP BY ALL
)
SELECT trip_month, file_name, new_trips, new_revenue, CAST(resent_trips AS BIGINT) AS resent_trips,
       CAST(sum(new_trips) OVER w AS BIGINT) AS total_trips, sum(new_revenue) OVER w AS total_revenue
FROM f WINDOW w AS (PARTITION BY trip_month ORDER BY arrival)
"""
