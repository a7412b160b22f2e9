"""Vendors: change feed -> type 2 history -> current vendors -> monthly trip KPIs.

The change feed has ``VendorID``, the payload (name, city, email, ownerID),
``operation`` (INSERT, UPDATE, DELETE or TRUNCATE) and ``sequenceNum``.  The
sequence decides the order of changes, never their arrival.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratum import paths
from stratum.functions import duration_seconds, file_stamp, month_label, strict_double, utc_timestamp
from stratum.functions.casts import whole_number
from stratum.operators.cdc import (
    END,
    START,
    collapse_ties,
    delete_flag,
    drop_truncated,
    scd1,
    scd1_ignore_nulls,
    scd2,
)
from stratum.operators.columns import rename_columns, suffix_columns
from stratum.operators.joins import interval_join, keyed_left_join
from stratum.plans.common import feed_table
from stratum.session import shared_folder
from stratum.sinks.tables import name_folder, save_table, share_view
from stratum.sources.schemas import ddl_names

KEY = "VendorID"
SEQ = "sequenceNum"
PAYLOAD = ["name", "city", "email", "ownerID"]
CHANGE_COLUMNS = [KEY, *PAYLOAD, "operation", SEQ]
HISTORY_COLUMNS = [KEY, *PAYLOAD, START, END]

RAW_CHANGES = "bronze.vendor"
HISTORY = "bronze.vendor_cdc"
HISTORY_COPY = "silver.vendor"
CURRENT = "gold.vendor"
LATEST = "silver.vendor_latest"
MONTHLY_KPIS = "gold.taxi_trips_monthly_kpi"
OWNER_REVENUE = "gold.owner_monthly_revenue"
OWNER_STATEMENTS = "gold.owner_statements"
STATEMENT_DDL = "VendorID STRING, tpep_pickup_datetime TIMESTAMP, tpep_dropoff_datetime TIMESTAMP, fare_amount DOUBLE, total_amount DOUBLE"

# Sequence numbers per bucket when ordering one vendor's changes (see
# stratum.operators.sequence); a busy vendor is spread over many buckets.
SEQ_BUCKET = 1 << 20


def _is_delete():
    return delete_flag("operation", "DELETE")


def _upserts_and_deletes(changes: DataFrame) -> DataFrame:
    """Drop TRUNCATE rows; they do not affect the history."""
    return changes.where(F.col("operation").isNull() | (F.col("operation") != "TRUNCATE"))


def _collapsed(changes: DataFrame, sequence: str = SEQ) -> DataFrame:
    ev = changes.withColumn("_is_del", _is_delete())
    return collapse_ties(ev, [KEY], sequence, ["_is_del", *PAYLOAD], ["_is_del", *PAYLOAD])


def vendor_history(
    changes: DataFrame, width: int | None = SEQ_BUCKET
) -> DataFrame:
    """Type 2 history: one row per vendor version, validity in sequence numbers."""
    kept = _upserts_and_deletes(changes)
    hist = scd2(_collapsed(kept), [KEY], SEQ, PAYLOAD, is_delete=F.col("_is_del"), width=width)
    return hist.select(*HISTORY_COLUMNS)


def vendor_history_untracked(
    changes: DataFrame,
    untracked: tuple[str, ...] = ("email",),
    width: int | None = SEQ_BUCKET,
) -> DataFrame:
    """Type 2 history where changes to ``untracked`` columns open no version;
    a version shows their last value within it."""
    kept = _upserts_and_deletes(changes)
    ev = _collapsed(kept)
    tracked = [c for c in PAYLOAD if c not in untracked]
    hist = scd2(
        ev,
        [KEY],
        SEQ,
        tracked,
        is_delete=F.col("_is_del"),
        untracked=list(untracked),
        width=width,
    )
    return hist.select(*HISTORY_COLUMNS)


def vendor_history_by_arrival(
    changes: DataFrame, width: int | None = 7 * 86400
) -> DataFrame:
    """Type 2 history ordered by the file's delivery stamp, then ``sequenceNum``.

    Needs ``file_name``; validity bounds are delivery stamps (TIMESTAMP).
    """
    ev = _upserts_and_deletes(changes).withColumn(
        "_ord", F.struct(file_stamp("file_name").alias("ts"), F.col(SEQ).alias("seq"))
    )
    ev = _collapsed(ev, "_ord")
    hist = scd2(
        ev,
        [KEY],
        "_ord",
        PAYLOAD,
        is_delete=F.col("_is_del"),
        width=width,
        numeric_sequence=F.unix_seconds(F.col("_ord.ts")),
    )
    return hist.select(
        KEY, *PAYLOAD, F.col(f"{START}.ts").alias(START), F.col(f"{END}.ts").alias(END)
    )


def current_vendors(history: DataFrame) -> DataFrame:
    """Open versions only, validity columns kept."""
    return history.where(F.col(END).isNull())


def latest_vendors(changes: DataFrame) -> DataFrame:
    """Type 1 state: truncate, tie collapse and deletes applied."""
    kept = drop_truncated(changes, SEQ)
    return scd1(kept, [KEY], SEQ, PAYLOAD, _is_delete())


def latest_vendors_ignore_nulls(changes: DataFrame) -> DataFrame:
    """Type 1 state where a NULL in an update keeps the earlier value."""
    kept = drop_truncated(changes, SEQ)
    return scd1_ignore_nulls(kept, [KEY], SEQ, PAYLOAD, _is_delete())


def vendor_monthly_kpis(trips: DataFrame, current: DataFrame) -> DataFrame:
    """Trip KPIs per (trip VendorID text, current owner, pickup month).

    ``trips`` follows the streamed trip schema (VendorID text, DOUBLE money).
    The vendor key is read as a number ('12.0' meets 12); all of a vendor's
    trips go to its current owner.
    """
    return monthly_kpis_from_partials(trip_partials(trips), current)


def trip_partials(trips: DataFrame) -> DataFrame:
    """Additive per-(VendorID text, pickup month) sums and counts of streamed trips.

    Partials of disjoint sets of trips add up, so new trips only ever add rows
    here and the KPI table follows from the sum of all partials.
    """
    dur = duration_seconds("tpep_dropoff_datetime", "tpep_pickup_datetime")
    return trips.groupBy(KEY, month_label("tpep_pickup_datetime").alias("trip_month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("fare_amount").alias("fare_sum"),
        F.count("fare_amount").alias("fare_n"),
        F.sum("total_amount").alias("revenue"),
        F.count("total_amount").alias("revenue_n"),
        F.sum(dur).alias("dur_sum"),
        F.count(dur).alias("dur_n"),
    )


def monthly_kpis_from_partials(partials: DataFrame, current: DataFrame) -> DataFrame:
    """The monthly vendor KPI table from trip partials and the current vendors.

    Partials are summed per (VendorID text, month) first; only those rows meet
    the current owners, so the join input is vendors x months, not trips.
    """
    sums = partials.groupBy(KEY, "trip_month").agg(
        *[F.sum(c).alias(c) for c in ("n", "fare_sum", "fare_n", "revenue", "revenue_n", "dur_sum", "dur_n")]
    )
    owners = current.select(KEY, "ownerID")
    joined = keyed_left_join(sums, owners, KEY, KEY, key_as_int=True)
    return joined.select(
        KEY,
        "ownerID",
        "trip_month",
        F.col("n").cast("bigint").alias("total_trips"),
        F.try_divide("fare_sum", "fare_n").alias("avg_fare"),
        F.when(F.col("revenue_n") > 0, F.col("revenue")).alias("total_revenue"),
        F.try_divide(F.col("dur_sum").cast("double"), "dur_n").alias("avg_trip_duration"),
    )


def owned_trips(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Every trip with the ``ownerID`` of the company that owned its vendor at pickup time.

    ``history`` has delivery times as validity bounds (:func:`vendor_history_by_arrival`).
    Trips of unknown vendors, without a pickup time, or from a time when the vendor had no
    version have no owner.  Vendors change owners over years, so versions and trips meet
    in buckets of 30 days.
    """
    rides = trips.withColumn("_vendor", whole_number(F.col(KEY)))
    owned = history.select(F.col(KEY).alias("_known"), "ownerID", START, END)
    met = interval_join(rides, owned, "_vendor", "_known", "tpep_pickup_datetime", bounds="half_open", bucket_seconds=30 * 86400)
    return met.select(*trips.columns, "ownerID")


def owner_monthly_revenue(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Trip figures per owning company and pickup month, by the owner at pickup time.

    Trips without an owner (see :func:`owned_trips`) are counted under a NULL owner.
    """
    duration = duration_seconds("tpep_dropoff_datetime", "tpep_pickup_datetime")
    met = owned_trips(trips, history)
    return met.groupBy("ownerID", month_label("tpep_pickup_datetime").alias("trip_month")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg(duration).alias("avg_trip_duration"),
    )


def write_owner_statements(owned: DataFrame, root: str) -> str:
    """Write one CSV file ``owner_<ownerID>.csv`` per company, its trips by pickup time; returns the folder.

    Each call fills a new folder below ``root``, and :data:`OWNER_STATEMENTS` then shows that
    one, so a rerun replaces all statements at once and none of an earlier run remains in
    it.  Owners are written side by side; a large statement is sorted on disk.  Trips
    without an owner are in no statement.  NULL is an empty field.
    """
    spark = owned.sparkSession
    columns = ddl_names(STATEMENT_DDL)
    order = ["ownerID", "tpep_pickup_datetime", *(c for c in columns if c != "tpep_pickup_datetime")]
    folder = paths.join(root, f"statements-{uuid.uuid4().hex}")
    parts = paths.join(folder, ".parts")
    rows = owned.where("ownerID IS NOT NULL").select("ownerID", *columns).repartition("ownerID").sortWithinPartitions(*order)
    # As text, times keep fractions of a second where they have some.
    text = rows.select("ownerID", *(F.col(c).cast("string").alias(c) for c in columns))
    plain = {"sep": ";", "header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    text.write.options(**plain).option("maxRecordsPerFile", 0).partitionBy("ownerID").csv(parts)
    for owner in paths.list_dirs(spark, parts):
        if owner.startswith("ownerID="):
            (part,) = paths.list_files(spark, paths.join(parts, owner))
            paths.rename(spark, part.path, paths.join(folder, f"owner_{owner.removeprefix('ownerID=')}.csv"))
    paths.remove_own(spark, parts)
    paths.mkdirs(spark, folder)
    schema = StructType.fromDDL(STATEMENT_DDL)
    name_folder(spark, OWNER_STATEMENTS, folder, schema, "csv", sep=";", header="true", escape='"')
    return folder


def statement_totals(spark: SparkSession, folder: str) -> DataFrame:
    """What each statement in ``folder`` holds, read back from the files: one row per file."""
    lines = spark.read.schema(STATEMENT_DDL).options(sep=";", header=True, escape='"').csv(folder)
    # Lines of a file are numbered in order within each block that a task reads.
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
    pickup = "tpep_pickup_datetime"
    placed = lines.select(F.col("_metadata.file_name").alias("file_name"), pickup, "total_amount", place.alias("_place"))
    return placed.groupBy("file_name").agg(
        F.regexp_extract(F.first("file_name"), r"^owner_(-?\d+)\.csv$", 1).cast("int").alias("ownerID"),
        F.count("*").alias("trips"),
        F.min_by(pickup, "_place").alias("first_pickup"),
        F.max_by(pickup, "_place").alias("last_pickup"),
        F.sum("total_amount").alias("total_revenue"),
    )


def vendors_then_and_now(history: DataFrame) -> DataFrame:
    """Each vendor's first version (columns ending in ``_0``) beside its current one (``_1``).

    Vendors that were deleted have NULLs for the current version.
    """
    spark = share_view(history, "vendor_versions").sparkSession
    version = f"struct({', '.join(PAYLOAD)})"
    first = spark.sql(f"SELECT {KEY}, inline(array(min_by({version}, {START}))) FROM vendor_versions GROUP BY {KEY}")
    now = spark.sql(f"SELECT {KEY}, {', '.join(PAYLOAD)} FROM vendor_versions WHERE {END} IS NULL")
    beside = suffix_columns(first, 0).join(suffix_columns(now, 1), F.col(f"{KEY}_0").eqNullSafe(F.col(f"{KEY}_1")), "left")
    return rename_columns(beside.drop(f"{KEY}_1"), {f"{KEY}_0": KEY})


def vendors_then_and_now_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every vendor has changed since its first version."""
    return vendors_then_and_now(vendor_history_query(spark, tables_dir))


def delivered_changes(spark: SparkSession, tables_dir: str, with_file: bool = False) -> DataFrame:
    df = feed_table(spark, tables_dir, "vendor_changes")
    return df.select(*CHANGE_COLUMNS, *(["file_name"] if with_file else []))


def vendor_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vendor history, stored as a table with an unchanged copy for reports."""
    return save_table(save_table(vendor_history(delivered_changes(spark, tables_dir)), HISTORY), HISTORY_COPY)


def vendor_current_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return save_table(current_vendors(vendor_history_query(spark, tables_dir)), CURRENT)


def scd1_latest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return save_table(latest_vendors(delivered_changes(spark, tables_dir)), LATEST)


def cdc_ignore_nulls_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_vendors_ignore_nulls(delivered_changes(spark, tables_dir))


def scd2_untracked_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendor_history_untracked(delivered_changes(spark, tables_dir))


def vendor_history_by_arrival_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendor_history_by_arrival(delivered_changes(spark, tables_dir, with_file=True))


def _owned_trip_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    times = [utc_timestamp(F.col(c)).alias(c) for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime")]
    money = [strict_double(F.col(c)).alias(c) for c in ("fare_amount", "total_amount")]
    trips = feed_table(spark, tables_dir, "trip_records").select(KEY, *times, *money)
    return trips, vendor_history_by_arrival_query(spark, tables_dir)


def owner_monthly_revenue_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly figures per owner over all delivered trips, stored as a table."""
    return save_table(owner_monthly_revenue(*_owned_trip_inputs(spark, tables_dir)), OWNER_REVENUE)


def owner_statements_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A CSV statement of trips for every owning company, and what each file holds."""
    owned = owned_trips(*_owned_trip_inputs(spark, tables_dir))
    return statement_totals(spark, write_owner_statements(owned, paths.join(shared_folder(spark), "exports")))


# Expected-result SQL (DuckDB) over the delivered ``vendor_changes`` feed.
_COLLAPSED_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT VendorID, name, city, email, ownerID, operation = 'DELETE' AS is_del, sequenceNum,
         row_number() OVER (PARTITION BY VendorID, sequenceNum
           ORDER BY operation = 'DELETE' DESC, name DESC NULLS LAST, city DESC NULLS LAST,
                    email DESC NULLS LAST, ownerID DESC NULLS LAST) AS rn
  FROM ({source}) src
) WHERE rn = 1
"""

_NO_TRUNCATE_SQL = "SELECT * FROM vendor_changes WHERE operation <> 'TRUNCATE'"

_AFTER_TRUNCATE_SQL = """
SELECT * FROM vendor_changes
WHERE operation <> 'TRUNCATE'
  AND ((SELECT max(sequenceNum) FROM vendor_changes WHERE operation = 'TRUNCATE') IS NULL
       OR sequenceNum > (SELECT max(sequenceNum) FROM vendor_changes WHERE operation = 'TRUNCATE'))
"""


def _history_sql(tracked: list[str], untracked: list[str]) -> str:
    same = " AND ".join(f"{c} IS NOT DISTINCT FROM p_{c}" for c in tracked)
    lags = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in tracked)
    vals = ", ".join(tracked)
    last_untracked = ", ".join(f"first({c} ORDER BY sequenceNum DESC) AS {c}" for c in untracked)
    collapsed = _COLLAPSED_SQL.format(source=_NO_TRUNCATE_SQL)
    flagged = f"""
      SELECT *, (NOT is_del AND (p_seq IS NULL OR p_del OR NOT ({same}))) AS opens
      FROM (SELECT *, lag(is_del) OVER w AS p_del, lag(sequenceNum) OVER w AS p_seq, {lags}
            FROM ({collapsed}) c WINDOW w AS (PARTITION BY VendorID ORDER BY sequenceNum)) f
    """
    bounds = f"""
      SELECT VendorID, {vals}, sequenceNum AS __START_AT,
             lead(sequenceNum) OVER (PARTITION BY VendorID ORDER BY sequenceNum) AS __END_AT, opens
      FROM ({flagged}) b WHERE opens OR is_del
    """
    if not untracked:
        return f"SELECT VendorID, name, city, email, ownerID, __START_AT, __END_AT FROM ({bounds}) x WHERE opens"
    members = f"""
      SELECT *, max(CASE WHEN opens THEN sequenceNum END)
                  OVER (PARTITION BY VendorID ORDER BY sequenceNum ROWS UNBOUNDED PRECEDING) AS vstart
      FROM ({flagged}) m
    """
    last_vals = f"""
      SELECT VendorID, vstart, {last_untracked} FROM ({members}) m WHERE NOT is_del GROUP BY VendorID, vstart
    """
    return f"""
      SELECT v.VendorID, v.name, v.city, u.email, v.ownerID, v.__START_AT, v.__END_AT
      FROM ({bounds}) v JOIN ({last_vals}) u ON v.VendorID IS NOT DISTINCT FROM u.VendorID AND v.__START_AT = u.vstart
      WHERE v.opens
    """


VENDOR_HISTORY_SQL = _history_sql(PAYLOAD, [])

VENDOR_CURRENT_SQL = f"SELECT * FROM ({VENDOR_HISTORY_SQL}) h WHERE __END_AT IS NULL"

SCD2_UNTRACKED_SQL = _history_sql(["name", "city", "ownerID"], ["email"])

SCD1_LATEST_SQL = f"""
SELECT VendorID, name, city, email, ownerID FROM (
  SELECT *, row_number() OVER (PARTITION BY VendorID ORDER BY sequenceNum DESC) AS r
  FROM ({_COLLAPSED_SQL.format(source=_AFTER_TRUNCATE_SQL)}) c
) WHERE r = 1 AND NOT is_del
"""

CDC_IGNORE_NULLS_SQL = f"""
WITH c AS ({_COLLAPSED_SQL.format(source=_AFTER_TRUNCATE_SQL)}),
k AS (
  SELECT VendorID, max(CASE WHEN is_del THEN sequenceNum END) AS last_del,
         arg_max(is_del, sequenceNum) AS ends_deleted
  FROM c GROUP BY VendorID
)
SELECT c.VendorID,
       arg_max(name, sequenceNum) FILTER (WHERE name IS NOT NULL) AS name,
       arg_max(city, sequenceNum) FILTER (WHERE city IS NOT NULL) AS city,
       arg_max(email, sequenceNum) FILTER (WHERE email IS NOT NULL) AS email,
       arg_max(ownerID, sequenceNum) FILTER (WHERE ownerID IS NOT NULL) AS ownerID
FROM c JOIN k ON c.VendorID IS NOT DISTINCT FROM k.VendorID
WHERE NOT k.ends_deleted AND NOT c.is_del AND (k.last_del IS NULL OR c.sequenceNum > k.last_del)
GROUP BY c.VendorID
"""

VENDOR_HISTORY_BY_ARRIVAL_SQL = """
WITH e AS (
  SELECT *, try_strptime(right(split_part(file_name, '.', 1), 17), ['%Y-%m-%d_%H%M%S', '%Y-%m-%d-%H%M%S']) AS stamp
  FROM vendor_changes WHERE operation <> 'TRUNCATE'
),
c AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT VendorID, name, city, email, ownerID, operation = 'DELETE' AS is_del, stamp, sequenceNum,
           row_number() OVER (PARTITION BY VendorID, stamp, sequenceNum
             ORDER BY operation = 'DELETE' DESC, name DESC NULLS LAST, city DESC NULLS LAST,
                      email DESC NULLS LAST, ownerID DESC NULLS LAST) AS rn
    FROM e) WHERE rn = 1
),
f AS (
  SELECT *, (NOT is_del AND (p_del IS NULL OR p_del OR NOT (name IS NOT DISTINCT FROM p_name AND
            city IS NOT DISTINCT FROM p_city AND email IS NOT DISTINCT FROM p_email AND
            ownerID IS NOT DISTINCT FROM p_owner))) AS opens
  FROM (SELECT *, lag(is_del) OVER w AS p_del, lag(name) OVER w AS p_name, lag(city) OVER w AS p_city,
               lag(email) OVER w AS p_email, lag(ownerID) OVER w AS p_owner
        FROM c WINDOW w AS (PARTITION BY VendorID ORDER BY stamp, sequenceNum)) x
),
b AS (
  SELECT *, lead(stamp) OVER (PARTITION BY VendorID ORDER BY stamp, sequenceNum) AS nxt FROM f WHERE opens OR is_del
)
SELECT VendorID, name, city, email, ownerID, stamp AS __START_AT, nxt AS __END_AT FROM b WHERE opens
"""

OWNER_MONTHLY_REVENUE_SQL = f"""
SELECT h.ownerID, strftime(pickup, '%Y-%m') AS trip_month, CAST(count(*) AS BIGINT) AS total_trips,
       avg(fare) AS avg_fare, sum(total) AS total_revenue, avg(epoch(dropoff) - epoch(pickup)) AS avg_trip_duration
FROM (
  SELECT TRY_CAST(regexp_extract(trim(VendorID), '^([+-]?[0-9]+)(\\.0*)?$', 1) AS INTEGER) AS vendor,
         TRY_CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup, TRY_CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff,
         TRY_CAST(fare_amount AS DOUBLE) AS fare, TRY_CAST(total_amount AS DOUBLE) AS total
  FROM trip_records
) t
LEFT JOIN ({VENDOR_HISTORY_BY_ARRIVAL_SQL}) h
  ON h.VendorID = t.vendor AND h.__START_AT <= t.pickup AND (t.pickup < h.__END_AT OR h.__END_AT IS NULL)
GROUP BY 1, 2
"""

OWNER_STATEMENTS_SQL = f"""
SELECT 'owner_' || h.ownerID || '.csv' AS file_name, h.ownerID, CAST(count(*) AS BIGINT) AS trips,
       min(pickup) AS first_pickup, max(pickup) AS last_pickup, sum(total) AS total_revenue
FROM (
  SELECT TRY_CAST(regexp_extract(trim(VendorID), '^([+-]?[0-9]+)(\\.0*)?$', 1) AS INTEGER) AS vendor,
         TRY_CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup, TRY_CAST(total_amount AS DOUBLE) AS total
  FROM trip_records
) t
JOIN ({VENDOR_HISTORY_BY_ARRIVAL_SQL}) h
  ON h.VendorID = t.vendor AND h.__START_AT <= t.pickup AND (t.pickup < h.__END_AT OR h.__END_AT IS NULL)
WHERE h.ownerID IS NOT NULL
GROUP BY h.ownerID
"""

VENDORS_THEN_AND_NOW_SQL = f"""
WITH h AS ({VENDOR_HISTORY_SQL})
SELECT f.VendorID, f.name AS name_0, f.city AS city_0, f.email AS email_0, f.ownerID AS ownerID_0,
       n.name AS name_1, n.city AS city_1, n.email AS email_1, n.ownerID AS ownerID_1
FROM (SELECT *, row_number() OVER (PARTITION BY VendorID ORDER BY __START_AT) AS r FROM h) f
LEFT JOIN h n ON n.VendorID IS NOT DISTINCT FROM f.VendorID AND n.__END_AT IS NULL
WHERE f.r = 1
"""
