"""Incremental jobs that chain the streaming ingest with the reported tables.

Each call is one run: it ingests the files that arrived since the last run
(tracked by checkpoints under ``state``), keeps the derived tables up to date
and recomputes the reports.  Any sequence of runs over the same files gives
the same tables as one run, and a stopped run resumes without loss or
duplicates.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stratum import paths
from stratum.plans import prices as P
from stratum.plans import vendors as V
from stratum.session import checkpointed, use_pipeline_conf
from stratum.sinks.tables import overwrite_table, read_table
from stratum.sources.schemas import TICK_DDL, ddl_fields
from stratum.streaming import cdc
from stratum.streaming.feeds import (
    ingest_rates,
    ingest_ticks,
    ingest_trips,
    quoted_ddl,
    schema_of,
    stored_schema,
    widen_schema,
)
from stratum.streaming.ingest import append_batches, batch_folder, fold_new_rows, read_batches, read_stream


def _ck(state: str, name: str) -> str:
    return paths.join(state, "checkpoints", name)


def _tb(state: str, name: str) -> str:
    return paths.join(state, "tables", name)


def _load_state(spark: SparkSession, path: str) -> dict:
    text = paths.read_text(spark, path)
    return json.loads(text) if text else {}


def _new_tick_months(spark: SparkSession, clean_root: str, after_batch: int) -> tuple[set, int]:
    """Months holding ticks of batches after ``after_batch`` (from folder names only)."""
    months: set = set()
    last = after_batch
    for d in paths.list_dirs(spark, clean_root):
        if not d.startswith("batch="):
            continue
        b = int(d.split("=", 1)[1])
        if b <= after_batch:
            continue
        last = max(last, b)
        for part in paths.list_dirs(spark, paths.join(clean_root, d)):
            value = part.split("=", 1)[1]
            months.add(None if value == "__HIVE_DEFAULT_PARTITION__" else value)
    return months, last


def _changed_version_months(before: DataFrame, after: DataFrame, open_until: str | None = None) -> set:
    """Months covered by rate versions that are not in both tables.

    Versions without an end cover none, or with ``open_until`` all months up to that one.
    """
    cols = ["currency_id", "value", "__START_AT", "__END_AT"]
    before, after = before.select(*cols), after.select(*cols)
    changed = after.exceptAll(before).unionByName(before.exceptAll(after))
    first = F.trunc("__START_AT", "MM")
    last = F.coalesce(F.to_date("__END_AT"), F.greatest(first, F.lit(open_until and f"{open_until}-01").cast("date")) if open_until else F.lit(None))
    spans = changed.where(last.isNotNull()).select(F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("d"))
    return {r["m"] for r in spans.select(F.date_format("d", "yyyy-MM").alias("m")).distinct().collect()}


def run_prices(spark: SparkSession, tick_landing: str, rate_landing: str, state: str) -> DataFrame:
    """One run of the prices job; returns the daily average table.

    Ticks and rates are appended once each; every tick batch also appends its
    cleansed ticks, partitioned by month.  New rates update the history of their
    own currencies.  The daily average is then recomputed only for changed
    months: months of newly arrived ticks and months covered by rate versions
    that changed since the last finished run.  Only those month partitions are
    replaced, and the cleansed ticks read for them are pruned by their month
    partitions.  Finally a small state file records the last applied tick and
    rate batches; a run that stops before that point is made up for by the next
    run, so any sequence of runs gives the tables of one run over all files.
    """
    use_pipeline_conf(spark)
    wh = paths.join(state, "warehouse")
    clean_root = _tb(state, P.CLEAN_TICKS)
    state_file = paths.join(state, "prices_state.json")
    ingest_ticks(
        spark,
        tick_landing,
        _tb(state, P.RAW_TICKS),
        _ck(state, P.RAW_TICKS),
        _tb(state, "tick_rule_counts"),
        clean_target=clean_root,
    )
    raw_rates = _tb(state, P.RAW_RATES)
    ingest_rates(spark, rate_landing, raw_rates, _ck(state, P.RAW_RATES))
    rate_state = paths.join(state, P.RATE_HISTORY)
    hist = cdc.maintain_rate_history(spark, raw_rates, rate_state)
    done = _load_state(spark, state_file)
    rate_batch = cdc.last_batch(spark, rate_state)
    rate_months: set = set()
    if rate_batch > done.get("rate_batch", -1) or not done:
        overwrite_table(hist, wh, f"prices.{P.CLEAN_RATES}")
        rate_months = _changed_version_months(*cdc.before_and_after(spark, rate_state, "rates", done.get("rate_batch", -1)))
    tick_months, last_batch = _new_tick_months(spark, clean_root, int(done.get("last_batch", -1)))
    daily_path = paths.join(wh, "prices", P.DAILY_AVG)
    if paths.list_dirs(spark, clean_root):
        ticks = read_batches(spark, clean_root, schema_of(P.CLEAN_TICK_DDL + ", batch INT, month STRING"))
        if paths.exists(spark, daily_path):
            months = sorted(m for m in rate_months | tick_months if m is not None)
            keep = F.col("month").isin(months) if months else F.lit(False)
            if None in tick_months:
                keep = keep | F.col("month").isNull()
            ticks = ticks.where(keep)
        (
            P.daily_average(P.convert_ticks(ticks.drop("month"), hist))
            .withColumn("month", F.date_format("date", "yyyy-MM"))
            .repartition("month")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month")
            .parquet(daily_path)
        )
    elif not paths.exists(spark, daily_path):  # rates came first
        spark.createDataFrame([], P.DAILY_AVG_DDL + ", month STRING").write.parquet(daily_path)
    paths.write_text(spark, state_file, json.dumps({"rate_batch": rate_batch, "last_batch": last_batch}))
    return read_daily_average(spark, state)


def run_candles(spark: SparkSession, tick_landings: Sequence[str], rate_landing: str, state: str) -> DataFrame:
    """One run of the candles job; returns the table of daily candles per stock (:func:`stratum.plans.prices.daily_candles`).

    Ticks land in several folders, some late or sent again; equal lines count once.  Only
    months with new ticks or changed rates are computed again.  ``volume`` joins the
    stored schema when a tick first has it and keeps its type from then on: what is not
    a whole number is NULL.  A stopped run is made up for by the next one.
    """
    use_pipeline_conf(spark)
    tick_root, candle_root, state_file = _tb(state, "ticks"), _tb(state, "candles"), f"{state}/candles_state.json"
    lines = reduce(DataFrame.union, (read_stream(spark, "text", folder, None, {"lineSep": "\n"}) for folder in tick_landings))

    def log_ticks(batch: DataFrame, batch_id: int) -> None:
        seen = Observation(f"volumes_{batch_id}")
        has_volume = F.array_contains(F.json_object_keys("value"), "volume")
        tick = F.from_json("value", P.CANDLE_TICK_DDL, {"mode": "PERMISSIVE"})
        rows = batch.observe(seen, F.count_if(has_volume).alias("n")).select(F.col("value").alias("line"), tick.alias("t"))
        rows = rows.select("line", "t.*", F.date_format("t.timestamp", "yyyy-MM").alias("month"))
        rows.write.mode("overwrite").partitionBy("month").parquet(batch_folder(tick_root, batch_id))
        schema = stored_schema(batch.sparkSession, tick_root, ddl_fields(TICK_DDL))
        if seen.get["n"]:
            widen_schema(batch.sparkSession, tick_root, schema, [("volume", "BIGINT")])

    append_batches(lines, tick_root, _ck(state, "ticks"), log_ticks)
    raw_rates, rate_state = _tb(state, P.RAW_RATES), paths.join(state, P.RATE_HISTORY)
    ingest_rates(spark, rate_landing, raw_rates, _ck(state, P.RAW_RATES))
    history = cdc.maintain_rate_history(spark, raw_rates, rate_state)

    done = _load_state(spark, state_file)
    every_month, last_batch = _new_tick_months(spark, tick_root, -1)
    months, _ = _new_tick_months(spark, tick_root, done.get("last_batch", -1))
    rate_batch = cdc.last_batch(spark, rate_state)
    if rate_batch > done.get("rate_batch", -1):
        changed = cdc.before_and_after(spark, rate_state, "rates", done.get("rate_batch", -1))
        months |= every_month & _changed_version_months(*changed, max((m for m in every_month if m), default=None))
    months.discard(None)  # ticks without a time meet no rate
    if months:
        known = quoted_ddl(stored_schema(spark, tick_root, ddl_fields(TICK_DDL)))
        ticks = spark.read.schema(f"line STRING, {known}, batch INT, month STRING").parquet(tick_root)
        ticks = ticks.where(F.col("month").isin(*months)).drop("batch", "month").distinct().drop("line")
        if "volume" not in ticks.columns:
            ticks = ticks.withColumn("volume", F.lit(None).cast("bigint"))
        candles = checkpointed(P.daily_candles(ticks, history).withColumn("month", F.date_format("date", "yyyy-MM")))
        cdc.replace_partitions(candles, candle_root, "month")
        # Months that have lost their last candle are not replaced above.
        for month in months - {r[0] for r in candles.select("month").distinct().collect()}:
            candles.drop("month").limit(0).write.mode("overwrite").parquet(f"{candle_root}/month={month}")
    paths.write_text(spark, state_file, json.dumps({"rate_batch": rate_batch, "last_batch": last_batch}))
    if not paths.exists(spark, candle_root):  # no tick has met a rate yet
        return spark.createDataFrame([], P.CANDLE_DDL)
    return spark.read.schema(f"{P.CANDLE_DDL}, month STRING").parquet(candle_root).drop("month")


def read_rate_history(spark: SparkSession, state: str) -> DataFrame:
    """The rate history; there must have been a finished prices run."""
    if not _load_state(spark, paths.join(state, "prices_state.json")):
        raise FileNotFoundError(f"no finished prices run under {state}")
    return cdc.read_table_of(spark, paths.join(state, P.RATE_HISTORY), "rates")


def read_daily_average(spark: SparkSession, state: str) -> DataFrame:
    path = paths.join(state, "warehouse", "prices", P.DAILY_AVG)
    return spark.read.parquet(path).select("date", "usd_nok", "avg_price_nok")


def run_vendor_trips(spark: SparkSession, trip_landing: str, vendor_landing: str, state: str) -> DataFrame:
    """One run of the vendors job; returns the monthly KPI table per vendor and owner.

    Trips are appended once each, and only the newly appended trips are folded
    into additive per-(vendor, month) partials; vendor changes feed the
    incrementally maintained history (only vendors with new changes are rebuilt);
    the silver copy and current vendors are refreshed, and the KPI table is
    rebuilt from the small partials table joined to the current owners.
    """
    use_pipeline_conf(spark)
    wh = paths.join(state, "warehouse")
    bronze = _tb(state, "bronze_taxi_trips")
    trips = ingest_trips(
        spark, trip_landing, bronze, _ck(state, "bronze_taxi_trips"), copy_target=_tb(state, "silver_taxi_trips")
    )
    partials = fold_new_rows(
        spark, bronze, trips.schema, V.trip_partials, _tb(state, "trip_partials"), _ck(state, "trip_partials")
    )
    hist = cdc.maintain_vendor_table(spark, vendor_landing, paths.join(state, "vendor_cdc"), "history")
    silver = overwrite_table(hist, wh, V.HISTORY_COPY)
    current = overwrite_table(V.current_vendors(silver), wh, V.CURRENT)
    return overwrite_table(V.monthly_kpis_from_partials(partials, current), wh, V.MONTHLY_KPIS)


def read_vendor_kpis(spark: SparkSession, state: str) -> DataFrame:
    return read_table(spark, paths.join(state, "warehouse"), V.MONTHLY_KPIS)
