"""The vendor and price jobs as one job that keeps running while files land.

All its tables are readable by name at any time: growing tables show their folder,
the others move to their new rows once these are complete.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stratum import paths
from stratum.plans import prices as P
from stratum.plans import vendors as V
from stratum.plans.jobs import read_daily_average, read_rate_history, run_prices, run_vendor_trips
from stratum.sinks.tables import name_folder, read_table, save_table
from stratum.sources.schemas import RATE_DDL, TICK_DDL, VENDOR_DDL
from stratum.streaming import cdc
from stratum.streaming.feeds import ingest_vendor_changes, schema_of, trip_stream_ddl
from stratum.streaming.ingest import read_stream, start

# Tables that only grow, and their columns; the job appends to a folder of the same name.
GROWING = {
    "bronze_taxi_trips": trip_stream_ddl(),
    "silver_taxi_trips": trip_stream_ddl(),
    "bronze_vendor": VENDOR_DDL,
    P.RAW_TICKS: TICK_DDL,
    P.CLEAN_TICKS: P.CLEAN_TICK_DDL,
    P.RAW_RATES: RATE_DDL,
}
# Tables that are replaced, and how to read their new rows from the job's state.
REPLACED: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "bronze_vendor_cdc": lambda spark, state: cdc.read_table_of(spark, f"{state}/vendor_cdc", "history"),
    "silver_vendor": lambda spark, state: read_table(spark, f"{state}/warehouse", V.HISTORY_COPY),
    "gold_vendor": lambda spark, state: read_table(spark, f"{state}/warehouse", V.CURRENT),
    "gold_taxi_trips_monthly_kpi": lambda spark, state: read_table(spark, f"{state}/warehouse", V.MONTHLY_KPIS),
    P.RATE_HISTORY: read_rate_history,
    P.CLEAN_RATES: read_rate_history,
    P.DAILY_AVG: read_daily_average,
}


@dataclass(frozen=True)
class Landings:
    """The folders in which the four feeds land."""

    trips: str
    vendors: str
    ticks: str
    rates: str


def keep_current(
    spark: SparkSession, landings: Sequence[str], update: Callable[[], object], checkpoint: str, trigger: dict
) -> StreamingQuery:
    """Call ``update`` whenever files land in any of the folders; returns the running query.

    The query only notes which files have arrived and never reads them: ``update`` takes
    what is new by its own checkpoints.  If it fails or is stopped half-way, the
    arrivals stay open and the next start calls it again.
    """
    for folder in landings:
        paths.mkdirs(spark, folder)
    arrivals = reduce(DataFrame.union, (read_stream(spark, "text", folder) for folder in landings))
    writer = arrivals.writeStream.foreachBatch(lambda batch, batch_id: update() and None)
    return start(writer.option("checkpointLocation", checkpoint), trigger)


def update_tables(spark: SparkSession, landings: Landings, state: str) -> list[str]:
    """One run over all files that have arrived; returns the names of its thirteen tables.

    Any sequence of runs over the same files gives the same tables as one run.
    """
    run_vendor_trips(spark, landings.trips, landings.vendors, state)
    ingest_vendor_changes(spark, landings.vendors, f"{state}/tables/bronze_vendor", f"{state}/checkpoints/bronze_vendor")
    run_prices(spark, landings.ticks, landings.rates, state)
    for name, ddl in GROWING.items():
        folder = f"{state}/tables/{name}"
        paths.mkdirs(spark, folder)  # the table may still be without rows
        name_folder(spark, name, folder, schema_of(ddl), recursiveFileLookup="true")
    for name, rows in REPLACED.items():
        save_table(rows(spark, state), name)
    return [*GROWING, *REPLACED]


def keep_tables(spark: SparkSession, landings: Landings, state: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep all tables up to date with the files that land until the returned query is stopped."""
    trigger = trigger or {"processingTime": "1 minute"}
    return keep_current(
        spark, astuple(landings), lambda: update_tables(spark, landings, state), f"{state}/checkpoints/arrivals", trigger
    )
