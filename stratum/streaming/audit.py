"""Log how many rows of every delivered file break each quality rule, while the feeds stream in."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum import paths
from stratum.operators.quality import passes
from stratum.plans.prices import TICK_RULES, parse_ticks
from stratum.sources.schemas import RATE_DDL, TRIP_STREAM_DDL, VENDOR_DDL, ddl_names
from stratum.streaming.delimited import csv_lines, deliveries
from stratum.streaming.feeds import typed_by_ddl
from stratum.streaming.ingest import append_batches, batch_folder, read_batches

LOG_DDL = "feed STRING, file_name STRING, rule STRING, failing BIGINT, total BIGINT"


@dataclass(frozen=True)
class Feed:
    """How a batch of lines (``value, _file, _start``) becomes typed rows with ``_file``, and the rules they should keep."""

    parse: Callable[[DataFrame], DataFrame]
    rules: dict[str, str]


def _csv(ddl: str, sep: str, escape: str = '"') -> Callable[[DataFrame], DataFrame]:
    return lambda batch: typed_by_ddl(deliveries(batch, sep, escape).bound(ddl_names(ddl)), ddl, ["_file"])


FEEDS = {
    "trip_records": Feed(
        _csv(TRIP_STREAM_DDL, ","),
        {
            "pickup is not null": "tpep_pickup_datetime IS NOT NULL",
            "dropoff not before pickup": "tpep_dropoff_datetime >= tpep_pickup_datetime",
        },
    ),
    "vendor_changes": Feed(_csv(VENDOR_DDL, ";", "\\"), {"key is not null": "VendorID IS NOT NULL OR operation = 'TRUNCATE'"}),
    "fx_rates": Feed(_csv(RATE_DDL, ";", "\\"), {"value greater than 0": "value > 0"}),
    "tick_feed": Feed(lambda batch: parse_ticks(batch, "value", ["_file"]), TICK_RULES),
}


def ingest_audited(
    spark: SparkSession, landings: dict[str, str], state: str, feeds: dict[str, Feed] = FEEDS, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One run over the new files of each landing folder; returns the log of all files so far.

    ``landings`` maps names of ``feeds`` to folders.  All rows go to ``state/raw/<feed>``, broken
    rules or not, with ``_file`` telling their file.  The log has one row per file and rule:
    ``feed, file_name, rule, failing, total``; a rule that is NULL fails.  It is counted from the
    columns just written, and a repeated batch replaces its rows and its log together.
    """
    for name, landing in landings.items():
        target, log, feed = f"{state}/raw/{name}", f"{state}/log/{name}", feeds[name]

        def count(session: SparkSession, out: DataFrame, batch_id: int, name=name, target=target, log=log, feed=feed) -> None:
            rows = session.read.schema(out.schema).parquet(batch_folder(target, batch_id))
            failing = [F.struct(F.lit(r).alias("rule"), F.count_if(~passes(p)).alias("failing")) for r, p in feed.rules.items()]
            files = rows.groupBy("_file").agg(F.array(*failing).alias("rules"), F.count("*").alias("total"))
            entries = files.select(
                F.lit(name).alias("feed"), F.element_at(F.split("_file", "/"), -1).alias("file_name"), F.inline("rules"), "total"
            )
            entries.coalesce(1).write.mode("overwrite").parquet(batch_folder(log, batch_id))

        append_batches(csv_lines(spark, landing, max_files_per_trigger), target, f"{state}/checkpoints/{name}", lambda b, _id, feed=feed: feed.parse(b), None, count)
    logs = [read_batches(spark, f"{state}/log/{name}", LOG_DDL) for name in landings if paths.list_dirs(spark, f"{state}/log/{name}")]
    out = spark.createDataFrame([], LOG_DDL)
    for log in logs:
        out = out.union(log)
    return out
