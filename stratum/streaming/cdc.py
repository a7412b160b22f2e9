"""Keep type 1 or type 2 tables up to date as change files arrive.

Events are logged and the table is stored as plain Parquet, both partitioned by a bucket
of the key.  A batch of changes rebuilds the buckets of its keys from all their logged
events and replaces just these partitions; other buckets keep their files.  So
``spark.read.parquet`` on the table's folder shows its current rows.

A bucket's rows depend only on its logged events, so late events, ties and
repeated batches give exactly what a full rebuild over the same files gives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum import paths
from stratum.operators.cdc import START
from stratum.plans import prices as P
from stratum.plans import vendors as V
from stratum.session import checkpointed
from stratum.sources.schemas import RATE_DDL, VENDOR_DDL, ddl_names
from stratum.streaming.delimited import csv_lines
from stratum.streaming.feeds import bind_by_header, schema_of, typed_by_ddl
from stratum.streaming.ingest import append_batches, read_stream

TRUNCATE_BUCKET = -1


@dataclass(frozen=True)
class KeyedTable:
    """A table whose rows for a key follow from the key's change events.

    ``build`` makes the rows of all keys in a set of events.  Events for which ``is_truncate`` holds
    have no key; they take part, and touch every key, only if ``truncates`` is set.
    """

    ddl: str
    events_ddl: str
    keys: Sequence[str]
    build: Callable[[DataFrame], DataFrame]
    is_truncate: str = "false"
    truncates: bool = False


_VENDOR_STATE = "VendorID INT, name STRING, city STRING, email STRING, ownerID INT"
_TRUNCATE = "operation = 'TRUNCATE'"
TABLES = {
    "history": KeyedTable(f"{_VENDOR_STATE}, __START_AT INT, __END_AT INT", VENDOR_DDL, [V.KEY], V.vendor_history, _TRUNCATE),
    "latest": KeyedTable(_VENDOR_STATE, VENDOR_DDL, [V.KEY], V.latest_vendors, _TRUNCATE, True),
    "rates": KeyedTable(f"{RATE_DDL}, __START_AT TIMESTAMP, __END_AT TIMESTAMP", RATE_DDL, ["currency_id"], P.rate_history),
}


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def replace_partitions(df: DataFrame, folder: str, *by: str) -> None:
    """Write ``df`` over the partitions that it has rows for."""
    df.repartition(*by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(folder)


def _logged_batches(spark: SparkSession, log: str) -> dict[int, list[int]]:
    """The logged batches of each key bucket."""
    number = lambda folder: int(folder.split("=")[1])
    buckets = [d for d in paths.list_dirs(spark, log) if d.startswith("key_bucket=")]
    return {number(b): [number(d) for d in paths.list_dirs(spark, paths.join(log, b))] for b in buckets}


def _events(spark: SparkSession, log: str, table: KeyedTable, buckets: Iterable[int], upto: int) -> DataFrame:
    """Logged events of some buckets up to a batch; the folders of other buckets are not even listed."""
    folders = [paths.join(log, f"key_bucket={b}") for b in sorted(buckets)]
    if not folders:
        return spark.createDataFrame([], table.events_ddl)
    rows = spark.read.schema(f"{table.events_ddl}, key_bucket INT, batch BIGINT").option("basePath", log).parquet(*folders)
    return rows.where(F.col("batch") <= upto).select(*ddl_names(table.events_ddl))


def _touched(table: KeyedTable, logged: dict[int, list[int]], since: int) -> tuple[set[int], set[int]]:
    """Buckets whose rows the batches after ``since`` can change, and those whose events decide them."""
    touched = {b for b, batches in logged.items() if max(batches, default=-1) > since}
    if table.truncates and TRUNCATE_BUCKET in touched:
        touched = set(logged)
    touched.discard(TRUNCATE_BUCKET)
    return touched, touched | ({TRUNCATE_BUCKET} & set(logged) if table.truncates else set())


def maintain_keyed_table(
    stream: DataFrame, state: str, name: str, table: KeyedTable, prepare: Callable[[DataFrame], DataFrame], buckets: int = 16
) -> None:
    """One run over a stream of change events; the table lies in ``state/name``, its events in ``state/change_log``.

    ``prepare`` types each micro-batch and may raise to stop the run before anything is
    written.  The number of ``buckets`` must stay the same for the life of the table.
    """
    log, target = paths.join(state, "change_log"), paths.join(state, name)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        bucket = F.when(F.coalesce(F.expr(table.is_truncate), F.lit(False)), TRUNCATE_BUCKET).otherwise(key_bucket(table.keys, buckets))
        events = prepare(batch).select("*", bucket.alias("key_bucket"), F.lit(batch_id).cast("bigint").alias("batch"))
        replace_partitions(events, log, "key_bucket", "batch")
        touched, read = _touched(table, _logged_batches(session, log), batch_id - 1)
        if not touched:
            return
        rebuilt = table.build(_events(session, log, table, read, batch_id)).select(*ddl_names(table.ddl))
        rebuilt = checkpointed(rebuilt.withColumn("key_bucket", key_bucket(table.keys, buckets)))
        replace_partitions(rebuilt, target, "key_bucket")
        # Partitions without rows are not replaced above.
        for emptied in touched - {r[0] for r in rebuilt.select("key_bucket").distinct().collect()}:
            rebuilt.drop("key_bucket").limit(0).write.mode("overwrite").parquet(paths.join(target, f"key_bucket={emptied}"))

    append_batches(stream, paths.join(state, "unused"), paths.join(state, "checkpoint"), handle)


def last_batch(spark: SparkSession, state: str) -> int:
    """Number of the last batch of events, -1 before the first."""
    logged = _logged_batches(spark, paths.join(state, "change_log"))
    return max((b for batches in logged.values() for b in batches), default=-1)


def _stored(spark: SparkSession, state: str, kind: str) -> DataFrame:
    folder, ddl = paths.join(state, kind), f"{TABLES[kind].ddl}, key_bucket INT"
    return spark.read.schema(ddl).parquet(folder) if paths.exists(spark, folder) else spark.createDataFrame([], ddl)


def read_table_of(spark: SparkSession, state: str, kind: str) -> DataFrame:
    """The ``history``, ``latest`` or ``rates`` table below ``state``."""
    return _stored(spark, state, kind).drop("key_bucket")


def before_and_after(spark: SparkSession, state: str, kind: str, since: int) -> tuple[DataFrame, DataFrame]:
    """The rows of every bucket touched after batch ``since``: rebuilt as they stood then, and now."""
    table, log = TABLES[kind], paths.join(state, "change_log")
    touched, read = _touched(table, _logged_batches(spark, log), since)
    before = table.build(_events(spark, log, table, read, since)).select(*ddl_names(table.ddl))
    return before, _stored(spark, state, kind).where(F.col("key_bucket").isin(*touched)).drop("key_bucket")


def maintain_vendor_table(
    spark: SparkSession, landing: str, state: str, kind: str = "history", buckets: int = 16, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One run: apply every new vendor change file to the ``kind`` table and return it.

    ``kind`` is ``history`` (type 2) or ``latest`` (type 1).  By default all files that
    arrived since the last run form one batch.  A file with columns outside the
    declared schema stops the run before anything of it is logged.
    """
    if kind not in ("history", "latest"):
        raise ValueError("kind must be 'history' or 'latest'")
    prepare = lambda batch: typed_by_ddl(bind_by_header(batch, ddl_names(VENDOR_DDL), ";"), VENDOR_DDL)
    maintain_keyed_table(csv_lines(spark, landing, max_files_per_trigger), state, kind, TABLES[kind], prepare, buckets)
    return read_table_of(spark, state, kind)


def maintain_rate_history(spark: SparkSession, raw_rates: str, state: str) -> DataFrame:
    """One run: apply the rates appended to the raw table since the last run; returns the rate history."""
    paths.mkdirs(spark, raw_rates)  # the table may still be without rows
    rates = read_stream(spark, "parquet", raw_rates, schema_of(RATE_DDL))
    maintain_keyed_table(rates, state, "rates", TABLES["rates"], lambda batch: batch.drop("batch"))
    return read_table_of(spark, state, "rates")


def rate_history_changes(spark: SparkSession, state: str, since: int) -> DataFrame:
    """Rate versions that batches after ``since`` ``added`` or ``changed``, with their present values.

    A version is one currency and start.  It changes when a newer one closes it or a
    tie with a greater event replaces its values; untouched versions are left out.
    """
    before, after = before_and_after(spark, state, "rates", since)
    version = ["currency_id", START]
    known = before.select(*version, F.lit("changed").alias("change"))
    return (
        after.exceptAll(before)
        .join(known, version, "left")
        .select(*version, F.coalesce("change", F.lit("added")).alias("change"), "event_id", "value", "__END_AT")
    )
