"""Streams that widen their stored schema when a new field or column appears.

Before a batch is written, its field names (JSON) or header columns (CSV) are
compared with the schema stored at ``schema_location``.  A new field widens
the stored schema and stops the run with :class:`SchemaChanged` naming it;
nothing of that batch is written, and the next run replays the batch under the
wider schema.  Existing column types never change.  ``run_until_complete``
restarts such a stream the way a scheduler would.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import CapturedException

from stratum.functions import file_stamp
from stratum.operators.drift import inferred_types
from stratum.sources.schemas import TICK_DDL, ddl_fields
from stratum.streaming.delimited import csv_lines, deliveries
from stratum.streaming.feeds import (
    quoted_ddl,
    stored_schema,
    trip_stream_ddl,
    typed_by_ddl,
    widen_schema,
)
from stratum.streaming.ingest import append_batches, read_batches, read_stream

MARKER = "SCHEMA_CHANGED"
REFUSED = "DRIFT_REFUSED"
# Columns that later deliveries are known to add, with their types.
EXPECTED_TICK_FIELDS = {"exchange": "STRING", "volume": "BIGINT"}
EXPECTED_TRIP_COLUMNS = {"airport_fee": "DOUBLE"}


class SchemaChanged(Exception):
    """The stored schema was widened; restart the stream to continue."""


class DriftRefused(Exception):
    """A file carries fields outside a fixed schema and is not ingested."""


def run_until_complete(run: Callable[[], object]) -> int:
    """Call ``run`` until it finishes without a schema change; returns the stop count."""
    stops = 0
    while True:
        try:
            run()
            return stops
        except (SchemaChanged, CapturedException) as e:
            if MARKER not in str(e):
                raise
            stops += 1


def ingest_ticks_evolving(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    schema_location: str,
    base_ddl: str = TICK_DDL,
    expected: dict[str, str] = EXPECTED_TICK_FIELDS,
    max_files_per_trigger: int | None = None,
) -> None:
    """One run of the tick stream in add-new-columns mode (see module docstring).

    A new field named in ``expected`` takes its type from there, another one from its values.
    """
    initial = ddl_fields(base_ddl)
    lines = read_stream(spark, "text", landing, max_files_per_trigger=max_files_per_trigger).withColumn(
        "_file", F.col("_metadata.file_name")
    )

    def handle(batch: DataFrame, batch_id: int) -> DataFrame:
        s = batch.sparkSession
        current = stored_schema(s, schema_location, initial)
        known = [n for n, _ in current]
        entries = F.from_json(F.col("value"), "map<string,variant>")
        fields = batch.select("_file", F.explode(F.map_keys(entries)).alias("field"))
        # One row per new field: the first file that has it.
        arrival = F.struct(file_stamp("_file").alias("stamp"), F.col("_file").alias("file"))
        seen = fields.where(~F.col("field").isin(known)).groupBy("field").agg(F.min(arrival).alias("at")).collect()
        if seen:
            first = min((r["at"] for r in seen), key=lambda at: (str(at["stamp"] or ""), at["file"]))
            new = sorted(r["field"] for r in seen if r["at"] == first)
            # The first file decides, unless it has no value that is more than text or null.
            types = {r["column_name"]: r["data_type"] for r in inferred_types(batch, "value").collect()}
            own = batch.where(F.col("_file") == first["file"])
            types |= {r["column_name"]: r["data_type"] for r in inferred_types(own, "value").collect() if r["data_type"] != "STRING"}
            widen_schema(s, schema_location, current, [(k, expected.get(k) or types.get(k, "STRING")) for k in new])
            raise SchemaChanged(f"{MARKER}: new fields {', '.join(new)}; schema widened, restart to continue")
        parsed = F.from_json(F.col("value"), quoted_ddl(current), {"mode": "PERMISSIVE"})
        return batch.select(parsed.alias("_t")).select(*[F.col(f"_t.`{n}`").alias(n) for n, _ in current])

    append_batches(lines, target, checkpoint, handle)


def ingest_trips_evolving(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    schema_location: str,
    expected: dict[str, str] = EXPECTED_TRIP_COLUMNS,
    max_files_per_trigger: int | None = None,
) -> None:
    """One run of the trip stream in add-new-columns mode.

    Fields bind by the header of their own file; a column that a file lacks is NULL.
    A new header column takes its type from ``expected``; another one is DOUBLE when all
    its values in the first file that has it are numbers, else STRING.
    """
    initial = ddl_fields(trip_stream_ddl())

    def handle(batch: DataFrame, batch_id: int) -> DataFrame:
        s, found = batch.sparkSession, deliveries(batch)
        now = stored_schema(s, schema_location, initial)
        known = [n for n, _ in now]
        for file, names in found.layouts:
            new = [c for c in names if c not in known]
            if new:
                own = found.bound(new).where(F.col("_file") == file)
                texts = own.agg(*(F.count_if(F.col(c).isNotNull() & F.col(c).try_cast("double").isNull()) for c in new)).first()
                types = ["STRING" if n else "DOUBLE" for n in texts]
                widen_schema(s, schema_location, now, [(c, expected.get(c) or t) for c, t in zip(new, types)])
                raise SchemaChanged(f"{MARKER}: new columns {', '.join(new)}; restart to continue")
        return typed_by_ddl(found.bound(known), _ddl_plain(now))

    append_batches(csv_lines(spark, landing, max_files_per_trigger), target, checkpoint, handle)


def _ddl_plain(fields) -> str:
    return ", ".join(f"{n} {t}" for n, t in fields)


def evolving_result(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, target)


def fail_on_new_fields(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    declared_ddl: str = TICK_DDL,
    max_files_per_trigger: int | None = 1,
) -> None:
    """Tick stream that refuses files with fields outside the declared schema.

    The first such file in arrival order raises :class:`DriftRefused` naming
    the fields, before any of its lines is written; every rerun fails again
    until the schema or the file changes.
    """
    declared = [n for n, _ in ddl_fields(declared_ddl)]
    lines = read_stream(spark, "text", landing, max_files_per_trigger=max_files_per_trigger).withColumn(
        "_file", F.col("_metadata.file_name")
    )

    def handle(batch: DataFrame, batch_id: int) -> DataFrame:
        entries = F.from_json(F.col("value"), "map<string,variant>")
        extra = batch.select("_file", F.explode(F.map_keys(entries)).alias("k")).where(~F.col("k").isin(declared))
        first = extra.orderBy(file_stamp("_file"), "_file").select("_file").first()
        if first:
            names = sorted(r["k"] for r in extra.where(F.col("_file") == first[0]).select("k").distinct().collect())
            raise DriftRefused(f"{REFUSED}: {first[0]} has fields outside the schema: {', '.join(names)}")
        parsed = F.from_json(F.col("value"), declared_ddl, {"mode": "PERMISSIVE"})
        return batch.select(parsed.alias("_t")).select("_t.*")

    append_batches(lines, target, checkpoint, handle)
