"""Streaming ingest of each landing feed into its raw table.

* trips: CSV, fields bound by position to the declared stream schema; a field
  that does not parse as its type is NULL, extra trailing fields are dropped.
* vendor changes and rates: ';' CSV under their declared schemas.
* ticks: JSON lines under the declared schema, with warn-rule counts per batch.
* text: any line-oriented feed, one row per line, unparsed.

All runs use ``availableNow`` and a checkpoint, so each file is taken once.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum import paths
from stratum.functions import file_stamp, strict_double, strict_int, strict_long, utc_timestamp
from stratum.operators.quality import RulePolicy, check_fail_rules, passes
from stratum.plans.prices import TICK_COLUMNS, TICK_RULES, clean_ticks, parse_ticks
from stratum.sources.landing import all_string_schema
from stratum.sources.schemas import RATE_DDL, TICK_DDL, TRIP_COLUMNS, VENDOR_DDL, ddl_fields, ddl_names
from stratum.streaming.delimited import csv_lines, deliveries
from stratum.streaming.ingest import (
    append_batches,
    append_files,
    batch_folder,
    csv_stream,
    read_batches,
    read_stream,
)


class SchemaDriftError(Exception):
    """A landing file carries columns outside the table's schema."""


def _keep(c: Column) -> Column:
    return c


_TYPE_PARSERS = {
    "STRING": _keep,
    "INT": strict_int,
    "BIGINT": strict_long,
    "DOUBLE": strict_double,
    "TIMESTAMP": utc_timestamp,
}


def typed_by_ddl(strings: DataFrame, ddl: str, extra: list[str] | None = None) -> DataFrame:
    """Type text columns by a DDL; text that does not parse becomes NULL.

    An INT is an optional sign and digits only; a timestamp is read as UTC.
    """
    fields = ddl_fields(ddl)
    cols = [_TYPE_PARSERS[t](F.col(n)).alias(n) for n, t in fields]
    return strings.select(*cols, *(extra or []))


def malformed_flag(strings: DataFrame, ddl: str) -> Column:
    """TRUE when some non-empty field fails to parse as its declared type."""
    bad = F.lit(False)
    for n, t in ddl_fields(ddl):
        if t != "STRING":
            bad = bad | (F.col(n).isNotNull() & _TYPE_PARSERS[t](F.col(n)).isNull())
    return bad


def trip_stream_ddl(late_columns: list[str] | None = None) -> str:
    from stratum.sources.schemas import TRIP_STREAM_DDL

    extra = "".join(f", {c} DOUBLE" for c in (late_columns or []))
    return TRIP_STREAM_DDL + extra


def ingest_trips(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    copy_target: str | None = None,
    copy_checkpoint: str | None = None,
    start_after: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Trip CSV files -> append-only typed table (and its unchanged copy).

    ``start_after`` ('YYYY-MM-DD HH:MM:SS') skips files whose names are stamped at
    or before that instant, so a stream started later ignores earlier deliveries,
    whenever they were copied.
    """
    ddl = trip_stream_ddl()
    raw = csv_stream(spark, landing, TRIP_COLUMNS, ",", max_files_per_trigger)
    if start_after is not None:
        raw = raw.where(file_stamp(F.col("_metadata.file_name")) > F.lit(start_after).cast("timestamp"))
    out = append_files(typed_by_ddl(raw, ddl), target, checkpoint)
    if copy_target:
        paths.mkdirs(spark, target)  # the table may still be without rows
        copy = read_stream(spark, "parquet", target, out.schema)
        out = append_files(copy, copy_target, copy_checkpoint or checkpoint + "-copy")
        return out
    return out


def ingest_rates(spark, landing, target, checkpoint, max_files_per_trigger=None) -> DataFrame:
    """Exchange-rate files -> append-only raw rate table; stops on unexpected columns."""
    names = ddl_names(RATE_DDL)
    handle = lambda batch, _id: typed_by_ddl(bind_by_header(batch, names, ";"), RATE_DDL)
    append_batches(csv_lines(spark, landing, max_files_per_trigger), target, checkpoint, handle)
    return read_batches(spark, target, schema_of(RATE_DDL))


def ingest_text(spark, landing, target, checkpoint, max_files_per_trigger=None) -> DataFrame:
    """Any line-oriented feed: ``value`` is each line as delivered."""
    lines = read_stream(spark, "text", landing, max_files_per_trigger=max_files_per_trigger)
    return append_files(lines, target, checkpoint)


def bind_by_header(batch: DataFrame, allowed: list[str], sep: str) -> DataFrame:
    """The batch of CSV lines with each file's fields under the names in its header, which may be in any order.

    Raises :class:`SchemaDriftError` if a file has an unexpected column.
    """
    found = deliveries(batch, sep, escape="\\")
    for file, names in found.layouts:
        extra = [c for c in names if c not in allowed]
        if extra:
            raise SchemaDriftError(f"{file} has columns outside the schema: {', '.join(extra)}")
    return found.bound(allowed).drop("_file")


def ingest_vendor_changes(spark, landing, target, checkpoint, max_files_per_trigger=None) -> DataFrame:
    """Vendor change files -> append-only raw change table; stops on new columns."""
    names = ddl_names(VENDOR_DDL)

    def handle(batch: DataFrame, _batch_id: int) -> DataFrame:
        return typed_by_ddl(bind_by_header(batch, names, ";"), VENDOR_DDL)

    append_batches(csv_lines(spark, landing, max_files_per_trigger), target, checkpoint, handle)
    return read_batches(spark, target, schema_of(VENDOR_DDL))


def ingest_vendor_changes_xml(spark, landing, target, checkpoint, max_files_per_trigger=None) -> DataFrame:
    """Vendor changes as XML files (one ``change`` element per row) -> append-only raw change table.

    Text keeps its blanks; an absent or empty element is NULL.
    """
    options = {"rowTag": "change", "ignoreSurroundingSpaces": "false", "nullValue": "", "mode": "PERMISSIVE"}
    schema = all_string_schema(ddl_names(VENDOR_DDL))
    raw = read_stream(spark, "xml", landing, schema, options, max_files_per_trigger)
    return append_files(typed_by_ddl(raw, VENDOR_DDL), target, checkpoint)


def schema_of(ddl: str):
    """The StructType of a DDL string."""
    from pyspark.sql.types import DataType

    return DataType.fromDDL(ddl)


def ingest_ticks(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    metrics_target: str,
    rules: dict[str, str] = TICK_RULES,
    max_files_per_trigger: int | None = None,
    clean_target: str | None = None,
) -> DataFrame:
    """Tick JSON files -> raw tick table, counting warn-rule violations per batch.

    The counts are gathered by ``observe`` during the write itself (one pass)
    and stored per batch in ``metrics_target`` as ``rule, failing, total``.
    With ``clean_target`` the same batch also appends its cleansed ticks (with
    ``date``, as ``batch=<id>/month=<yyyy-MM>`` folders) there, so the cleansed
    table grows by the new ticks only, readers can prune by month, and a
    replayed batch replaces both of its folders together.
    """
    from pyspark.sql import Observation

    lines = read_stream(spark, "text", landing, max_files_per_trigger=max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        obs = Observation(f"tick_rules_{batch_id}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        metrics += [F.count_if(~passes(p)).alias(f"r{i}") for i, p in enumerate(rules.values())]
        ticks = parse_ticks(batch, "value").observe(obs, *metrics)
        raw_folder = paths.join(target, f"batch={batch_id}")
        ticks.write.mode("overwrite").parquet(raw_folder)
        got = obs.get
        if clean_target:
            written = batch.sparkSession.read.parquet(raw_folder)
            cleansed = clean_ticks(written).withColumn("month", F.date_format("date", "yyyy-MM"))
            cleansed.write.mode("overwrite").partitionBy("month").parquet(paths.join(clean_target, f"batch={batch_id}"))
        rows = [(batch_id, name, int(got[f"r{i}"]), int(got["rows"])) for i, name in enumerate(rules)]
        batch.sparkSession.createDataFrame(rows, "batch_id long, rule string, failing long, total long").write.mode(
            "overwrite"
        ).parquet(paths.join(metrics_target, f"batch={batch_id}"))
        return None

    append_batches(lines, target, checkpoint, handle)
    return read_batches(spark, target, schema_of(TICK_DDL))


# Invalid ticks are set aside; a rate id that is no id means a broken feed.
QUARANTINE_POLICY = RulePolicy(drop=TICK_RULES, fail={"rate id positive": "nok_id IS NULL OR nok_id > 0"})
QUARANTINE_DDL = "file_name STRING, line STRING, failed_rules STRING"


def ingest_ticks_guarded(
    spark: SparkSession,
    landing: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    policy: RulePolicy = QUARANTINE_POLICY,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Tick JSON files -> tick table and quarantine; returns the quarantine.

    A line that breaks drop rules goes to ``quarantine`` as delivered, with the names of
    those rules; all others go to ``target``.  A broken fail rule stops the stream with
    ``ExpectationFailed`` before either table gets a row of the batch.  A replayed batch
    replaces its own folders in both tables.
    """
    lines = read_stream(spark, "text", landing, None, {"lineSep": "\n"}, max_files_per_trigger).select(
        F.col("value").alias("line"), F.col("_metadata.file_name").alias("file_name")
    )
    broken = F.concat_ws(", ", *(F.when(~passes(rule), name) for name, rule in policy.drop.items()))

    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = parse_ticks(batch, "line", keep=["file_name", "line"]).withColumn("failed_rules", broken).persist()
        try:
            check_fail_rules(judged, policy)
            refused = judged.where("failed_rules != ''").select("file_name", "line", "failed_rules")
            refused.write.mode("overwrite").parquet(batch_folder(quarantine, batch_id))
            accepted = judged.where("failed_rules = ''").select(*TICK_COLUMNS)
            accepted.write.mode("overwrite").parquet(batch_folder(target, batch_id))
        finally:
            judged.unpersist()

    append_batches(lines, target, checkpoint, handle, trigger)
    return read_batches(spark, quarantine, schema_of(QUARANTINE_DDL))


def rule_totals(spark: SparkSession, metrics_target: str) -> DataFrame:
    """Violations per rule summed over all ingested batches."""
    m = read_batches(spark, metrics_target, schema_of("batch_id long, rule string, failing long, total long"))
    return m.groupBy("rule").agg(F.sum("failing").alias("failing"), F.sum("total").alias("total"))


# --- drift: add new columns -------------------------------------------------


def stored_schema(spark: SparkSession, location: str, initial: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The schema kept at ``location`` (written with ``initial`` on first use)."""
    path = paths.join(location, "schema.json")
    text = paths.read_text(spark, path)
    if text is None:
        paths.write_text(spark, path, json.dumps(initial))
        return list(initial)
    return [tuple(x) for x in json.loads(text)]


def widen_schema(spark, location, current, new_fields) -> list[tuple[str, str]]:
    wider = list(current) + [f for f in new_fields if f[0] not in {n for n, _ in current}]
    paths.write_text(spark, paths.join(location, "schema.json"), json.dumps(wider))
    return wider


def quoted_ddl(fields) -> str:
    """DDL text of ``[(name, type)]`` with every name quoted."""
    return ", ".join(f"`{n}` {t}" for n, t in fields)


def read_csv_enforced(spark: SparkSession, folder: str, ddl: str, names: list[str], sep: str) -> DataFrame:
    """Batch read of CSV files bound by position to ``ddl`` plus ``malformed``.

    ``malformed`` is TRUE when a non-empty field among the declared ones does
    not parse as its type; extra trailing fields are dropped and never count.
    """
    strings = (
        spark.read.schema(all_string_schema(names))
        .option("sep", sep)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .csv(folder)
    )
    return typed_by_ddl(strings, ddl, [malformed_flag(strings, ddl).alias("malformed")])
