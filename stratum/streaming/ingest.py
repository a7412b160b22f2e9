"""File streams into append-only tables, exactly once across stops.

Every stream runs with ``trigger(availableNow=True)``: it takes all files not
yet recorded in its checkpoint, commits them in micro-batches and stops.  A
stopped or failed run resumes from the checkpoint; files are never taken twice.

Two sink styles:

* ``append_files``: Spark's file sink, whose commit log makes output exactly once.
* ``append_batches``: ``foreachBatch`` for steps that must look at a batch
  before writing it (drift checks, rule counts).  Each batch writes its own
  ``batch=<id>`` folder with overwrite, so a replayed batch replaces, never
  duplicates, its rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stratum import paths
from stratum.sources.landing import all_string_schema


STREAM_FORMATS = ("csv", "json", "text", "parquet", "orc", "xml", "binaryFile")
# Spark skips files much older than the newest one seen; a late delivery must never be lost.
MAX_FILE_AGE = "36500d"


def read_stream(
    spark: SparkSession,
    fmt: str,
    folder: str,
    schema=None,
    options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over new files of ``folder``.

    ``fmt`` is ``csv``, ``json``, ``text``, ``parquet``, ``orc``, ``xml`` (with
    the option ``rowTag``) or ``binaryFile`` (path, modificationTime, length,
    content per file); any other name raises ``ValueError``.  Files are taken
    however old they are.
    """
    if fmt not in STREAM_FORMATS:
        raise ValueError(f"unsupported stream format {fmt!r}")
    r = spark.readStream.format(fmt).option("maxFileAge", MAX_FILE_AGE)
    if schema is not None:
        r = r.schema(schema)
    for k, v in (options or {}).items():
        r = r.option(k, v)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(folder)


def csv_stream(spark, folder, names, sep=";", max_files_per_trigger=None) -> DataFrame:
    """CSV lines as text columns bound by position to ``names`` (header skipped)."""
    return read_stream(
        spark,
        "csv",
        folder,
        all_string_schema(names),
        {"sep": sep, "header": "true", "enforceSchema": "true", "mode": "PERMISSIVE", "encoding": "UTF-8"},
        max_files_per_trigger,
    )


AVAILABLE_NOW = {"availableNow": True}


def start(writer, trigger: dict | None = None, wait: bool = True):
    """Start a stream writer.

    ``trigger`` is ``{"availableNow": True}`` (default: take what has arrived,
    then stop) or ``{"processingTime": "1 minute"}`` for a continuously running
    stream.  With ``wait`` the call blocks until an ``availableNow`` run ends;
    otherwise it returns the running ``StreamingQuery``.  A full reload is a
    new checkpoint and target folder.
    """
    q = writer.trigger(**(trigger or AVAILABLE_NOW)).start()
    if wait and (trigger or AVAILABLE_NOW).get("availableNow"):
        q.awaitTermination()
    return q


def json_stream(spark: SparkSession, folder: str, ddl: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """JSON lines under a declared schema; fields outside it are dropped and a
    value of the wrong type is NULL while the rest of the line stays."""
    return read_stream(spark, "json", folder, ddl, {"mode": "PERMISSIVE"}, max_files_per_trigger)


def append_files(
    df: DataFrame, target: str, checkpoint: str, fmt: str = "parquet", trigger: dict | None = None
) -> DataFrame:
    """Run the stream over all available files into ``target``; returns the table."""
    writer = (
        df.writeStream.format(fmt).option("checkpointLocation", checkpoint).option("path", target).outputMode("append")
    )
    start(writer, trigger)
    if not paths.exists(df.sparkSession, target):  # nothing has arrived yet
        return df.sparkSession.createDataFrame([], df.schema)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(target)


def batch_folder(target: str, batch_id: int) -> str:
    return paths.join(target, f"batch={batch_id}")


def append_batches(
    df: DataFrame,
    target: str,
    checkpoint: str,
    handle: Callable[[DataFrame, int], DataFrame | None] | None = None,
    trigger: dict | None = None,
    after: Callable[[SparkSession, DataFrame, int], None] | None = None,
    include_existing: bool = True,
) -> None:
    """Run the stream with ``foreachBatch``; ``handle`` may check or transform
    each batch (or raise to stop the run) before it is written to its folder,
    and ``after`` is called once it is there.

    Without ``include_existing``, files that are there when the stream first starts are
    noted in its checkpoint as taken, but never read."""
    if not include_existing and not paths.exists(df.sparkSession, checkpoint):
        start(df.writeStream.foreachBatch(lambda batch, batch_id: None).option("checkpointLocation", checkpoint))

    def write(batch: DataFrame, batch_id: int) -> None:
        out = handle(batch, batch_id) if handle else batch
        if out is not None:
            out.write.mode("overwrite").parquet(batch_folder(target, batch_id))
            if after:
                after(batch.sparkSession, out, batch_id)

    start(df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger)


def read_batches(spark: SparkSession, target: str, schema=None) -> DataFrame:
    """All batch folders written by :func:`append_batches`, without the batch column."""
    if not paths.list_dirs(spark, target):
        if schema is None:
            raise FileNotFoundError(f"no batches under {target}")
        return spark.createDataFrame([], schema)
    r = spark.read.option("mergeSchema", "true")
    if schema is not None:
        r = r.schema(schema)
    df = r.parquet(target)
    return df.drop("batch") if "batch" in df.columns else df




def fold_new_rows(
    spark: SparkSession,
    table: str,
    schema,
    partial: Callable[[DataFrame], DataFrame],
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> DataFrame:
    """Keep additive partial aggregates of an append-only table up to date.

    The table is read as a stream, so each run sees only rows appended since
    the last run; ``partial`` aggregates them and the result is written to the
    batch's own folder.  Summing all folders gives the aggregate of the whole
    table.  Returns all partials written so far.
    """
    paths.mkdirs(spark, table)  # the table may still be without rows
    stream = read_stream(spark, "parquet", table, schema)
    append_batches(stream, target, checkpoint, lambda batch, _id: partial(batch), trigger)
    return read_batches(spark, target, partial(spark.createDataFrame([], schema)).schema)
