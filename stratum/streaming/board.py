"""A live board of latest prices, fed by ticks and rates while files keep landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum import paths
from stratum.plans.prices import LATEST_BOARD, STANDING_DDL, latest_standing, parse_ticks, price_board
from stratum.sinks.tables import save_table
from stratum.sources.schemas import RATE_DDL, ddl_names
from stratum.streaming.delimited import csv_lines
from stratum.streaming.feeds import bind_by_header, schema_of, typed_by_ddl
from stratum.streaming.ingest import batch_folder, read_stream, start


def keep_price_board(
    spark: SparkSession, tick_landing: str, rate_landing: str, state: str, trigger: dict | None = None, table: str = LATEST_BOARD
):
    """Keep the catalog table ``table`` at each stock's latest valid price in dollars and NOK.

    By default takes all files that have arrived, stops and returns the table.  With a
    ``trigger`` such as ``{"processingTime": "1 minute"}`` it keeps running and returns
    the streaming query; other sessions see its latest rows after ``refreshTable``.

    One stream reads both feeds, so a new rate reprices stocks without a new tick.  Every
    batch writes the latest state of each stock and currency to a folder of its own, from
    the folder before it; its size follows their number, not that of the ticks.  A
    replayed batch starts from the same folder again.  Late ticks change nothing.
    """
    ticks = read_stream(spark, "text", tick_landing).select("value", F.lit("").alias("_file"), F.lit(0).cast("long").alias("_start"))
    lines = ticks.union(csv_lines(spark, rate_landing))
    latest = lambda rows: rows.groupBy("feed", "name").agg(F.max("at").alias("at"))

    def update(batch: DataFrame, batch_id: int) -> None:
        session, before = batch.sparkSession, batch_folder(f"{state}/standing", batch_id - 1)
        rates = bind_by_header(batch.where("_file != ''"), ddl_names(RATE_DDL), ";")
        batch = latest_standing(parse_ticks(batch.where("_file = ''"), "value"), typed_by_ddl(rates, RATE_DDL))
        if batch_id:
            batch = latest(batch).union(session.read.schema(STANDING_DDL).parquet(before))
        now = batch_folder(f"{state}/standing", batch_id)
        latest(batch).write.mode("overwrite").parquet(now)
        save_table(price_board(session.read.schema(STANDING_DDL).parquet(now)), table)

    writer = lines.writeStream.foreachBatch(update)
    query = start(writer.option("checkpointLocation", f"{state}/checkpoint"), trigger)
    if trigger and not trigger.get("availableNow"):
        return query
    if not paths.list_dirs(spark, f"{state}/standing"):  # nothing has arrived yet
        return save_table(price_board(spark.createDataFrame([], schema_of(STANDING_DDL))), table)
    spark.catalog.refreshTable(table)  # batches replaced it from the stream's own session
    return spark.table(table)
