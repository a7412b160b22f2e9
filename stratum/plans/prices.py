"""Prices: tick JSON and exchange-rate CSV -> rate history -> NOK daily average.

Ticks carry a USD price and ``nok_id``, the currency whose rate converts them.
Rates form a type 2 history per currency sequenced by timestamp; each tick
meets the rate versions valid at its time (an interval join) and the product
``price * usd_nok`` is averaged per day and rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions import convert_amount
from stratum.operators.cdc import END, START, collapse_ties, scd2
from stratum.operators.joins import interval_join, version_seconds
from stratum.operators.quality import RulePolicy, apply_policy, violation_counts
from stratum.plans.common import feed_table
from stratum.sinks.tables import save_table
from stratum.sources.schemas import TICK_DDL, ddl_names

TICK_COLUMNS = ddl_names(TICK_DDL)
CLEAN_TICK_DDL = TICK_DDL + ", date DATE"
RATE_COLUMNS = ["event_id", "currency_id", "currency", "value", "timestamp"]

RAW_TICKS = "raw_stock_price"
CLEAN_TICKS = "cleansed_stockprices"
RAW_RATES = "raw_currency"
RATE_HISTORY = "raw_currency_scd2"
CLEAN_RATES = "cleansed_currency"
DAILY_AVG = "stock_price_nok_daily_avg"
DROPPED = "dropped_ticks_by_rule"
LATEST_BOARD = "prices.latest_nok"
DAILY_AVG_DDL = "date DATE, usd_nok DOUBLE, avg_price_nok DOUBLE"

# The two warn rules on raw ticks: name -> SQL predicate.
TICK_RULES = {
    "event_id is not null": "event_id IS NOT NULL",
    "price greater than 0": "price > 0",
}

# Seconds per time bucket when ordering rates, and at most when joining ticks to rates.
RATE_BUCKET_SECONDS = 7 * 86400
JOIN_BUCKET_SECONDS = 86400


def parse_ticks(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per JSON line under the declared tick schema, after the columns to ``keep``.

    Fields outside the schema are dropped; a field of the wrong type is NULL
    while the other fields stay; a line that is not a JSON object gives a row
    of NULLs.
    """
    parsed = F.from_json(F.col(line_col), TICK_DDL, {"mode": "PERMISSIVE"})
    return lines.select(*keep, parsed.alias("_t")).select(*keep, *[F.col(f"_t.{c}").alias(c) for c in TICK_COLUMNS])


def clean_ticks(raw: DataFrame) -> DataFrame:
    """Raw ticks with their UTC calendar ``date``; every row kept."""
    return raw.withColumn("date", F.to_date("timestamp"))


def rate_history(
    rates: DataFrame, width: int | None = RATE_BUCKET_SECONDS
) -> DataFrame:
    """Type 2 rate history per ``currency_id`` sequenced by ``timestamp``.

    Events of one currency with equal timestamp collapse to the greatest
    ``event_id``; every surviving event opens a version that the next one closes.
    """
    ev = rates.where(F.col("currency_id").isNotNull() & F.col("timestamp").isNotNull())
    ev = collapse_ties(ev, ["currency_id"], "timestamp", ["event_id", "currency", "value"], ["event_id", "currency", "value"])
    hist = scd2(
        ev,
        ["currency_id"],
        "timestamp",
        ["event_id", "currency", "value"],
        width=width,
        numeric_sequence=F.unix_seconds("timestamp"),
    )
    return hist.select(
        "event_id", "currency_id", "currency", "value", F.col(START).alias("timestamp"), START, END
    )


def convert_ticks(ticks: DataFrame, history: DataFrame, bounds: str = "closed") -> DataFrame:
    """Ticks joined to the rate versions valid at their time; adds ``usd_nok``.

    The time buckets of the join are as short as the versions, so that more rates a day do
    not mean more comparisons for each tick.
    """
    ver = history.select(
        F.col("currency_id").alias("_cur"), F.col("value").alias("usd_nok"), START, END
    )
    width = version_seconds(ver, most=JOIN_BUCKET_SECONDS)
    joined = interval_join(ticks, ver, "nok_id", "_cur", "timestamp", bounds=bounds, bucket_seconds=width)
    return joined.drop(START, END)


def daily_average(converted: DataFrame) -> DataFrame:
    """``avg(price * usd_nok)`` per (date, usd_nok); all stocks mix, NULL is a group."""
    return converted.groupBy("date", "usd_nok").agg(
        F.avg(convert_amount("price", "usd_nok")).alias("avg_price_nok")
    )


def daily_average_by_stock(converted: DataFrame) -> DataFrame:
    """Per (date, stock_id, nok_id): ticks with a converted price and their average."""
    priced = converted.withColumn("_nok", convert_amount("price", "usd_nok")).where(F.col("_nok").isNotNull())
    return priced.groupBy("date", "stock_id", "nok_id").agg(
        F.count(F.lit(1)).alias("ticks"), F.avg("_nok").alias("avg_price_nok")
    )


CANDLE_TICK_DDL = TICK_DDL + ", volume BIGINT"
CANDLE_DDL = (
    "date DATE, stock_id STRING, nok_id INT, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, ticks BIGINT"
)


def daily_candles(ticks: DataFrame, history: DataFrame) -> DataFrame:
    """Opening, highest, lowest and closing NOK price and traded volume per day, stock and rate currency.

    Ticks without a stock, a positive price or a rate at their time take no part.  The first
    and last tick go by time, then event, then price, NULLs lowest.  Volumes that are NULL
    are skipped; without any the sum is NULL.
    """
    valid = clean_ticks(ticks.where("stock_id IS NOT NULL AND price > 0"))
    priced = convert_ticks(valid, history, "half_open").withColumn("_nok", convert_amount("price", "usd_nok"))
    order = F.struct("timestamp", "event_id", "price")
    return priced.where("_nok IS NOT NULL").groupBy("date", "stock_id", "nok_id").agg(
        F.min_by("_nok", order).alias("open"),
        F.max("_nok").alias("high"),
        F.min("_nok").alias("low"),
        F.max_by("_nok", order).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("ticks"),
    )


STANDING_DDL = "feed STRING, name STRING, at STRUCT<timestamp: TIMESTAMP, event_id: BIGINT, value: DOUBLE, nok_id: INT>"


def latest_standing(ticks: DataFrame, rates: DataFrame) -> DataFrame:
    """Valid ticks and rates as one feed of ``feed, name, at``: the greatest ``at`` of a name is its latest state.

    ``at`` compares by time, then event, then value and rate id, NULLs lowest.  Works on
    streams and tables alike.
    """
    prices = ticks.where("stock_id IS NOT NULL AND timestamp IS NOT NULL AND price > 0").selectExpr(
        "'tick' AS feed", "stock_id AS name",
        "named_struct('timestamp', timestamp, 'event_id', CAST(event_id AS BIGINT), 'value', price, 'nok_id', nok_id) AS at",
    )
    factors = rates.where("currency_id IS NOT NULL AND timestamp IS NOT NULL").selectExpr(
        "'rate' AS feed", "CAST(currency_id AS STRING) AS name",
        "named_struct('timestamp', timestamp, 'event_id', event_id, 'value', value, 'nok_id', CAST(NULL AS INT)) AS at",
    )
    return prices.union(factors)


def price_board(standing: DataFrame) -> DataFrame:
    """Each stock's latest price in dollars and NOK, from the latest state of every stock and currency."""
    rates = standing.where("feed = 'rate'").select(F.col("name").cast("int").alias("_id"), F.col("at.value").alias("usd_nok"))
    ticks = standing.where("feed = 'tick'").select(
        F.col("name").alias("stock_id"), "at.timestamp", F.col("at.value").alias("price"), "at.nok_id"
    )
    return (
        ticks.join(rates, F.col("nok_id") == F.col("_id"), "left")
        .drop("_id")
        .withColumn("price_nok", convert_amount("price", "usd_nok"))
    )


def delivered_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_ticks(feed_table(spark, tables_dir, "tick_feed"))


def delivered_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = feed_table(spark, tables_dir, "fx_rates")
    return df.select(
        F.col("event_id").cast("bigint"),
        F.col("currency_id").cast("int"),
        "currency",
        F.col("value").cast("double"),
        F.col("timestamp").cast("timestamp"),
    )


def prices_clean_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleansed ticks, stored as a table."""
    return save_table(clean_ticks(delivered_ticks(spark, tables_dir)), f"prices.{CLEAN_TICKS}")


def rate_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate history, stored as a table with an unchanged copy for reports."""
    history = save_table(rate_history(delivered_rates(spark, tables_dir)), f"prices.{RATE_HISTORY}")
    return save_table(history, f"prices.{CLEAN_RATES}")


def _converted(spark: SparkSession, tables_dir: str, bounds: str) -> DataFrame:
    ticks = clean_ticks(delivered_ticks(spark, tables_dir))
    return convert_ticks(ticks, rate_history_query(spark, tables_dir), bounds)


def prices_daily_avg_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return save_table(daily_average(_converted(spark, tables_dir, "closed")), f"prices.{DAILY_AVG}")


def prices_daily_avg_half_open_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_average(_converted(spark, tables_dir, "half_open"))


def prices_daily_avg_by_stock_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_average_by_stock(_converted(spark, tables_dir, "half_open"))


def prices_quality_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return violation_counts(delivered_ticks(spark, tables_dir), TICK_RULES)


def drop_invalid(ticks: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Ticks passing both rules, and the number of rows each rule drops."""
    return apply_policy(ticks, RulePolicy(drop=TICK_RULES))


def prices_drop_invalid_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passing ticks; the number of rows each rule drops is stored as a table."""
    kept, dropped = drop_invalid(delivered_ticks(spark, tables_dir))
    save_table(spark.createDataFrame(list(dropped.items()), "rule string, dropped long"), f"prices.{DROPPED}")
    return kept


def prices_fail_invalid_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raises ``ExpectationFailed`` naming each violated rule when any row fails."""
    kept, _ = apply_policy(delivered_ticks(spark, tables_dir), RulePolicy(fail=TICK_RULES))
    return kept


# The combined policy: one warn, one drop and one fail rule.
TICK_POLICY = RulePolicy(
    warn={"event_id is not null": "event_id IS NOT NULL"},
    drop={"price greater than 0": "price > 0"},
    fail={"rate id positive": "nok_id IS NULL OR nok_id > 0"},
)


def prices_policy_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept, _ = apply_policy(delivered_ticks(spark, tables_dir), TICK_POLICY)
    return kept


# Expected-result SQL (DuckDB) over the delivered ``tick_feed`` and ``fx_rates`` feeds.
TICKS_SQL = """
SELECT
  CASE WHEN json_type(j, '$.event_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.event_id') AS INTEGER) END AS event_id,
  CASE WHEN json_type(j, '$.stock_id') <> 'NULL' THEN json_extract_string(j, '$.stock_id') END AS stock_id,
  CASE WHEN json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.price') AS DOUBLE) END AS price,
  CASE WHEN json_type(j, '$.currency') <> 'NULL' THEN json_extract_string(j, '$.currency') END AS currency,
  CASE WHEN json_type(j, '$.nok_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.nok_id') AS INTEGER) END AS nok_id,
  CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR'
       THEN CAST(TRY_CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ) AS TIMESTAMP) END AS "timestamp"
FROM (SELECT CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j FROM tick_feed) t
"""

PRICES_CLEAN_SQL = f'SELECT *, CAST("timestamp" AS DATE) AS date FROM ({TICKS_SQL}) t'

RATE_HISTORY_SQL = """
SELECT event_id, currency_id, currency, value, ts AS "timestamp", ts AS __START_AT,
       lead(ts) OVER (PARTITION BY currency_id ORDER BY ts) AS __END_AT
FROM (
  SELECT *, row_number() OVER (PARTITION BY currency_id, ts ORDER BY event_id DESC) AS rn
  FROM (SELECT DISTINCT event_id, currency_id, currency, value, CAST("timestamp" AS TIMESTAMP) AS ts FROM fx_rates) d
) r WHERE rn = 1
"""

PRICES_DAILY_AVG_SQL = f"""
SELECT t.date, h.value AS usd_nok, avg(t.price * h.value) AS avg_price_nok
FROM ({PRICES_CLEAN_SQL}) t
LEFT JOIN ({RATE_HISTORY_SQL}) h
  ON h.currency_id = t.nok_id AND h.__START_AT <= t."timestamp" AND h.__END_AT >= t."timestamp"
GROUP BY 1, 2
"""

PRICES_DAILY_AVG_HALF_OPEN_SQL = f"""
SELECT t.date, h.value AS usd_nok, avg(t.price * h.value) AS avg_price_nok
FROM ({PRICES_CLEAN_SQL}) t
LEFT JOIN ({RATE_HISTORY_SQL}) h
  ON h.currency_id = t.nok_id AND h.__START_AT <= t."timestamp"
 AND (h.__END_AT IS NULL OR t."timestamp" < h.__END_AT)
GROUP BY 1, 2
"""

PRICES_DAILY_AVG_BY_STOCK_SQL = f"""
SELECT t.date, t.stock_id, t.nok_id, CAST(count(*) AS BIGINT) AS ticks, avg(t.price * h.value) AS avg_price_nok
FROM ({PRICES_CLEAN_SQL}) t
JOIN ({RATE_HISTORY_SQL}) h
  ON h.currency_id = t.nok_id AND h.__START_AT <= t."timestamp"
 AND (h.__END_AT IS NULL OR t."timestamp" < h.__END_AT)
WHERE t.price * h.value IS NOT NULL
GROUP BY 1, 2, 3
"""

PRICES_QUALITY_REPORT_SQL = f"""
SELECT 'event_id is not null' AS rule, CAST(count_if(NOT coalesce(event_id IS NOT NULL, false)) AS BIGINT) AS failing,
       CAST(count(*) AS BIGINT) AS total FROM ({TICKS_SQL}) a
UNION ALL
SELECT 'price greater than 0', CAST(count_if(NOT coalesce(price > 0, false)) AS BIGINT), CAST(count(*) AS BIGINT)
FROM ({TICKS_SQL}) b
"""

PRICES_DROP_INVALID_SQL = f"SELECT * FROM ({TICKS_SQL}) t WHERE event_id IS NOT NULL AND price > 0"

PRICES_POLICY_SQL = f"SELECT * FROM ({TICKS_SQL}) t WHERE coalesce(price > 0, false)"

TICKS_QUARANTINE_SQL = """
SELECT file_name, line,
       concat_ws(', ', CASE WHEN event_id IS NULL THEN 'event_id is not null' END,
                 CASE WHEN NOT coalesce(price > 0, false) THEN 'price greater than 0' END) AS failed_rules
FROM (
  SELECT file_name, line,
    CASE WHEN json_type(j, '$.event_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.event_id') AS INTEGER) END AS event_id,
    CASE WHEN json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.price') AS DOUBLE) END AS price
  FROM (SELECT *, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j FROM tick_feed) f
) t
WHERE event_id IS NULL OR NOT coalesce(price > 0, false)
"""

LATEST_PRICES_NOK_SQL = f"""
SELECT t.stock_id, t."timestamp", t.price, t.nok_id, h.value AS usd_nok, t.price * h.value AS price_nok
FROM (
  SELECT *, row_number() OVER (PARTITION BY stock_id ORDER BY "timestamp" DESC, event_id DESC NULLS LAST,
                                 price DESC NULLS LAST, nok_id DESC NULLS LAST) AS rn
  FROM ({TICKS_SQL}) x WHERE stock_id IS NOT NULL AND "timestamp" IS NOT NULL AND price > 0
) t
LEFT JOIN ({RATE_HISTORY_SQL}) h ON h.currency_id = t.nok_id AND h.__END_AT IS NULL
WHERE t.rn = 1
"""
