"""Landing-feed metadata: delivery stamps, inferred schemas and drift reports."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from stratum import paths
from stratum.functions import file_stamp
from stratum.operators.drift import field_names, inferred_types, parse_with_rescue, undeclared_fields
from stratum.plans.common import feed_table
from stratum.plans.prices import parse_ticks
from stratum.session import shared_folder
from stratum.sources.schemas import TICK_DDL, ddl_names

FEEDS = ("trip_records", "vendor_changes", "fx_rates", "tick_feed", "article_feed")


def delivery_stamps(names: DataFrame) -> DataFrame:
    """``file_name``, ``file_ts`` for distinct file names."""
    return names.select("file_name").distinct().withColumn("file_ts", file_stamp("file_name"))


def filename_timestamp_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = None
    for feed in FEEDS:
        df = feed_table(spark, tables_dir, feed).select("file_name")
        names = df if names is None else names.unionByName(df)
    return delivery_stamps(names)


def store_inferred_schema(
    spark: SparkSession,
    lines: DataFrame,
    location: str,
    all_strings: bool,
    line_col: str = "line",
) -> DataFrame:
    """Infer the schema of JSON lines once and keep it at ``location``.

    All lines count, so a field that only later files carry is found.  A
    schema already stored there is reused unchanged.  Returns
    ``column_name``, ``data_type`` rows of the stored schema.
    """
    path = paths.join(location, "schema.json")
    text = paths.read_text(spark, path)
    if text is None:
        if all_strings:
            rows = [(r[0], "STRING") for r in field_names(lines, line_col).collect()]
        else:
            rows = [(r[0], r[1]) for r in inferred_types(lines, line_col).collect()]
        rows.sort()
        paths.write_text(spark, path, json.dumps(rows))
    else:
        rows = [tuple(x) for x in json.loads(text)]
    return spark.createDataFrame(rows, "column_name string, data_type string")


def _schema_location(spark: SparkSession, label: str) -> str:
    import uuid

    return paths.join(shared_folder(spark), f"schemas-{label}-{uuid.uuid4().hex[:8]}")


def infer_strings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = feed_table(spark, tables_dir, "tick_feed")
    return store_inferred_schema(spark, lines, _schema_location(spark, "ticks-text"), all_strings=True)


def infer_types_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = feed_table(spark, tables_dir, "tick_feed")
    return store_inferred_schema(spark, lines, _schema_location(spark, "ticks-typed"), all_strings=False)


def drift_fail_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that carry fields outside the declared tick schema, and those fields."""
    return undeclared_fields(feed_table(spark, tables_dir, "tick_feed"), ddl_names(TICK_DDL))


def drift_rescue_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_with_rescue(feed_table(spark, tables_dir, "tick_feed"), TICK_DDL)


def drift_ignore_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks under the fixed schema; fields it lacks are dropped silently."""
    return parse_ticks(feed_table(spark, tables_dir, "tick_feed"))


FILENAME_TIMESTAMP_SQL = " UNION ".join(
    f"SELECT DISTINCT file_name FROM {t}" for t in FEEDS
)
FILENAME_TIMESTAMP_SQL = f"""
SELECT file_name,
       CASE WHEN regexp_matches(right(split_part(file_name, '.', 1), 17), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[_-][0-9]{{6}}$')
            THEN try_strptime(right(split_part(file_name, '.', 1), 17), ['%Y-%m-%d_%H%M%S', '%Y-%m-%d-%H%M%S']) END AS file_ts
FROM ({FILENAME_TIMESTAMP_SQL}) n
"""

INFER_STRINGS_SQL = """
SELECT DISTINCT k AS column_name, 'STRING' AS data_type
FROM (SELECT unnest(json_keys(line)) AS k FROM tick_feed WHERE json_valid(line) AND json_type(line) = 'OBJECT') t
"""

INFER_TYPES_SQL = """
WITH kv AS (
  SELECT k, json_type(line, '$."' || k || '"') AS t
  FROM (SELECT line, unnest(json_keys(line)) AS k FROM tick_feed WHERE json_valid(line) AND json_type(line) = 'OBJECT') x
)
SELECT k AS column_name,
       CASE WHEN count_if(t NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')) > 0 THEN 'STRING'
            WHEN count_if(t = 'DOUBLE') > 0 THEN 'DOUBLE'
            WHEN count_if(t IN ('BIGINT', 'UBIGINT')) > 0 THEN 'BIGINT'
            ELSE 'STRING' END AS data_type
FROM kv GROUP BY k
"""

DRIFT_FAIL_SQL = """
SELECT DISTINCT file_name, k AS column_name
FROM (SELECT file_name, unnest(json_keys(line)) AS k FROM tick_feed WHERE json_valid(line) AND json_type(line) = 'OBJECT') x
WHERE k NOT IN ('event_id', 'stock_id', 'price', 'currency', 'nok_id', 'timestamp')
"""
