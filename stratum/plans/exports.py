"""Exports of reported tables as single named files, read back for checking.

Each query exports a report into a fresh folder below the session's shared
folder and returns the rows read back from the one written file, so the
result shows what a consumer of the file receives.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum import paths
from stratum.plans import trips as T
from stratum.plans import vendors as V
from stratum.session import shared_folder
from stratum.sinks.export import export_file


def _fresh(spark: SparkSession, label: str) -> str:
    return paths.join(shared_folder(spark), f"export-{label}-{uuid.uuid4().hex[:10]}")


def read_back(spark: SparkSession, path: str, fmt: str, schema) -> DataFrame:
    """Rows of an exported file under the schema it was written with."""
    if fmt == "csv":
        return spark.read.schema(schema).option("sep", ";").option("header", True).option("escape", '"').csv(path)
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    return spark.read.parquet(path)


def export_monthly_kpis(spark: SparkSession, tables_dir: str, fmt: str, compress: bool) -> DataFrame:
    monthly = T.trips_monthly_kpis_query(spark, tables_dir)
    path = export_file(monthly, _fresh(spark, fmt), "monthly_kpis", fmt, compress=compress)
    return read_back(spark, path, fmt, monthly.schema)


def export_csv_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_monthly_kpis(spark, tables_dir, "csv", compress=True)


def export_json_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_monthly_kpis(spark, tables_dir, "json", compress=True)


def export_parquet_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_monthly_kpis(spark, tables_dir, "parquet", compress=True)


def export_named_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current vendors exported as ``vendors_<UTC export time>.csv``; one row per file
    in the target folder with its data-line count."""
    current = V.vendor_current_query(spark, tables_dir)
    folder = _fresh(spark, "named")
    export_file(current, folder, "vendors", "csv", add_timestamp=True)
    files = paths.list_files(spark, folder)
    counted = (
        spark.read.option("sep", ";").option("header", True).option("escape", '"').csv(folder)
        .select(F.col("_metadata.file_name").alias("file_name"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    listed = spark.createDataFrame([(f.name, 0) for f in files], "file_name string, rows long")
    return counted.unionByName(listed).groupBy("file_name").agg(F.sum("rows").cast("bigint").alias("rows"))
