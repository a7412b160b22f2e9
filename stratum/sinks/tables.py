"""Tables stored as Parquet folders under a warehouse root, one folder per layer.

``overwrite_table`` replaces rows and schema at once.  A job never replaces a
table it is reading from (Parquet has no atomic replace, so that would lose
the input); every pipeline reads its inputs from upstream tables only.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratum import paths
from stratum.session import shared_folder


def table_path(warehouse: str, name: str) -> str:
    """``layer.table`` under ``warehouse`` -> ``warehouse/layer/table``."""
    layer, _, table = name.rpartition(".")
    return paths.join(warehouse, layer or "default", table)


def overwrite_table(
    df: DataFrame, warehouse: str, name: str, partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Replace the table's rows and schema; returns a reader of the stored table.

    The new rows are computed and stored beside the table first, so a failure there leaves
    the old ones as they are.  They are then copied over the old ones; if the copying
    fails, the complete new rows stay in the folder named in the error.
    """
    spark, path = df.sparkSession, table_path(warehouse, name)
    if not paths.exists(spark, path):
        df.write.partitionBy(*partition_by or []).parquet(path)
        return spark.read.parquet(path)
    ready = f"{warehouse.rstrip('/')}/_new-{uuid.uuid4().hex}"
    df.write.parquet(ready)
    rows = spark.read.schema(df.schema).parquet(ready)
    try:
        rows.write.mode("overwrite").partitionBy(*partition_by or []).parquet(path)
    except Exception as e:
        e.add_note(f"the new rows of {name} are complete in {ready}")
        raise
    paths.remove_own(spark, ready)
    return spark.read.parquet(path)


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(warehouse, name))


def name_folder(
    spark: SparkSession, name: str, folder: str, schema: StructType | None = None, source: str = "parquet", **options: str
) -> DataFrame:
    """Let the catalog table ``layer.table`` show the files of ``folder`` and return it.

    A table with the same columns moves there in one step, so readers always find it by
    name; only a change of columns replaces its entry.  Sessions that have read the table
    before see the new rows after ``refreshTable``.
    """
    layer, _, table = name.rpartition(".")
    layer = layer or "default"
    full = f"`{layer}`.`{table}`"
    if not spark.catalog.databaseExists(layer):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{paths.join(shared_folder(spark), 'catalog', layer)}'")
    columns = lambda fields: [(f.name, f.dataType) for f in fields]
    schema = schema or spark.read.format(source).options(**options).load(folder).schema
    if spark.catalog.tableExists(full) and columns(spark.table(full).schema) == columns(schema):
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(full)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        spark.catalog.createTable(full, folder, source, schema, **options)
    return spark.table(full)


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Replace the catalog table ``layer.table`` and return it; ``spark.table(name)`` finds it by name.

    The rows go to a new folder below the shared one, and the name moves there once
    they are complete.  Until then, and if the write fails, it keeps the old rows;
    old folders stay until someone removes them.
    """
    spark = df.sparkSession
    layer, _, table = name.rpartition(".")
    folder = paths.join(shared_folder(spark), "catalog", layer or "default", f"{table}-{uuid.uuid4().hex}")
    df.write.parquet(folder)
    return name_folder(spark, name, folder)


def table_writer(warehouse: str | None) -> Callable[[DataFrame, str], DataFrame]:
    """:func:`overwrite_table` below a warehouse folder, or :func:`save_table` without one."""
    return save_table if warehouse is None else lambda df, name: overwrite_table(df, warehouse, name)


def table_sizes(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """``table_name, rows, columns`` of catalog tables, read by name."""
    sizes = [
        spark.table(n).agg(F.lit(n).alias("table_name"), F.count("*").alias("rows"), F.lit(len(spark.table(n).columns)).cast("long").alias("columns"))
        for n in names
    ]
    return reduce(DataFrame.union, sizes)


def share_view(df: DataFrame, name: str) -> DataFrame:
    """Publish an intermediate result to later steps of the same session only."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
