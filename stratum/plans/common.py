"""Helpers shared by the pipeline modules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import use_pipeline_conf


def feed_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A delivered feed stored as ``tables_dir/name.parquet``."""
    use_pipeline_conf(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def pick(df: DataFrame, source: str, alias: str, type_name: str | None = None) -> Column:
    """Column ``source`` as ``alias``; a typed NULL when the input lacks it."""
    if source in df.columns:
        c = F.col(f"`{source}`")
        if type_name is not None:
            c = c.try_cast(type_name)
    else:
        c = F.lit(None).cast(type_name or "string")
    return c.alias(alias)
