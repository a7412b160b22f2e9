"""Helpers that several operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stratum.session import shared_folder

# A word is a run of characters other than ASCII white space.
BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
# Rows that a Python function gets at once.
ROWS = 512


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text in order; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def stored(df: DataFrame) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    Later steps neither recompute it nor depend on executors that may be lost,
    and Spark knows its true size when it picks a join.
    """
    path = f"{shared_folder(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_batch(
    df: DataFrame, function: Callable[..., dict], schema: str, inputs: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """``keep`` columns and those of ``schema``, which ``function`` makes, some rows at a time.

    It gets a list of values for each of ``inputs`` and returns a list or array for each
    new column.  A kept column that has the name of a new one is left out.
    """
    new = StructType.fromDDL(schema)
    keep = [c for c in keep if c.lower() not in {n.lower() for n in new.names}]
    types = to_arrow_schema(new)
    sent = list(dict.fromkeys([*inputs, *keep]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):  # few texts at once as Python strings
                batch = whole.slice(start, ROWS)
                out = function(*(batch.column(sent.index(c)).to_pylist() for c in inputs))
                made = [v if isinstance(v := out[f.name], pa.Array) else pa.array(v, f.type) for f in types]
                kept = [batch.column(sent.index(c)) for c in keep]
                yield pa.RecordBatch.from_arrays([*kept, *made], [*keep, *types.names])

    wanted = [F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(sent)]
    return df.select(*wanted).mapInArrow(run, StructType([*(df.schema[c] for c in keep), *new]))


def by_stream(df: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """The rows that ``function`` makes from each partition's rows, which it gets in order, a few at a time."""
    new = StructType.fromDDL(schema)
    types = to_arrow_schema(new)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                yield from zip(*(c.to_pylist() for c in batch.slice(start, 64).columns), strict=True)

    def batch_of(made: list[tuple]) -> pa.RecordBatch:
        columns = zip(*made, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, types, strict=True)], types.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, size = [], 0
        for row in function(rows(batches)):
            made.append(row)
            size += 100 + sum(len(v) for v in row if isinstance(v, str | bytes))
            if size > 4 << 20:
                yield batch_of(made)
                made, size = [], 0
        if made:
            yield batch_of(made)

    return df.mapInArrow(run, new)
