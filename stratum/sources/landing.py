"""Batch readers for landing folders.

Landing files are read exactly as written: CSV with every value as text (no
inference), JSON lines with an inferred nested schema, or plain text lines.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum import paths
from stratum.functions.times import file_stamp


def file_lines(lines: DataFrame) -> DataFrame:
    """Text lines with their place: ``value, _file`` (path) and ``_start`` (of the part of the file they were read in)."""
    return lines.select("value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"))


def line_order() -> Column:
    """Orders the lines of a file within one read of :func:`file_lines`."""
    return F.struct("_start", F.monotonically_increasing_id().alias("line"))


def first_lines(lines: DataFrame) -> DataFrame:
    """``_file, first, header``: place and text of the first line of each file that is not blank."""
    placed = lines.where(F.trim("value") != "").select("_file", F.struct(line_order().alias("at"), "value").alias("line"))
    first = placed.groupBy("_file").agg(F.min("line").alias("line"))
    return first.select("_file", F.col("line.at").alias("first"), F.regexp_replace("line.value", "^\ufeff", "").alias("header"))


def read_csv_landing(
    spark: SparkSession, folder: str, delimiter: str = ";", header: bool = True, encoding: str = "UTF-8"
) -> DataFrame:
    """Every CSV file of ``folder`` as text columns named by the header.

    Files whose headers differ are read in groups of equal header and unioned
    by name, so a column that only later files carry is NULL for earlier ones
    instead of shifting values by position.  The executors find the first line of
    each file, and only file names reach the driver; the data is read by one scan
    per header group.
    """
    files = {f.name: f.path for f in paths.list_files(spark, folder)}
    if not header or not files:
        return _read_csv(spark, folder, delimiter, header, encoding)
    name = F.element_at(F.split("_file", "/"), -1)
    heads = first_lines(file_lines(spark.read.text(list(files.values()))))
    groups = heads.groupBy("header").agg(F.collect_list(name).alias("names")).collect()
    if not groups:
        return _read_csv(spark, folder, delimiter, header, encoding)
    out = None
    for members in sorted([files[unquote(n)] for n in sorted(g["names"])] for g in sorted(groups)):
        part = _read_csv(spark, members, delimiter, True, encoding)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def _read_csv(spark, where, delimiter, header, encoding) -> DataFrame:
    return (
        spark.read.option("sep", delimiter)
        .option("header", header)
        .option("inferSchema", False)
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(where)
    )


def with_declared(declared: T.DataType, found: T.DataType | None) -> T.DataType:
    """The declared type, with any further fields that the data has behind its own, at every level."""
    if isinstance(declared, T.ArrayType):
        inner = found.elementType if isinstance(found, T.ArrayType) else None
        return T.ArrayType(with_declared(declared.elementType, inner))
    if not isinstance(declared, T.StructType):
        return declared
    own = {f.name: f.dataType for f in found} if isinstance(found, T.StructType) else {}
    fields = [T.StructField(f.name, with_declared(f.dataType, own.get(f.name))) for f in declared]
    return T.StructType(fields + [T.StructField(n, t) for n, t in own.items() if n not in declared.names])


def read_json_landing(
    spark: SparkSession,
    folder: str,
    case_sensitive: bool = True,
    schema_location: str | None = None,
    declared: T.StructType | None = None,
) -> DataFrame:
    """JSON lines with the nested schema inferred from the data.

    Field names are case-sensitive during inference, so ``subType`` and
    ``subtype`` stay separate fields.  The caller keeps case sensitivity on
    while it uses the frame (see ``stratum.plans.articles``).

    Inference reads every line once more; with ``schema_location`` the
    inferred schema is stored there on the first run and reused afterwards,
    so later runs read the data only once.  Fields of ``declared`` are always
    there and have its types, whatever the data holds.
    """
    import json

    from pyspark.sql.types import StructType

    if case_sensitive:
        spark.conf.set("spark.sql.caseSensitive", "true")
    stored = paths.read_text(spark, paths.join(schema_location, "schema.json")) if schema_location else None
    if stored is not None:
        return spark.read.schema(StructType.fromJson(json.loads(stored))).json(folder)
    df = spark.read.json(folder)
    if declared is not None:
        df = spark.read.schema(with_declared(declared, df.schema)).json(folder)
    if schema_location:
        paths.write_text(spark, paths.join(schema_location, "schema.json"), df.schema.json())
    return df


def read_text_landing(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line, ``value`` exactly as delivered without its line ending."""
    return spark.read.text(folder)


FORMATS = ("csv", "json", "text")


def read_landing(
    spark: SparkSession, fmt: str, folder: str, delimiter: str = ";", header: bool = True
) -> DataFrame:
    """Read a landing feed by format name; an unknown format raises ``ValueError``."""
    if fmt == "csv":
        return read_csv_landing(spark, folder, delimiter, header)
    if fmt == "json":
        before = spark.conf.get("spark.sql.caseSensitive")
        try:
            return read_json_landing(spark, folder)
        finally:
            spark.conf.set("spark.sql.caseSensitive", before)
    if fmt == "text":
        return read_text_landing(spark, folder)
    raise ValueError(f"unknown landing format {fmt!r}; expected one of {FORMATS}")


def with_file_columns(df: DataFrame) -> DataFrame:
    """Add the landing file's name and its delivery stamp."""
    name = F.col("_metadata.file_name")
    return df.withColumns({"file_name": name, "file_ts": file_stamp(name)})


def all_string_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def landing_schema(spark: SparkSession, fmt: str, folder: str, all_strings: bool = True, delimiter: str = ";"):
    """The schema a landing folder implies.

    Text formats give text leaves (JSON leaves are typed with
    ``all_strings=False``); Parquet and ORC merge the schemas of their files.
    """
    if fmt == "csv":
        return read_csv_landing(spark, folder, delimiter, True).schema
    if fmt == "json":
        return spark.read.option("primitivesAsString", all_strings).json(folder).schema
    if fmt == "text":
        return read_text_landing(spark, folder).schema
    if fmt in ("parquet", "orc"):
        return spark.read.option("mergeSchema", True).format(fmt).load(folder).schema
    raise ValueError(f"unknown landing format {fmt!r}")
