"""Article responses as a stream into one flat table whose stored schema widens when docs gain fields.

The stored schema is the nested type of one response.  Before a batch is
written, the fields of its files are compared with it.  The earliest file with
new fields widens the stored schema and stops the run with
:class:`~stratum.streaming.evolve.SchemaChanged`; nothing of the batch is
written, and the next run takes it again under the wider schema.  New fields go
behind the known ones of their object, so no column changes its name or type.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum import paths
from stratum.functions import file_stamp
from stratum.plans.articles import FLAT_COLUMNS, flatten_articles, response_type
from stratum.sources.landing import with_declared
from stratum.streaming.evolve import MARKER, SchemaChanged
from stratum.streaming.feeds import schema_of
from stratum.streaming.ingest import append_batches, read_batches, read_stream

# Fields that later docs are known to add, with their types.
EXPECTED_DOC_FIELDS = "reading_minutes BIGINT, subsection_name STRING, keywords ARRAY<STRUCT<kind: STRING, rank: BIGINT, value: STRING>>"


def _storable(found: T.DataType) -> T.DataType:
    """The column type for values of an undeclared field: text unless all are of one plain type."""
    if isinstance(found, T.StructType):
        return T.StructType([T.StructField(f.name, _storable(f.dataType)) for f in found])
    if isinstance(found, T.ArrayType):
        return T.ArrayType(_storable(found.elementType))
    if isinstance(found, T.DecimalType):
        return T.DoubleType()
    return found if isinstance(found, (T.LongType, T.DoubleType, T.BooleanType)) else T.StringType()


def widened(stored: T.DataType, found: T.DataType, expected: dict[str, T.DataType], at: str = "") -> tuple[T.DataType, list[str]]:
    """The stored type with the new fields of ``found`` behind its own, and the dotted names of those fields.

    ``expected`` gives the types of fields by dotted name; others take the type of their values.
    """
    if isinstance(stored, T.ArrayType) and isinstance(found, T.ArrayType):
        inner, new = widened(stored.elementType, found.elementType, expected, at)
        return T.ArrayType(inner), new
    if not (isinstance(stored, T.StructType) and isinstance(found, T.StructType)):
        return stored, []
    theirs = {f.name: f.dataType for f in found}
    fields, new = [], []
    for f in stored:
        inner, below = widened(f.dataType, theirs.get(f.name, T.NullType()), expected, f"{at}{f.name}.")
        fields.append(T.StructField(f.name, inner))
        new += below
    for name in sorted(set(theirs) - set(stored.names)):
        own = _storable(theirs[name])
        fields.append(T.StructField(name, with_declared(expected[at + name], own) if at + name in expected else own))
        new.append(at + name)
    return T.StructType(fields), new


def _stored(spark: SparkSession, schema_location: str) -> T.StructType:
    text = paths.read_text(spark, paths.join(schema_location, "schema.json"))
    return response_type() if text is None else T.StructType.fromJson(json.loads(text))


def _flat(lines: DataFrame, schema: T.StructType) -> DataFrame:
    parsed = F.from_json(F.col("value"), schema, {"mode": "PERMISSIVE"})
    return flatten_articles(lines.where(F.trim("value") != "").select(parsed.alias("_r")).select("_r.*"))


def ingest_articles(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    schema_location: str,
    expected_doc_fields: str = EXPECTED_DOC_FIELDS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One run over the article files that arrived since the last one; returns the flat table.

    Rows and columns are those of :func:`~stratum.plans.articles.flatten_articles`, with the
    added columns last, by depth and name, whichever came first.  A value
    that does not fit its column is NULL and the rest of the row stays; a line that is no
    JSON object gives a row of NULLs.  Use ``evolve.run_until_complete`` to restart after
    each schema change.
    """
    expected = {f"response.docs.{f.name}": f.dataType for f in schema_of(expected_doc_fields)}
    before = spark.conf.get("spark.sql.caseSensitive", "false")
    lines = read_stream(spark, "text", landing, max_files_per_trigger=max_files_per_trigger).withColumn(
        "_file", F.col("_metadata.file_name")
    )

    def handle(batch: DataFrame, batch_id: int) -> DataFrame:
        s = batch.sparkSession
        stored = _stored(s, schema_location)
        # One row per distinct structure of a whole file: the first file that has it.
        found = F.schema_of_variant_agg(F.try_parse_json("value")).alias("found")
        arrival = F.struct(F.coalesce(file_stamp("_file").cast("string"), F.lit("")).alias("stamp"), F.col("_file").alias("file"))
        shapes = batch.groupBy("_file").agg(found).groupBy("found").agg(F.min(arrival).alias("at")).collect()
        for shape in sorted(shapes, key=lambda r: r["at"]):
            wider, new = widened(stored, schema_of((shape["found"] or "VOID").replace("OBJECT<", "STRUCT<")), expected)
            if new:
                paths.write_text(s, paths.join(schema_location, "schema.json"), wider.json())
                raise SchemaChanged(f"{MARKER}: {shape['at']['file']} has new fields {', '.join(new)}; restart to continue")
        return _flat(batch, stored)

    try:
        # ``subType`` and ``subtype`` are two fields.
        spark.conf.set("spark.sql.caseSensitive", "true")
        append_batches(lines, target, checkpoint, handle)
        columns = _flat(spark.createDataFrame([], "value STRING"), _stored(spark, schema_location)).schema
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)
    late = sorted(set(columns.names) - set(FLAT_COLUMNS), key=lambda c: (int(c.rsplit("_", 1)[1]), c))
    return read_batches(spark, target, columns).select(*FLAT_COLUMNS, *late)
