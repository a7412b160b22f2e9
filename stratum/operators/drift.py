"""Schema inference and drift handling for JSON-lines and CSV feeds.

* ``field_names`` / ``inferred_types``: the fields a feed carries and their
  types, computed with a distributed aggregation over the lines.
* ``undeclared_fields``: (file, field) pairs outside a declared schema.
* ``parse_with_rescue``: parse under a fixed schema and keep unexpected or
  mistyped fields, with their original JSON values, in ``_rescued_data``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.sources.schemas import ddl_fields


def _entries(line: Column) -> Column:
    """The line's top-level fields as ``map<string, variant>``; NULL unless a JSON object."""
    return F.from_json(line, "map<string,variant>")


def field_names(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct top-level field names over all lines that are JSON objects."""
    keys = F.explode(F.map_keys(_entries(F.col(line_col))))
    return lines.select(keys.alias("column_name")).distinct()


def inferred_types(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``column_name``, ``data_type`` per field of the JSON-object lines.

    Ignoring nulls: all JSON integers -> BIGINT; all numbers with some
    fraction or exponent -> DOUBLE; anything else (text, mixes, objects,
    arrays, only nulls) -> STRING.  Counts are combined map-side per field.
    """
    entries = lines.select(F.explode(_entries(F.col(line_col))).alias("k", "v"))
    kind = F.schema_of_variant(F.col("v"))
    is_null = F.col("v").isNull() | F.expr("is_variant_null(v)")
    is_int = ~is_null & kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    is_num = ~is_null & (kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"))
    g = entries.groupBy(F.col("k").alias("column_name")).agg(
        F.count_if(is_int).alias("ints"),
        F.count_if(is_num).alias("nums"),
        F.count_if(~is_null & ~is_int & ~is_num).alias("others"),
    )
    dtype = (
        F.when((F.col("others") == 0) & (F.col("nums") == 0) & (F.col("ints") > 0), F.lit("BIGINT"))
        .when((F.col("others") == 0) & (F.col("nums") > 0), F.lit("DOUBLE"))
        .otherwise(F.lit("STRING"))
    )
    return g.select("column_name", dtype.alias("data_type"))


def undeclared_fields(
    lines: DataFrame, declared: Sequence[str], line_col: str = "line", file_col: str = "file_name"
) -> DataFrame:
    """Distinct (file, field) where a JSON-object line has a field outside ``declared``."""
    keys = lines.select(F.col(file_col), F.explode(F.map_keys(_entries(F.col(line_col)))).alias("column_name"))
    return keys.where(~F.col("column_name").isin(list(declared))).distinct()


def parse_with_rescue(lines: DataFrame, ddl: str, line_col: str = "line", rescue_col: str = "_rescued_data") -> DataFrame:
    """Parse under ``ddl`` and add ``_rescued_data``.

    The rescued column is a JSON object text of every field that is outside
    the schema or whose non-null value does not fit its declared type, each
    with its value as in the line; NULL when there is none or the line is not
    a JSON object.
    """
    fields = ddl_fields(ddl)
    names = [n for n, _ in fields]
    parsed = F.from_json(F.col(line_col), ddl, {"mode": "PERMISSIVE"})
    df = lines.select(parsed.alias("_t"), _entries(F.col(line_col)).alias("_m"))
    typed = {n: F.col(f"_t.{n}") for n in names}
    fitted = F.create_map(*[x for n in names for x in (F.lit(n), typed[n].isNull())])

    def keep(k, v):
        raw_present = v.isNotNull() & ~F.call_function("is_variant_null", v)
        outside = ~k.isin(names)
        return outside | (raw_present & F.coalesce(F.element_at(fitted, k), F.lit(False)))

    rescued = F.map_filter(F.col("_m"), keep)
    text = F.when(F.size(rescued) > 0, F.to_json(rescued))
    return df.select(*[typed[n].alias(n) for n in names], text.alias(rescue_col))
