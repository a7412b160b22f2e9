"""Flatten nested JSON: expand every struct, explode every array.

Naming: a top-level column ``f`` becomes ``f_0``; a field ``g`` of a struct
column named ``P`` at depth ``d`` becomes ``P_g_{d+1}``; an array keeps its
element's name and depth.  Each pass first explodes every array column in
place (``explode_outer``: a NULL or empty array gives one row of NULLs), then
moves the fields of every struct column to the end of the row, so the order is
breadth-first.  Sibling arrays multiply rows.

Each pass is one projection per level, so the analyzed plan stays small for
deep documents, and all work runs in the scan's tasks: flattening never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.operators.columns import sanitize_name, unique_names


def _readable(col_name: str, st: T.StructType):
    """The struct column with field names unique ignoring case (positional cast)."""
    c = F.col(f"`{col_name}`")
    names = [f.name for f in st.fields]
    safe = unique_names(names)
    if safe != names:
        c = c.cast(T.StructType([T.StructField(s, f.dataType, True) for s, f in zip(safe, st.fields)]))
    return c, safe


def explode_array(df: DataFrame, column: str) -> DataFrame:
    """One row per element of an array column, in place; a NULL or empty array gives one NULL row."""
    return df.withColumn(column, F.explode_outer(F.col(f"`{column}`")))


def expand_struct(df: DataFrame, column: str, depth: int) -> DataFrame:
    """Replace a struct column by its fields, named ``{column}_{field}_{depth}``, at the end of the row."""
    st = df.schema[column].dataType
    parent, safe = _readable(column, st)
    keep = [F.col(f"`{c}`") for c in df.columns if c != column]
    added = [parent.getField(s).alias(f"{column}_{sanitize_name(f.name)}_{depth}") for f, s in zip(st.fields, safe)]
    return df.select(*keep, *added)


def flatten_nested(df: DataFrame) -> DataFrame:
    """Fully flatten ``df``; see the module docstring for names and row counts.

    Output names are unique ignoring case: of names equal but for case, the
    first in column order keeps its name and later ones get ``_2``, ``_3``...
    """
    names = unique_names([f"{sanitize_name(c)}_0" for c in df.columns])
    depths = {n: 0 for n in names}
    df = df.toDF(*names)
    while True:
        fields = {f.name: f.dataType for f in df.schema.fields}
        arrays = [n for n in df.columns if isinstance(fields[n], T.ArrayType)]
        for n in arrays:
            df = df.withColumn(n, F.explode_outer(F.col(f"`{n}`")))
        fields = {f.name: f.dataType for f in df.schema.fields}
        structs = [n for n in df.columns if isinstance(fields[n], T.StructType)]
        if not structs:
            if not arrays:
                break
            continue
        kept = [n for n in df.columns if n not in structs]
        exprs = [F.col(f"`{n}`") for n in kept]
        new_names = list(kept)
        for n in structs:
            d = depths[n] + 1
            parent, safe = _readable(n, fields[n])
            for sub, sub_safe in zip(fields[n].fields, safe):
                exprs.append(parent.getField(sub_safe))
                new_names.append(f"{n}_{sanitize_name(sub.name)}_{d}")
        final = unique_names(new_names)
        for old, new in zip(new_names, final):
            if old not in depths:
                depths[new] = int(old.rsplit("_", 1)[1])
            elif new != old:
                depths[new] = depths[old]
        df = df.select(*[e.alias(a) for e, a in zip(exprs, final)])
    return df
