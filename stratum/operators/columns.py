"""Column-name operators: sanitize, rename, suffix, de-duplicate, cast.

They only rewrite the schema (one positional ``toDF`` or one ``select``), so
they add no work to the physical plan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters turned into '_' and characters removed when sanitizing a name.
_TO_UNDERSCORE = (".", " ", "/")
_REMOVED = ("(", ")", "-")


def sanitize_name(name: str) -> str:
    """'.', ' ' and '/' become '_'; '(', ')' and '-' are removed."""
    for ch in _TO_UNDERSCORE:
        name = name.replace(ch, "_")
    for ch in _REMOVED:
        name = name.replace(ch, "")
    return name


def sanitize_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[sanitize_name(c) for c in df.columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Sanitize every name, then rename by ``mapping`` (keys are sanitized names)."""
    names = [sanitize_name(c) for c in df.columns]
    return df.toDF(*[mapping.get(n, n) for n in names])


def suffix_columns(df: DataFrame, depth: int) -> DataFrame:
    """Append ``_{depth}`` to every column name."""
    return df.toDF(*[f"{c}_{depth}" for c in df.columns])


def unique_names(names: list[str]) -> list[str]:
    """Make names unique ignoring case, in column order.

    The first of each case-insensitive group keeps its name; later ones get
    ``_2``, ``_3``, ... skipping any name already taken.
    """
    taken = {n.lower() for n in names}
    seen: dict[str, int] = {}
    out = []
    for n in names:
        low = n.lower()
        if low not in seen:
            seen[low] = 1
            out.append(n)
            continue
        k = seen[low]
        while True:
            k += 1
            cand = f"{n}_{k}"
            if cand.lower() not in taken:
                break
        seen[low] = k
        taken.add(cand.lower())
        out.append(cand)
    return out


def dedupe_names(df: DataFrame) -> DataFrame:
    """Rename case-insensitive duplicates positionally (see :func:`unique_names`)."""
    return df.toDF(*unique_names(df.columns))


def cast_columns(df: DataFrame, casts: Mapping[str, object]) -> DataFrame:
    """Replace named columns in place; values are a type name or a function of a Column.

    All casts go into one projection, so the optimizer sees a single Project.
    """
    exprs: dict[str, Column] = {}
    for name, how in casts.items():
        exprs[name] = how(F.col(name)) if callable(how) else F.col(name).try_cast(how)
    return df.withColumns(exprs)
