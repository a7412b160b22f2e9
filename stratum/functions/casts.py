"""Casts from text that never raise.

Two families exist because the pipelines type text in two ways:

* *lenient* casts type the raw batch tables: anything that is not a value of
  the target type becomes NULL, and integer targets take the integer part of a
  decimal text (``'2.0'`` gives 2).
* *strict* casts mirror a typed file read: an INT field is an optional sign
  and digits only, so ``'2.0'`` or ``' 3'`` become NULL.

All are built-in expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_INT_PART = r"^([+-]?[0-9]+)(\.[0-9]*)?$"
# A timestamp written 'YYYY-MM-DD HH:MM:SS' with optional fraction, and with a time zone.
_TS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
_ZONED_TEXT = _TS_TEXT[:-1] + r"(Z|[+-][0-9]{2}:?[0-9]{2})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c) -> Column:
    """Integer part of a decimal text as INT; anything else NULL."""
    part = F.regexp_extract(F.trim(_col(c)), _DECIMAL_INT_PART, 1)
    return _try_cast(part, "int")


def whole_number(c) -> Column:
    """INT from text that is a whole number, with or without a zero fraction; anything else NULL."""
    return _try_cast(F.regexp_extract(F.trim(_col(c)), r"^([+-]?[0-9]+)(\.0*)?$", 1), "int")


def lenient_float(c) -> Column:
    """32-bit float from text; text that is not a number gives NULL."""
    return _try_cast(_col(c), "float")


def lenient_double(c) -> Column:
    return _try_cast(_col(c), "double")


def strict_int(c) -> Column:
    """INT only for an optional sign and digits (and in range), else NULL."""
    c = _col(c)
    return F.when(c.rlike(_INT_TEXT), _try_cast(c, "int"))


def strict_long(c) -> Column:
    c = _col(c)
    return F.when(c.rlike(_INT_TEXT), _try_cast(c, "bigint"))


def strict_double(c) -> Column:
    return _try_cast(_col(c), "double")


def utc_timestamp(c) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text as a UTC instant, a zone suffix allowed.

    Impossible dates and partial texts such as '10:30' or '2024' give NULL.
    The session time zone must be UTC (see ``stratum.session``).
    """
    c = _col(c)
    return F.when(c.rlike(_ZONED_TEXT), _try_cast(c, "timestamp"))


def strict_timestamp(c) -> Column:
    """As :func:`utc_timestamp`, but without a zone suffix."""
    c = _col(c)
    return F.when(c.rlike(_TS_TEXT), _try_cast(c, "timestamp"))


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)
