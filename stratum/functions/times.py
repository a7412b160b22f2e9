"""Time helpers: calendar day, period labels, durations and file-name stamps.

All assume the session time zone is UTC (``stratum.session.use_pipeline_conf``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_day(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(_col(ts))


def day_label(ts) -> Column:
    """'yyyy-MM-dd' text of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def month_label(ts) -> Column:
    """'yyyy-MM' text of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")


def duration_seconds(end, start) -> Column:
    """Whole epoch seconds from start to end; negative kept, NULL if either is NULL."""
    return F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))


# The delivery stamp is the 17 characters before the first '.' of a file name:
# yyyy-MM-dd, then '_' or '-', then HHmmss.
_STAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[_-][0-9]{6}$"


def file_stamp(name) -> Column:
    """Delivery time written in a landing file name, NULL when absent or invalid.

    ``yellow_000001_2024-03-01_030000.csv`` and ``currency_1_2024-03-01-030000.csv``
    both give 2024-03-01 03:00:00 UTC.
    """
    stem = F.substring_index(_col(name), ".", 1)
    tail = F.when(F.length(stem) >= 17, F.substring(stem, -17, 17))
    text = F.concat(F.substring(tail, 1, 10), F.lit(" "), F.substring(tail, 12, 6))
    return F.when(tail.rlike(_STAMP_SHAPE), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HHmmss")))
