"""Column functions: lenient casts, timestamp parsing, period labels, file-name stamps."""

from stratum.functions.casts import (
    lenient_float,
    lenient_int,
    lenient_double,
    strict_double,
    strict_int,
    strict_long,
    strict_timestamp,
    utc_timestamp,
)
from stratum.functions.money import convert_amount
from stratum.functions.times import (
    day_label,
    duration_seconds,
    file_stamp,
    month_label,
    to_day,
)

__all__ = [
    "convert_amount",
    "lenient_float",
    "lenient_int",
    "lenient_double",
    "strict_double",
    "strict_int",
    "strict_long",
    "strict_timestamp",
    "utc_timestamp",
    "day_label",
    "duration_seconds",
    "file_stamp",
    "month_label",
    "to_day",
]
