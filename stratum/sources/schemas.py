"""Declared schemas of the landing feeds, as DDL strings."""

from __future__ import annotations

# Trip CSV as the stream declares it, bound by position (18 fields).
TRIP_STREAM_DDL = (
    "VendorID STRING, tpep_pickup_datetime TIMESTAMP, tpep_dropoff_datetime TIMESTAMP, "
    "passenger_count INT, trip_distance DOUBLE, RatecodeID INT, store_and_fwd_flag STRING, "
    "PULocationID INT, DOLocationID INT, payment_type INT, fare_amount DOUBLE, extra DOUBLE, "
    "mta_tax DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE, improvement_surcharge DOUBLE, "
    "total_amount DOUBLE, congestion_surcharge STRING"
)

# Trip CSV column names in file order; airport_fee only in later files.
TRIP_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]
TRIP_LATE_COLUMNS = ["airport_fee"]

# Vendor change feed (CSV, ';', header).
VENDOR_DDL = (
    "VendorID INT, name STRING, city STRING, email STRING, ownerID INT, "
    "operation STRING, sequenceNum INT"
)

# Exchange-rate feed (CSV, ';', header); event ids exceed 32 bits, so BIGINT.
RATE_DDL = "event_id BIGINT, currency_id INT, currency STRING, value DOUBLE, timestamp TIMESTAMP"

# Price ticks (JSON lines).
TICK_DDL = "event_id INT, stock_id STRING, price DOUBLE, currency STRING, nok_id INT, timestamp TIMESTAMP"


def ddl_fields(ddl: str) -> list[tuple[str, str]]:
    """``[(name, type)]`` of a flat DDL string."""
    out = []
    for part in ddl.split(","):
        name, typ = part.strip().split(" ", 1)
        out.append((name, typ.strip().upper()))
    return out


def ddl_names(ddl: str) -> list[str]:
    return [n for n, _ in ddl_fields(ddl)]
