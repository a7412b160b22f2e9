"""stratum: layered (raw -> typed -> reported) data pipelines on Apache Spark.

The library turns landing files (CSV, JSON lines, plain text) into raw, typed
and reported tables.  It covers batch and incremental ingest, schema drift,
nested JSON flattening, data-quality rules, change-data capture into type 1
and type 2 tables, interval joins against versioned dimensions, KPI reports
and single-file exports.  Everything is expressed with the DataFrame API and
Structured Streaming so Catalyst plans it and the cluster runs it.
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans"]
