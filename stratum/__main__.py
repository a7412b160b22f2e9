"""Run a pipeline from the command line, for example with spark-submit.

    zip -r stratum.zip stratum
    spark-submit --py-files stratum.zip stratum/__main__.py trips-batch \
        --landing s3a://lake/landing/taxi --warehouse s3a://lake/wh
    python -m stratum prices-run --ticks ... --rates ... --state ...

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings (master, spark.checkpoint.dir, ...) are given to spark-submit.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stratum", description="Run a layered data pipeline on Spark.")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("trips-batch", help="trip CSV files -> raw, typed, daily and monthly KPI tables")
    p.add_argument("--landing", required=True)
    p.add_argument("--warehouse", required=True)
    p = sub.add_parser("articles-batch", help="article JSON files -> flat, fact, dimensions and reports")
    p.add_argument("--landing", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--schema-location", default=None, help="keep and reuse the inferred JSON schema here")
    p = sub.add_parser("prices-run", help="one incremental run of the prices job")
    p.add_argument("--ticks", required=True)
    p.add_argument("--rates", required=True)
    p.add_argument("--state", required=True)
    p = sub.add_parser("vendors-run", help="one incremental run of the vendors job")
    p.add_argument("--trips", required=True)
    p.add_argument("--vendors", required=True)
    p.add_argument("--state", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"stratum-{args.job}").getOrCreate()
    if args.job == "trips-batch":
        from stratum.plans import trips

        tables = trips.run_batch(spark, args.landing, args.warehouse)
        result = tables[trips.MONTHLY]
    elif args.job == "articles-batch":
        from stratum.plans import articles

        tables = articles.run_batch(spark, args.landing, args.warehouse, args.schema_location)
        result = tables[articles.DAILY]
    elif args.job == "prices-run":
        from stratum.plans import jobs

        result = jobs.run_prices(spark, args.ticks, args.rates, args.state)
    else:
        from stratum.plans import jobs

        result = jobs.run_vendor_trips(spark, args.trips, args.vendors, args.state)
    print(f"{args.job}: {result.count()} rows in the final table")
    return 0


if __name__ == "__main__":
    sys.exit(main())
