"""Pipelines: each module builds one project's raw, typed and reported tables.

Functions named ``*_query(spark, tables_dir)`` read the feed tables stored as
Parquet in ``tables_dir`` (one file per feed, as delivered) and return the
named result, so every report can be run straight from the delivered data.
"""
