"""Keep the five article reports current from changed articles alone.

An article counts once for each combination of its flat rows, headlines, authors and
images, so a later delivery of an article changes how often its earlier rows count.  The
stream keeps a small state for each article: digests of its distinct dimension rows, and
its fact rows summed by day and label.  A batch brings back the state of the articles it
holds, and only the difference that they make is added to the reports.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from math import prod

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum import paths
from stratum.functions import day_label
from stratum.plans import articles as A
from stratum.sinks.tables import table_writer
from stratum.streaming.articles import ingest_articles
from stratum.streaming.ingest import batch_folder, read_stream, start

LABELS = ["date", *A.REPORT_COLUMNS]
BASE_DDL = ", ".join(f"{c} STRING" for c in LABELS) + ", rows BIGINT, wc_sum BIGINT, wc_count BIGINT"
DIMENSIONS = {
    "headline": [source for _, source in A.HEADLINE_FIELDS],
    "byline": [source for _, source in A.BYLINE_FIELDS],
    "multimedia": [source for _, source, _ in A.MULTIMEDIA_FIELDS],
}


def _digest(columns: list[str]) -> Column:
    # A hash leaves out nulls, so where they stand is hashed too.
    return F.xxhash64(*(part for c in columns for part in (F.col(c), F.isnull(c))))


def article_rows(flat: DataFrame) -> DataFrame:
    """What the reports need of each flat row: labels, word count, and digests of its dimension rows."""
    words = F.col(f"{A.DOC}word_count_2")
    return flat.select(
        F.col(A.ARTICLE_ID).alias("article_id"),
        day_label(A.iso_instant(F.col(f"{A.DOC}pub_date_2"))).alias("date"),
        *(F.col(f"{A.DOC}{c}_2").alias(c) for c in A.REPORT_COLUMNS),
        F.coalesce(words, F.lit(0)).cast("bigint").alias("words"),
        words.isNotNull().cast("bigint").alias("counted"),
        *(_digest(columns).alias(name) for name, columns in DIMENSIONS.items()),
    )


def _difference(key: tuple, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Add new rows to one article's state; yields what changes in the reports."""
    old = json.loads(state.get[0]) if state.exists else {"dimensions": [[] for _ in DIMENSIONS], "groups": []}
    dimensions = [set(d) for d in old["dimensions"]]
    groups = {tuple(g[0]): g[1] for g in old["groups"]}

    def counted() -> dict[tuple, list[int]]:
        # Rows without an article meet no dimension row.
        weight = 1 if pd.isna(key[0]) else prod(max(len(d), 1) for d in dimensions)
        return {group: [weight * n for n in sums] for group, sums in groups.items()}

    before = counted()
    for chunk in chunks:
        for known, name in zip(dimensions, DIMENSIONS, strict=True):
            known.update(chunk[name].tolist())
        # Most articles have a few rows, for which a frame of chosen columns costs more than the sums.
        for *group, words, with_words in zip(*(chunk[c].tolist() for c in (*LABELS, "words", "counted")), strict=True):
            sums = groups.get(tuple(group), [0, 0, 0])
            groups[tuple(group)] = [sums[0] + 1, sums[1] + words, sums[2] + with_words]
    state.update((json.dumps({"dimensions": [sorted(d) for d in dimensions], "groups": list(groups.items())}),))
    changes = [
        (*group, *(new - old for new, old in zip(sums, before.get(group, [0, 0, 0]), strict=True)))
        for group, sums in counted().items()
    ]
    yield pd.DataFrame(changes, columns=[*LABELS, "rows", "wc_sum", "wc_count"])


def reports(base: DataFrame) -> dict[str, DataFrame]:
    """The five reports from their joined-row counts by day, section, source and document type."""
    day = F.col("date")
    return {
        A.DAILY: A.rollup(base, day, "date"),
        A.MONTHLY: A.rollup(base, F.substring(day, 1, 7), "month"),
        A.BY_SECTION: A.rollup(base, day, "date", "section_name", False),
        A.BY_SOURCE: A.rollup(base, day, "date", "source", False),
        A.BY_TYPE: A.rollup(base, day, "date", "document_type", False),
    }


def keep_reports(
    spark: SparkSession, landing: str, state: str, warehouse: str | None = None, max_files_per_trigger: int | None = None
) -> dict[str, DataFrame]:
    """One run over the article files that arrived: flat table, star tables, five reports; returns them all.

    The flat table grows below ``state`` as in :func:`~stratum.streaming.articles.ingest_articles`,
    whose restarts after schema changes apply.  Fact and dimensions are read from it as they are
    asked for.  Reports are saved after every batch, below ``warehouse`` or as named tables.
    A repeated batch starts from the same sums again, so restarts change nothing.
    """
    flat = ingest_articles(spark, landing, f"{state}/flat", f"{state}/flat_ck", f"{state}/schema", max_files_per_trigger=max_files_per_trigger)
    save, sums = table_writer(warehouse), f"{state}/sums"

    def update(changes: DataFrame, batch_id: int) -> None:
        if batch_id:
            changes = changes.union(changes.sparkSession.read.schema(BASE_DDL).parquet(batch_folder(sums, batch_id - 1)))
        total = changes.groupBy(*LABELS).agg(*(F.sum(c).alias(c) for c in ("rows", "wc_sum", "wc_count")))
        total.where("rows != 0").write.mode("overwrite").parquet(batch_folder(sums, batch_id))
        base = changes.sparkSession.read.schema(BASE_DDL).parquet(batch_folder(sums, batch_id))
        for name, report in reports(base).items():
            save(report, name)

    paths.mkdirs(spark, f"{state}/flat")  # nothing may have arrived yet
    rows = article_rows(read_stream(spark, "parquet", f"{state}/flat", flat.schema).drop("batch"))
    changes = rows.groupBy("article_id").applyInPandasWithState(_difference, BASE_DDL, "state STRING", "update", "NoTimeout")
    start(changes.writeStream.outputMode("update").foreachBatch(update).option("checkpointLocation", f"{state}/reports_ck"))
    batches = sorted(paths.list_dirs(spark, sums), key=lambda d: int(d.split("=")[1]))
    base = spark.read.schema(BASE_DDL).parquet(f"{sums}/{batches[-1]}") if batches else spark.createDataFrame([], BASE_DDL)
    star = {A.FACT: A.fact_articles(flat), A.HEADLINE: A.headline_dim(flat), A.BYLINE: A.byline_dim(flat), A.MULTIMEDIA: A.multimedia_dim(flat)}
    return {A.FLAT: flat, **star, **reports(base)}
