"""Previous/next row per key without putting a whole key in one task.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task, which fails when one key holds a large share of the data.  Here the
order column is cut into buckets of ``width``: the window runs per
``(key, bucket)``, and the first and last row of each bucket look up their
neighbour in a per-bucket summary (one row per non-empty bucket), whose own
window is small.  The summary joins back on ``(key, bucket)``, the same
partitioning the window already produced, so only the summary is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_bucket(order: Column, width: int | None) -> Column:
    """Bucket number of an order column (integer or timestamp) for a bucket width.

    For timestamps the width is in seconds.  ``None`` puts each key in one bucket.
    """
    if width is None:
        return F.lit(0).cast("bigint")
    return F.floor(order / F.lit(width)).cast("bigint")


def with_neighbors(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    carry: Sequence[str],
    width: int | None = None,
    numeric_order: Column | None = None,
) -> DataFrame:
    """Add ``_prev`` and ``_next``: structs of ``order`` and ``carry`` of the
    neighbouring rows of the same key, NULL at either end.

    ``order`` must be unique within a key.  ``numeric_order`` gives the number
    used for bucketing when ``order`` is not numeric (for example
    ``unix_seconds(ts)``).
    """
    num = numeric_order if numeric_order is not None else F.col(order)
    payload = F.struct(*[F.col(c) for c in [order, *carry]])
    w = Window.partitionBy(*keys, "_bkt").orderBy(order)
    inner = (
        df.withColumn("_bkt", order_bucket(num, width))
        .withColumn("_row", payload)
        .withColumn("_prev", F.lag("_row").over(w))
        .withColumn("_next", F.lead("_row").over(w))
    )
    if width is None:
        return inner.drop("_bkt", "_row")
    summary = inner.groupBy(*keys, "_bkt").agg(
        F.min_by("_row", F.col(order)).alias("_bfirst"),
        F.max_by("_row", F.col(order)).alias("_blast"),
    )
    wb = Window.partitionBy(*keys).orderBy("_bkt")
    summary = summary.select(
        *keys,
        "_bkt",
        F.lag("_blast").over(wb).alias("_bprev"),
        F.lead("_bfirst").over(wb).alias("_bnext"),
    )
    # Keys may be NULL (they then form one group, as in a window), so match null-safely.
    summary = summary.select([F.col(k).alias(f"_s_{k}") for k in keys] + ["_bkt", "_bprev", "_bnext"]).withColumnRenamed(
        "_bkt", "_s_bkt"
    )
    cond = F.col("_bkt") == F.col("_s_bkt")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_s_{k}"))
    joined = inner.join(summary, cond, "left").drop("_s_bkt", *[f"_s_{k}" for k in keys])
    return joined.withColumns(
        {
            "_prev": F.coalesce("_prev", "_bprev"),
            "_next": F.coalesce("_next", "_bnext"),
        }
    ).drop("_bkt", "_row", "_bprev", "_bnext")
