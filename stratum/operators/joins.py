"""Joins: interval join against versioned rows, keyed dimension joins, and the
weighted form of a fan-out star aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.casts import whole_number


def version_seconds(versions: DataFrame, start: str = "__START_AT", end: str = "__END_AT", most: int = 86400) -> int:
    """How long a version with an end lasts on average, in whole seconds from 1 to ``most``.

    In time buckets of this width a row meets a few versions, however closely they follow each
    other, and a version touches about two buckets.
    """
    lasts = F.unix_seconds(end) - F.unix_seconds(start)
    mean = versions.agg(F.avg(lasts)).first()[0]
    return most if mean is None else max(1, min(most, int(mean)))


def interval_join(
    left: DataFrame,
    versions: DataFrame,
    left_key: str,
    right_key: str,
    time_col: str,
    start: str = "__START_AT",
    end: str = "__END_AT",
    bounds: str = "closed",
    bucket_seconds: int = 86400,
) -> DataFrame:
    """Left outer join of rows to the versions valid at their time.

    ``bounds="closed"``: ``start <= t AND end >= t``; a version with NULL end
    never matches and a row on a shared boundary meets both versions.
    ``bounds="half_open"``: ``start <= t AND (t < end OR end IS NULL)``, so a
    row meets at most one version of a key.

    Equal keys alone would compare every row with every version of its key and
    put a popular key in one task.  Instead each version is repeated once per
    time bucket it touches and the join key is ``(key, bucket)``: a row lies in
    exactly one bucket, so no match is duplicated, and a popular key spreads
    over its buckets.  The exploded side grows with versions and the time they
    cover, not with the rows; Spark broadcasts it below its size limit, else both
    sides shuffle on ``(key, bucket)``.  Half-open versions are not repeated at
    all (see :func:`asof_join`).
    """
    if bounds not in ("closed", "half_open"):
        raise ValueError(f"bounds must be 'closed' or 'half_open', not {bounds!r}")
    if bounds == "half_open":
        return asof_join(left, versions, left_key, right_key, time_col, start, end, bucket_seconds)
    width = F.lit(bucket_seconds)
    t = F.col(time_col)
    lb = left.withColumn("_ib", F.floor(F.unix_seconds(t) / width))
    s_b = F.floor(F.unix_seconds(F.col(start)) / width)
    e_b = F.floor(F.unix_seconds(F.col(end)) / width)
    ver = versions.where(F.col(end).isNotNull() & F.col(right_key).isNotNull() & F.col(start).isNotNull())
    ver = ver.withColumn("_ib", F.explode(F.sequence(s_b, F.greatest(s_b, e_b)))).withColumnRenamed(
        right_key, "_ik"
    )
    cond = (F.col(left_key) == F.col("_ik")) & (lb["_ib"] == ver["_ib"]) & (F.col(start) <= t) & (F.col(end) >= t)
    out = lb.join(ver, cond, "left")
    return out.drop(lb["_ib"]).drop(ver["_ib"]).drop("_ik")


def asof_join(
    left: DataFrame,
    versions: DataFrame,
    left_key: str,
    right_key: str,
    time_col: str,
    start: str = "__START_AT",
    end: str = "__END_AT",
    bucket_seconds: int = 86400,
) -> DataFrame:
    """Left outer join of each row to the version of its key that holds at its time.

    The versions of a key must not overlap; one holds from ``start`` until before ``end``, or for
    good without an end.  Rows and versions are cut into time buckets, so a popular key spreads
    over tasks.  Every bucket that holds rows gets the version still open from earlier
    buckets, carried forward over a summary of one row per key and bucket.  So each bucket
    costs one row, however long a version lasts and however far off a date is.
    """
    bucket = lambda t: F.floor(F.unix_seconds(F.col(t)) / F.lit(bucket_seconds)).alias("_ib")
    payload = [c for c in versions.columns if c != right_key]
    known = versions.where(F.col(right_key).isNotNull() & F.col(start).isNotNull()).select(
        F.col(right_key).alias("_ik"), bucket(start), F.struct(*payload).alias("_v")
    )
    rows = left.select("*", bucket(time_col))
    used = rows.where(F.col(left_key).isNotNull() & F.col("_ib").isNotNull()).select(
        F.col(left_key).alias("_ik"), "_ib", F.lit(None).cast(known.schema["_v"].dataType).alias("_v")
    )
    # Of versions with one start, the one that lasts longest.
    order = F.struct(F.col(f"_v.{start}"), F.col(f"_v.{end}").isNull(), F.col(f"_v.{end}"))
    last = known.union(used.distinct()).groupBy("_ik", "_ib").agg(F.max_by("_v", order).alias("_v"))
    earlier = Window.partitionBy("_ik").orderBy("_ib").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("_ik", "_ib", F.last("_v", ignorenulls=True).over(earlier).alias("_v"))
    open_ = F.col(f"_v.{end}").isNull() | (F.unix_seconds(F.col(f"_v.{end}")) > F.col("_ib") * bucket_seconds)
    held = known.union(carried.where(F.col("_v").isNotNull() & open_)).select("_ik", F.col("_ib").alias("_vb"), "_v.*")
    t = F.col(time_col)
    valid = (F.col(start) <= t) & (F.col(end).isNull() | (t < F.col(end)))
    met = (F.col(left_key) == F.col("_ik")) & (F.col("_ib") == F.col("_vb")) & valid
    return rows.join(held, met, "left").drop("_ib", "_ik", "_vb")


def keyed_left_join(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    key_as_int: bool = False,
) -> DataFrame:
    """Left join on one key; with ``key_as_int`` the fact's text key is read as a
    whole number first (``'12'`` and ``'12.0'`` both meet 12; ``'12.5'`` and other
    text meet nothing).

    The fact keeps its own key column.  Spark broadcasts a dimension below its
    size limit; otherwise both sides shuffle and adaptive execution splits
    skewed keys.
    """
    k = whole_number(F.col(fact_key)) if key_as_int else F.col(fact_key)
    f = facts.withColumn("_jk", k)
    d = dim.withColumnRenamed(dim_key, "_dk")
    return f.join(d, F.col("_jk") == F.col("_dk"), "left").drop("_jk", "_dk")


def star_join(fact: DataFrame, key: str, dims: Sequence[DataFrame]) -> DataFrame:
    """The fact left-joined to each dimension on ``key`` in turn (rows multiply).

    Use this when the joined rows themselves are wanted; for counts and
    averages over them, :func:`weighted_star_aggregate` gives the same numbers
    without building the product.
    """
    out = fact
    for d in dims:
        out = out.join(d, key, "left")
    return out


def fanout_weights(fact_key: str, dims: Sequence[DataFrame]) -> DataFrame:
    """Per key, the product of row counts over ``dims`` (a missing key counts 1).

    A fact row left-joined to each dimension in turn becomes ``weight`` rows,
    so ``count(*)`` and ``avg(x)`` over the joined rows equal ``sum(weight)``
    and ``sum(weight * x) / sum(weight where x is not null)``.  The dimensions
    are unioned and counted in one aggregation, so the product of the joins is
    never built (eager aggregation, Yan and Larson, VLDB 1995).
    """
    tagged = [
        d.where(F.col(fact_key).isNotNull()).select(fact_key, F.lit(i).alias("_d")) for i, d in enumerate(dims)
    ]
    allrows = tagged[0]
    for t in tagged[1:]:
        allrows = allrows.unionByName(t)
    counts = allrows.groupBy(fact_key).agg(
        *[F.sum(F.when(F.col("_d") == i, 1).otherwise(0)).alias(f"_c{i}") for i in range(len(dims))]
    )
    weight: Column = F.lit(1).cast("bigint")
    for i in range(len(dims)):
        weight = weight * F.greatest(F.col(f"_c{i}"), F.lit(1))
    return counts.select(fact_key, weight.alias("weight"))


def weighted_star_aggregate(
    facts: DataFrame,
    fact_key: str,
    dims: Sequence[DataFrame],
    group_by: Mapping[str, Column],
    count_name: str,
    avg_of: str | None = None,
    avg_name: str | None = None,
) -> DataFrame:
    """``count(*)`` (and optionally ``avg(avg_of)``) per group over the fact
    left-joined to every dimension on ``fact_key``, computed from weights.

    ``group_by`` maps output names to grouping expressions over the fact.  The
    fact is first reduced to one row per (key, group) with its row count and
    the sum and count of ``avg_of`` (combined map-side); only those rows meet
    the one-row-per-key weights, and the groups are summed with the weights.
    Nothing multiplies, and the join input is the number of keys per group,
    not the number of fact rows.
    """
    x = F.col(avg_of).cast("double") if avg_of is not None else F.lit(None).cast("double")
    pre = facts.groupBy(F.col(fact_key), *[c.alias(n) for n, c in group_by.items()]).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(x).alias("_sx"), F.count(x).alias("_cx")
    )
    w = fanout_weights(fact_key, dims)
    joined = pre.join(w, fact_key, "left").withColumn("weight", F.coalesce("weight", F.lit(1).cast("bigint")))
    aggs = [F.sum(F.col("_n") * F.col("weight")).cast("bigint").alias(count_name)]
    if avg_of is not None:
        aggs.append(
            (F.sum(F.col("_sx") * F.col("weight")) / F.sum(F.col("_cx") * F.col("weight"))).alias(
                avg_name or f"avg_{avg_of}"
            )
        )
    return joined.groupBy(*group_by.keys()).agg(*aggs)
