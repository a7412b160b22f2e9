"""Mix document sources to target weights along a time-varying curriculum.

Every source has a weight schedule over the training run.  The integral of the
schedule is the source's share of all words; the inverse of its cumulative
demand tells when each of its documents is due.  Documents are taken in a fixed
pseudo-random order, whole passes first, and sorted by their due position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.common import WORD, stored, table

# Prefix sums run in two levels, so that one large source spreads over so many tasks.
ORDER_BITS = 12
PLAN_COLUMNS = ["size", "source_size", "target", "taken"]


def _cycled(values: Sequence[float], index: Column) -> Column:
    return F.get(F.array(*(F.lit(float(v)) for v in values)), F.pmod(index, F.lit(len(values))).cast("int"))


def source_targets(sizes: DataFrame, weights: Sequence[float], tilts: Sequence[float], most: float) -> DataFrame:
    """One row per source: its size, target words and schedule tilt.

    ``sizes`` has ``source_key, source, words``.  Sources in code-point order, null
    last, take the weights in turn.  A target stops at ``most`` times the source's
    size; what is left over goes to the other sources by weight until all fit.
    """
    everything = Window.partitionBy()
    fill = Window.orderBy("_ratio", "source_key")
    ranked = sizes.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = ranked.select(
        "source_key",
        F.col("words").alias("source_size"),
        _cycled(weights, F.col("_rank")).alias("_weight"),
        _cycled(tilts, F.col("_rank")).alias("tilt"),
        (F.lit(float(most)) * F.col("words")).alias("_most"),
        F.sum("words").over(everything).cast("double").alias("_all"),
    ).withColumn("_ratio", F.col("_most") / F.col("_weight"))
    # Filled from the smallest capacity per weight: "_level" is the words per unit of
    # weight that remain if all smaller ones are full.
    filled = ranked.withColumn(
        "_level",
        (F.col("_all") - F.sum("_most").over(fill.rowsBetween(Window.unboundedPreceding, 0)) + F.col("_most"))
        / F.sum("_weight").over(fill.rowsBetween(0, Window.unboundedFollowing)),
    ).withColumn("_full", F.col("_ratio") <= F.col("_level"))
    level = F.max(F.when(~F.col("_full"), F.col("_level"))).over(everything)
    return filled.select(
        "source_key",
        "source_size",
        "tilt",
        F.when(F.col("_full"), F.col("_most")).otherwise(level * F.col("_weight")).alias("target"),
    )


def mix_plan(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    tilts: Sequence[float] = (-0.5, 0.0, 0.5),
    most: float = 3,
    seed: int = 20,
) -> DataFrame:
    """``docs`` with how many words of each document the mix takes, and when.

    Adds ``size`` (words of the text), ``source_size``, ``target`` (both of the
    source), ``taken`` (words, repeats counted) and ``tilt`` and ``_start`` for
    :func:`mixed_documents`; a column of such a name is replaced.  Whole passes over
    a source come first; the last pass takes documents in a pseudo-random order, and
    the one that reaches the target counts only up to it.  ``tilts`` between -1 and 1
    make a source's weight rise (negative) or fall over the run.

    Null and empty texts have size 0 and are never taken.  Null sources form one
    source.  The order depends only on doc_id, text and seed, so reruns agree;
    repeated rows count as documents of their own.  An empty table gives an empty one.
    """
    docs = docs.drop(*PLAN_COLUMNS, "tilt", "source_key", "_order", "_slice", "_before", "_start")
    order = F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"), "text")
    sized = docs.select(
        "*",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.when(F.col("source").isNull(), "null").otherwise(F.concat(F.lit("="), F.col("source"))).alias("source_key"),
        order.alias("_order"),
        F.shiftrightunsigned(order, 64 - ORDER_BITS).alias("_slice"),
    )
    return _planned(sized, weights, tilts, most)


def _planned(sized: DataFrame, weights, tilts, most) -> DataFrame:
    slices = stored(
        sized.groupBy("source_key", "_slice").agg(F.first("source").alias("source"), F.sum("size").alias("words"))
    )
    sizes = slices.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("words").alias("words"))
    earlier = Window.partitionBy("source_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = slices.select(
        "source_key", "_slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("_before")
    ).join(source_targets(sizes, weights, tilts, most), "source_key")
    inside = Window.partitionBy("source_key", "_slice").orderBy("_order", "size")
    start = F.col("_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    wanted = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0)
    rest = wanted - passes * F.col("source_size")
    return (
        sized.join(before, ["source_key", "_slice"])
        .withColumn("_start", start)
        .withColumn(
            "taken",
            (passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_start")))).cast("long"),
        )
        .drop("_before", "_slice", "_order", "source_key")
    )


def due_position(done: Column, tilt: Column) -> Column:
    """When a source has delivered the share ``done`` of its target: 0 is the start of training, 1 its end.

    Its weight at time t is proportional to 1 + tilt * (1 - 2t), so the delivered share is
    (1 + tilt) * t - tilt * t^2; this is the inverse.
    """
    return 2 * done / ((1 + tilt) + F.sqrt(F.greatest(F.lit(0.0), (1 + tilt) * (1 + tilt) - 4 * tilt * done)))


def mix_schedule(docs: DataFrame, **options) -> DataFrame:
    """The plan of :func:`mix_plan` in training order, one row per row of ``docs``.

    Adds ``position`` (0 to 1), when the document is due for the first time; documents
    that are never taken have none and come last.  ``text`` is left out.
    """
    planned = mix_plan(docs, **options)
    done = F.col("_start") / F.greatest(F.col("target"), F.lit(1.0))
    due = F.when(F.col("taken") > 0, due_position(F.least(done, F.lit(1.0)), F.col("tilt")))
    kept = [F.col(f"`{c}`") for c in planned.columns if c not in ("text", "tilt", "_start", "position")]
    # Stored, as finding the ranges reads it once more; doc_id spreads the documents without a position.
    order = [F.col("position").asc_nulls_last(), F.col("doc_id")]
    return stored(planned.select(*kept, due.alias("position"))).repartitionByRange(*order).sortWithinPartitions(*order)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed training set: whole documents, repeated as planned, in training order.

    Takes the options of :func:`mix_plan`.  Adds ``position`` (0 to 1) to the columns of
    ``docs``.  The document that reaches a target is kept whole if at least half of it is due.
    """
    planned = mix_plan(docs, **options)
    copies = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    done = (F.col("_start") + F.col("_pass") * F.col("source_size")) / F.greatest(F.col("target"), F.lit(1.0))
    return (
        planned.filter((F.col("size") > 0) & (copies > 0))
        .withColumn("_pass", F.explode(F.sequence(F.lit(0), copies - 1)))
        .withColumn("position", due_position(F.least(done, F.lit(1.0)), F.col("tilt")))
        .select(*(F.col(f"`{c}`") for c in docs.columns if c != "position"), "position")
        .repartitionByRange("position")
        .sortWithinPartitions("position")
    )


def mix_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document the mix takes, and when it is due, in training order."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_schedule(docs).select("doc_id", *PLAN_COLUMNS, "position")
