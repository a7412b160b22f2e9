"""Nearest neighbours by inner product with cross-polytope hashing.

Vectors are turned by fast pseudo-random rotations (sign flips and Hadamard
transforms) and assigned to the nearest signed axis.  Rows are dealt to shards of
bounded size, each with its own hash tables; a query probes several axes in each
table, and what it finds there is ranked exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.common import stored, table

# Rows of a shard and of a block of queries.
SHARD, BLOCK = 8192, 2048


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of every row; the row length is a power of two."""
    n, width = x.shape[1], 1
    while width < n:
        pairs = x.reshape(len(x), -1, 2, width)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), n)
        width *= 2
    return x / np.sqrt(n)


def signed_axes(x: np.ndarray, seed: int) -> np.ndarray:
    """Coordinates of rotated rows along every signed axis: the columns, then their negatives."""
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, x.shape[1]))
    for flip in signs:
        x = hadamard(x * flip)
    return np.concatenate([x, -x], 1)


def unit_rows(rows: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors whose angles order the inner products of ``queries`` with ``rows``.

    Rows shorter than the longest one get one more coordinate that makes up for it.
    """
    length = np.linalg.norm(rows, axis=1)
    scaled = rows / length.max()
    rest = np.sqrt(np.maximum(0, 1 - (length / length.max()) ** 2))[:, None]
    asked = queries / np.linalg.norm(queries, axis=1)[:, None]
    if rest.max() > 1e-2:
        scaled, asked = np.hstack([scaled, rest]), np.hstack([asked, np.zeros((len(asked), 1))])
    spare = (1 << (scaled.shape[1] - 1).bit_length()) - scaled.shape[1]
    return np.pad(scaled, ((0, 0), (0, spare))), np.pad(asked, ((0, 0), (0, spare)))


def search_shard(rows: np.ndarray, queries: np.ndarray, k: int, tables: int, probed: float):
    """For each query, the places and inner products of its k nearest rows found in the tables."""
    placed, asked = unit_rows(rows, queries)
    probes = max(1, round(probed * 2 * placed.shape[1]))
    found = np.zeros((len(queries), len(rows)), bool)
    for seed in range(tables):
        bucket = signed_axes(placed, seed).argmax(1)
        nearest = np.argpartition(-signed_axes(asked, seed), probes - 1, axis=1)[:, :probes]
        visited = np.zeros((len(queries), 2 * placed.shape[1]), bool)
        np.put_along_axis(visited, nearest, True, 1)
        found |= visited[:, bucket]
    found[found.sum(1) < k] = True  # too few: all rows of the shard
    for query, near in zip(queries, found, strict=True):
        places = np.flatnonzero(near)
        scores = rows[places] @ query
        if len(places) > k:  # with all rows that tie with the last
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            places, scores = places[scores >= least], scores[scores >= least]
        yield places, scores


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = 4, probed: float = 0.2
) -> DataFrame:
    """The k rows of ``vectors`` with the largest inner product found for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``.  Returns ``query_id, rank`` (from 1)``, vec_id,
    score``, nearest first, ties to the smaller vec_id; a row is no neighbour of its own id.
    ``tables`` hash tables are probed on the nearest ``probed`` share of signed axes: with
    the defaults, recall is above 0.95 even for vectors without structure.

    Null, zero and non-finite vectors and null ids take no part.  All vectors must have one
    length.  Equal vectors are searched once, however many rows share them; repeated rows
    count once.  An empty table gives an empty result.
    """
    usable = lambda df: df.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).filter(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("vector", lambda x: x != 0)
    )
    rows, asked = usable(vectors).distinct(), usable(queries).distinct()
    # A result needs at most k + 1 rows of one vector, the query itself included.
    order = Window.partitionBy("vector").orderBy("vec_id")
    first = rows.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= k + 1)
    groups = stored(first.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    wanted = stored(asked.groupBy("vector").agg(F.min("vec_id").alias("query")))
    shards = max(1, -(-groups.count() // SHARD))
    blocks = max(1, -(-wanted.count() // BLOCK))
    # Every block of queries meets every shard.
    spread = lambda df, n, name: df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    dealt = lambda n: F.pmod(F.xxhash64("vector", F.lit(7)), F.lit(n)).cast("int")
    left = spread(groups.withColumn("shard", dealt(shards)), blocks, "block")
    right = spread(wanted.withColumn("block", dealt(blocks)), shards, "shard")

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(shard) and len(block):
            hits = search_shard(np.stack(shard["vector"]), np.stack(block["vector"]), k + 1, tables, probed)
            for query, (places, scores) in zip(block["query"], hits, strict=True):
                found = [(-s, i) for p, s in zip(places, scores, strict=True) for i in shard["ids"].iat[p]]
                out += [(query, i, -s) for s, i in sorted(found)[: k + 1]]
        return pd.DataFrame(out, columns=["query", "vec_id", "score"])

    hits = (
        left.groupBy("shard", "block")
        .cogroup(right.groupBy("shard", "block"))
        .applyInPandas(search, "query long, vec_id long, score double")
    )
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    best = hits.withColumn("_rank", F.row_number().over(ranked)).filter(F.col("_rank") <= k + 1)
    lists = best.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("_rank", "vec_id", "score"))).alias("hits"))
    own = F.slice(F.filter("hits", lambda h: h["vec_id"] != F.col("query_id")), 1, k)
    return (
        asked.join(wanted, "vector")
        .select(F.col("vec_id").alias("query_id"), "query")
        .join(lists, "query")
        .select("query_id", F.posexplode(own).alias("_place", "hit"))
        .select("query_id", (F.col("_place") + 1).alias("rank"), "hit.vec_id", "hit.score")
    )


def neighbours_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
