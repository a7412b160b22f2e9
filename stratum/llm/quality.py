"""Quality rules whose thresholds follow the data of each language and source.

Each document gets a few shares (symbols, shouting, repeated lines, word length).
Mergeable quantile sketches per language and source describe what is usual there;
a document far above the usual range fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.common import stored, table, words

WINDOW = 8
# For each measure, the least distance from the upper quartile that counts as unusual.
MEASURES = {"symbol_share": 0.05, "shout_share": 0.15, "dup_line_share": 0.2, "mean_word_chars": 4.0}


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source``, word counts and the shares of :data:`MEASURES` of each whole text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        "doc_id",
        "lang",
        "source",
        words(F.col("text")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}!]+", "")).alias("shouts"),
    )
    # Hashes of all windows of consecutive words; most texts repeat none.
    n = F.size("words")
    hashed = split.withColumn(
        "windows",
        F.when(n < WINDOW, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(1), n - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))
        ),
    )
    # Sorted with their places, equal windows are neighbours.
    placed = hashed.withColumn(
        "sorted",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    same = lambda x, k: x["h"] == F.get("sorted", k)["h"]
    repeated = placed.withColumn(
        "places",
        F.sort_array(
            F.transform(
                F.filter("sorted", lambda x, k: F.coalesce(same(x, k - 1), F.lit(False)) | F.coalesce(same(x, k + 1), F.lit(False))),
                lambda x: x["i"],
            )
        ),
    )
    covered = F.aggregate(
        F.transform("places", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get("places", k + 1) - p, F.lit(WINDOW)))),
        F.lit(0),
        lambda total, x: total + x,
    )
    counted = repeated.select(
        "doc_id",
        "lang",
        "source",
        n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        "shouts",
        F.size("lines").alias("n_lines"),
    )
    share = lambda a, b: a / F.greatest(b, F.lit(1))
    return counted.select(
        *counted.columns[:8],
        share(F.col("n_symbols"), F.col("word_chars")).alias("symbol_share"),
        share(F.col("shouts"), F.col("word_chars")).alias("shout_share"),
        (F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(10))).alias("dup_line_share"),
        share(F.col("word_chars"), F.col("n_words")).alias("mean_word_chars"),
    )


def usual_limits(measured: DataFrame, shared_rows: int = 200, reach: float = 3.0) -> DataFrame:
    """Upper limits of each measure per language and source, from quantile sketches.

    A limit lies ``reach`` interquartile ranges above the upper quartile, or further if
    that range is narrow.  It is taken from the source's own sketch and from the merged one
    of the whole language, which counts as much as ``shared_rows`` documents of the source.
    """
    sketches = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)
    )
    sketches = stored(sketches)
    languages = sketches.groupBy("lang").agg(*(F.kll_merge_agg_double(m).alias(f"lang_{m}") for m in MEASURES))

    def limit(measure: str, slack: float):
        def of(sketch: str):
            upper = F.kll_sketch_get_quantile_double(sketch, F.lit(0.75))
            lower = F.kll_sketch_get_quantile_double(sketch, F.lit(0.25))
            return upper + F.greatest(F.lit(slack), reach * (upper - lower))

        n = F.col("n")
        return ((n * of(measure) + shared_rows * of(f"lang_{measure}")) / (n + shared_rows)).alias(f"max_{measure}")

    return (
        sketches.withColumnRenamed("lang", "own_lang")
        .join(languages, F.col("own_lang").eqNullSafe(F.col("lang")))
        .select(
            F.col("own_lang").alias("limit_lang"),
            F.col("source").alias("limit_source"),
            *(limit(m, slack) for m, slack in MEASURES.items()),
        )
    )


def judge_quality(docs: DataFrame, shared_rows: int = 200, reach: float = 3.0) -> DataFrame:
    """Measures of every document with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30% of them in repeated 8-word windows.
    ``kept``: not so, and every measure is within :func:`usual_limits`.

    Null and empty texts have no words and fail.  Null languages and null sources are
    groups of their own.  Repeated rows are judged alike; other columns are ignored.
    """
    measured = stored(text_measures(docs))
    limits = usual_limits(measured, shared_rows, reach)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    usual = F.lit(True)
    for m in MEASURES:
        usual = usual & (F.col(m) <= F.col(f"max_{m}"))
    return (
        measured.join(
            limits, F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source"))
        )
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & usual)
        .drop("limit_lang", "limit_source")
    )


def quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = judge_quality(table(spark, tables_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *MEASURES)
