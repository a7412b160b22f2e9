"""Identify the language of texts with a string kernel.

Two texts are as similar as the share of character n-grams (n = 1 to 3) that occur
in both: a blended-spectrum presence kernel.  Kernel values to a few landmark texts
stand for all training texts (Nyström), and one-versus-rest kernel ridge regression
gives one score per language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.common import by_batch, stored, table

ORDERS = (1, 2, 3)
BUCKETS = 1 << 14
UNKNOWN = "und"
# Texts per matrix product.
ROWS = 64


def presence(texts: list[str]) -> np.ndarray:
    """One row per text: 1 where an n-gram of the lower-cased text hashes to, scaled to unit length."""
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(out, texts, strict=True):
        points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        gram = np.zeros(len(points), np.uint32)
        for order in range(max(ORDERS)):
            gram = (gram[: len(points) - order] * np.uint32(0x01000193)) ^ points[order:]
            if order + 1 in ORDERS:
                row[(gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - 14)] = 1
        row /= max(1.0, float(np.sqrt(np.count_nonzero(row))))
    return out


@dataclass
class LanguageModel:
    """Languages, presence rows of the landmarks, and each landmark's weight per language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """One-versus-rest scores, texts by languages, as batched matrix products."""
        out = np.empty((len(texts), len(self.languages)))
        for first in range(0, len(texts), ROWS):
            kernel = presence(texts[first : first + ROWS]) @ self.landmarks.T
            out[first : first + ROWS] = kernel @ self.weights
        return out


def fit(texts: list[str], languages: list[str], n_landmarks: int = 64, ridge: float = 1e-3) -> LanguageModel:
    """Kernel ridge regression in the space of the landmarks, which are spread over the languages."""
    names = sorted(set(languages))
    rows = presence(texts)
    labels = np.array([names.index(x) for x in languages])
    # Every k-th text of the texts sorted by language.
    order = np.argsort(labels, kind="stable")
    chosen = order[np.unique(np.linspace(0, len(order) - 1, min(n_landmarks, len(order))).astype(int))]
    landmarks = rows[chosen]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    features = (rows @ landmarks.T).astype(float) @ root
    target = np.where(labels[:, None] == np.arange(len(names)), 1.0, -1.0)
    # Each language counts the same, however many texts it has.
    balance = 1 / np.bincount(labels)[labels][:, None]
    inner = features.T @ (features * balance) + ridge * np.eye(features.shape[1])
    solved = np.linalg.solve(inner, features.T @ (target * balance))
    return LanguageModel(names, landmarks, (root @ solved).astype(np.float32))


def sample_labelled(docs: DataFrame, per_language: int) -> DataFrame:
    """At most ``per_language`` texts of each language, chosen by a hash of doc_id."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id")
    chosen = (
        docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select("doc_id", "lang")
        .withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") <= per_language)
    )
    # Stored, so that Spark knows how few ids these are and leaves the texts where they lie.
    return docs.join(stored(chosen.select("doc_id").distinct()), "doc_id", "left_semi").select("text", "lang")


def train_language_model(docs: DataFrame, per_language: int = 300) -> LanguageModel | None:
    """Fit on a bounded sample, ``per_language`` texts of each value of ``lang``; None without any."""
    rows = [r for r in sample_labelled(docs, per_language).collect() if r.lang is not None and r.text]
    rows.sort(key=lambda r: (r.lang, r.text))
    return fit([r.text for r in rows], [r.lang for r in rows]) if rows else None


def identify(docs: DataFrame, model: LanguageModel | None, *keep: str) -> DataFrame:
    """``keep`` columns, ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    Null texts, texts without a letter, and all texts if there is no model, are
    :data:`UNKNOWN` with score 0.  Ties go to the first language in code-point order.
    Nothing but the text decides, so repeated rows get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(  # its size is fixed by n_landmarks
        model and (model.languages, model.landmarks, model.weights)
    )

    def predict(texts: list[str | None]) -> dict:
        fitted = shared.value and LanguageModel(*shared.value)
        known = [i for i, x in enumerate(texts) if fitted and x and any(map(str.isalpha, x))]
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if known:
            found = fitted.scores([texts[i] for i in known])
            best = found.argmax(1)
            for i, k in zip(known, best, strict=True):
                names[i] = fitted.languages[k]
            scores[known] = 1 / (1 + np.exp(-3 * found[np.arange(len(best)), best]))
        return {"lang_pred": names, "score": scores}

    return by_batch(docs, predict, "lang_pred string, score double", ["text"], keep)


def held_out(share: int) -> Column:
    """Whether a document is kept from training: one in ``share``, by a checksum of doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % share == 0, F.lit(False))


def language_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of them."""
    docs = table(spark, tables_dir, "documents")
    model = train_language_model(docs.filter(~held_out(5)))
    found = identify(docs.select("doc_id", "text"), model, "doc_id")
    return found.select("doc_id", held_out(5).alias("held_out"), "lang_pred", "score")
