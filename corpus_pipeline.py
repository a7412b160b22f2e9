"""Prepare a training corpus: known languages, no near copies, no personal data, target mix, token ids.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.common import table
from stratum.llm.language import UNKNOWN, identify, train_language_model
from stratum.llm.mixing import mixed_documents
from stratum.llm.near_copies import near_copies
from stratum.llm.pieces import encode_documents
from stratum.llm.privacy import replace_private
from stratum.session import shared_folder

# Below this score no language is likelier than not.
LEAST_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; missing labels are filled in."""
    found = identify(docs, train_language_model(docs), *docs.columns)
    clear = found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    return clear.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    dropped = near_copies(docs).filter("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def without_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Personal data replaced by surrogates."""
    return replace_private(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def target_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out to meet the sources' target weights, in training order."""
    return mixed_documents(docs).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids and their source offsets; the model lies in the folder TOKENIZER_DIR.

    ``docs`` must be read from the files of the mix, whose names and rows are in training order:
    sorting by ``training_order`` gives it back.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    place = F.format_string("%s %012d", F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return encode_documents(docs.withColumn("training_order", place), model, "doc_id", "lang", "source", "training_order")


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_each_group),
    ("private", without_private),
    ("mix", target_mix),
    ("tokens", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next one starts."""
    docs = table(spark, tables_dir, "documents")
    folder = f"{shared_folder(spark)}/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
