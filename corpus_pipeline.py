"""From raw documents to packed training sequences, stage by stage.

Each stage is a function ``(spark, docs, sf_dir) -> DataFrame`` over all that the one before kept.
Its result is written to the shared folder of the cluster and read again, so a lost executor never
costs an earlier stage. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdq.llm.frames import keep_texts
from sparkdq.llm.language import UNKNOWN, has_letter, learn_languages, run_size, text_languages
from sparkdq.llm.packing import pack_documents
from sparkdq.llm.passages import remove_repeated_passages
from sparkdq.llm.simhash import keep_first
from sparkdq.llm.toxicity import learn_toxicity
from sparkdq.session import fresh_path


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in some language; texts that are null or have no letter go.

    Without any ``lang`` to learn from, every text with a letter counts as written in a language.
    """
    model = learn_languages(docs)
    if not model.languages:
        return keep_texts(docs, has_letter)
    return keep_texts(docs, lambda texts: pc.not_equal(text_languages(texts, model), UNKNOWN), size=run_size(model))


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on ``labels`` does not find toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where("toxic is not null")
    labelled = docs.select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id")
    model = learn_toxicity(labelled, learn_languages(docs))
    return keep_texts(docs, lambda texts: pa.array(model.score(texts) < 0.5), size=run_size(model.languages) // 2)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    return keep_first(docs, shingle=4, distance=4)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages that an earlier document has. Documents of which nothing stays go."""
    cut = remove_repeated_passages(docs)
    cut = cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    cut = cut.withColumns({"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")})
    return cut.select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document in pieces, and their places in sequences of 1024 tokens."""
    return pack_documents(docs, Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text())


STAGES = [
    ("language", with_language),
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
