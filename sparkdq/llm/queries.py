"""The operators of this package applied to a folder of tables, each ``(spark, source)``.

``source`` holds ``documents.parquet`` (doc_id, text, lang, source, n_chars) and the other tables
that a query names. Every query works on all rows and whole texts.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .divergence import source_divergences
from .frames import likely_in
from .language import identify_languages, learn_languages
from .packing import pack_documents
from .passages import remove_repeated_passages
from .quality import judge_quality, learn_ratio
from .sentencepieces import encode_pieces
from .simhash import near_duplicates
from .token_counts import count_tokens
from .top_k import top_k
from .toxicity import learn_toxicity, score_toxicity
from .windows import pack_windows

BLANKS = "[\\x20\\x09-\\x0D]+"


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near duplicates."""
    found = near_duplicates(_documents(spark, source, "doc_id", "text"), shingle=4, distance=4)
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def texts_without_repeats(spark: SparkSession, source: str) -> DataFrame:
    """What each document loses to passages of 13 words that a smaller id has, and a digest."""
    cut = remove_repeated_passages(_documents(spark, source, "doc_id", "text"), width=13)
    kept = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), BLANKS, " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def packed_documents(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Every document's tokens in pieces of at most 1024, packed into as few sequences as can be.

    Instead of the token ids there is their checksum, ``ids_crc32``. ``tokenizers`` is the folder
    of tokenizer files, by default what TOKENIZER_DIR names.
    """
    tokenizer = _file(tokenizers, "byte_bpe_50k.json").read_text()
    packed = pack_documents(_documents(spark, source, "doc_id", "text"), tokenizer)
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select("doc_id", "piece", "start", "length", checksum, "sequence_id", "offset")


def documents_in_windows(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Every document's tokens in pieces that fill windows of 4096, with a checksum of each piece."""
    tokenizer = _file(tokenizers, "word_bpe_49k.json").read_text()
    packed = pack_windows(_documents(spark, source, "doc_id", "text"), tokenizer)
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select("doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset")


def vocabulary_divergences(spark: SparkSession, source: str) -> DataFrame:
    """How far each source's words are from those of the other sources of its language."""
    return source_divergences(_documents(spark, source, "text", "lang", "source"))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of every document, learnt from three quarters of those with a label."""
    docs = _documents(spark, source, "doc_id", "text", "lang")
    held_out = _fold("doc_id", 4) == 2
    model = learn_languages(docs.where(~held_out))
    found = identify_languages(docs, model)
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "spans"
    )


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """How toxic every document is, learnt from four fifths of those with a label."""
    docs = _documents(spark, source, "doc_id", "text", "lang")
    held_out = _fold("doc_id", 5) == 0
    model = learn_toxicity(_labelled(spark, docs.where(~held_out), source), learn_languages(docs.where(~held_out)))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", predicted)


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Which documents pass the quality rules; those with a good quality label are the target."""
    docs = _documents(spark, source, "doc_id", "text")
    trusted = spark.read.parquet(f"{source}/labels.parquet").where("quality = 1").select("doc_id")
    return judge_quality(docs, learn_ratio(docs, trusted))


def _fold(key: str, count: int) -> Column:
    return F.crc32(F.col(key).cast("string").cast("binary")) % count


def _labelled(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The documents with a label, and ``toxic``.

    They are dealt by id, which mixes what each task learns from and also serves the join, so a text
    is moved once, and hardly any text without a label.
    """
    labels = spark.read.parquet(f"{source}/labels.parquet").select("doc_id", "toxic").where("toxic is not null")
    return likely_in(docs, labels, "doc_id").repartition("doc_id").join(labels, "doc_id")


def encoded_documents(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to.

    ``n_bytes`` is where the span of the last piece ends in the original text.
    """
    model = _file(tokenizers, "piece_bpe_32k.model").read_bytes()
    pieces = encode_pieces(_documents(spark, source, "doc_id", "text"), model)
    return pieces.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).alias("n_bytes"),
    )


def token_counts(spark: SparkSession, source: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document under a unigram vocabulary."""
    model = _file(tokenizers, "piece_bpe_32k.model").read_bytes()
    return count_tokens(_documents(spark, source, "doc_id", "text"), model)


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """The ten rows of ``embeddings`` nearest to every hundredth, by exact inner product.

    Components become ``floor(1024 * x)``. Vectors with a null or non-finite component, or one
    beyond the range of a long, take no part.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).try_cast("long"))
    finite = F.forall("embedding", lambda x: ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = spark.read.parquet(f"{source}/embeddings.parquet").where(finite)
    rows = rows.select(F.col("vec_id").cast("long").alias("id"), whole.alias("vector"))
    found = top_k(rows.where("id % 100 = 0"), rows, 10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def _file(tokenizers: str | None, name: str) -> Path:
    return Path(tokenizers or os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{source}/documents.parquet").select(*columns)
