"""The text operators as jobs over a folder of `<table>.parquet` files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.decontamination import find_leaks
from contrail.llm.fingerprints import edit_fingerprints
from contrail.llm.language import identify_languages, learn_languages
from contrail.llm.language_model import fit_language_model, score_texts
from contrail.llm.near_duplicates import near_duplicates
from contrail.llm.personal_data import personal_data_by_document
from contrail.llm.pieces import encoding_digests
from contrail.llm.secrets import secrets_by_document
from contrail.llm.sharding import balanced_shards
from contrail.llm.toxicity import fit_toxicity, score_toxicity


def _read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models do not learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item's words in runs."""
    return find_leaks(_read(spark, sf_dir, "documents"), _read(spark, sf_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 85 % or more."""
    return near_duplicates(_read(spark, sf_dir, "documents"), width=3, percent=85)


def piece_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of their decoding."""
    return encoding_digests(_read(spark, sf_dir, "documents"), piece_model())


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = _read(spark, sf_dir, "documents")
    model = fit_toxicity(docs, _read(spark, sf_dir, "labels").filter(~held_out(5, 0)))
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of its mixture with the next one."""
    return edit_fingerprints(_read(spark, sf_dir, "documents"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    docs = _read(spark, sf_dir, "documents")
    scores = score_texts(docs, fit_language_model(docs.filter(~held_out(10, 0))))
    return scores.withColumn("held_out", held_out(10, 0))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers."""
    return personal_data_by_document(_read(spark, sf_dir, "documents"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document holds credentials, keys and random-looking strings."""
    return secrets_by_document(_read(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of three quarters of them."""
    docs = _read(spark, sf_dir, "documents")
    found = identify_languages(docs, learn_languages(docs.filter(~held_out(4, 2))))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in eight contiguous shards of nearly equal bytes."""
    return balanced_shards(_read(spark, sf_dir, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
