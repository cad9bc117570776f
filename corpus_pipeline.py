"""From raw documents to token ids: reject toxic texts, keep one of each group of
near copies, drop leaked benchmark items, mask secrets, encode.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the
last return the columns of documents. run() writes every stage's result to the
session's shared folder, from where the next one reads it.

A null or empty text, and one too short for a stage to judge, passes every
stage as it is; an empty table stays empty. Rows are told apart by doc_id, so
rows that share one are kept or rejected together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.llm.common import small, stored
from contrail.llm.decontamination import find_leaks
from contrail.llm.jobs import piece_model
from contrail.llm.near_duplicates import near_duplicates
from contrail.llm.pieces import encode_documents
from contrail.llm.secrets import redact_secrets
from contrail.llm.toxicity import fit_toxicity, score_toxicity


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    ids = stored(rejected.select("doc_id").distinct(), "rejected")
    return docs.join(small(ids), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that score 0.5 or more, learned from all labels; none if no text is labelled toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    if docs.join(labels.filter("toxic = 1"), "doc_id", "left_semi").isEmpty():
        return docs
    model = fit_toxicity(docs, labels)
    return _without(docs, score_toxicity(docs, model).filter("score >= 0.5"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of every group that shares 80 % of its five-word shingles.

    Texts without words are no copies of each other.
    """
    return _without(docs, near_duplicates(docs).filter("not kept"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that hold benchmark items; none if there are no items."""
    return _without(docs, find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark; texts without any keep every character."""
    return redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text that is left; a null one is encoded as an empty text."""
    return encode_documents(docs, piece_model()).select("doc_id", "n_tokens", "ids", "round_trip")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
