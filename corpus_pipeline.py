"""From raw documents to packed training sequences, in five stages.

Each stage gets the documents that the one before it kept, reads other tables from
the same folder, and returns documents again; the last returns packed pieces. Between
stages the documents are written as Parquet, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosemart.llm import mixing, ngram_join, packing, quality, secrets
from dosemart.llm.queries import word_tokenizer
from dosemart.llm.tables import stored
from dosemart.sources.tables import read_table

#: Documents that score less are rejected.
LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a quality model, learned from the labelled ones, does not reject."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality.score_quality(docs, quality.fit(docs, labels))
    return scored.filter(F.col("score") >= LEAST_QUALITY).drop("score")


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its 5-word shingles."""
    return ngram_join.drop_near_copies(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials replaced by the name of their kind."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes each, with their ``position`` in training."""
    return mixing.training_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2048, in training order, and similar
    documents together within a short part of the training."""
    return packing.pack_documents(docs, word_tokenizer(), position="position")


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_distinct),
    ("secret scans", hide_secrets),
    ("mixing sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
