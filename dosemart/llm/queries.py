"""Queries over stored tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosemart.llm import (chat_format, collocations, mixing, neighbours, ngram_join, packing, prefix_trie,
                          quality, secrets, shards, topk, toxicity, warc)
from dosemart.llm.tables import stored
from dosemart.session import fresh_work_dir
from dosemart.sources.tables import read_table


def _held_out(part: int, of: int):
    """Whether the id's checksum leaves it for tests; a null id is never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of == part, F.lit(False))


def _scored(docs: DataFrame, held_out, least: float) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), "score",
                       (F.col("score") >= least).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, by a lexicon learned from two thirds of the labels."""
    docs, held_out = read_table(spark, tables_dir, "documents"), _held_out(1, 3)
    labels = read_table(spark, tables_dir, "labels").filter(~held_out)
    lexicon = toxicity.learn_lexicon(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    return _scored(toxicity.score_toxicity(docs.select("doc_id", "text"), lexicon), held_out, 0.7)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good every document is, by a model learned from four fifths of the labels."""
    docs, held_out = read_table(spark, tables_dir, "documents"), _held_out(0, 5)
    labels = read_table(spark, tables_dir, "labels").filter(~held_out)
    model = quality.fit(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return _scored(quality.score_quality(docs.select("doc_id", "text"), model), held_out, 0.3)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back: size and digest of its payload."""
    path = fresh_work_dir(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 8 with near equal bytes."""
    docs = shards.assign_shards(read_table(spark, tables_dir, "documents"), 8)
    return docs.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of 150 % of all words takes of each document, in training order."""
    return mixing.curriculum(read_table(spark, tables_dir, "documents"))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share 90 % of their 3-word shingles."""
    return ngram_join.linked_components(read_table(spark, tables_dir, "documents"), 3, (90, 100))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every secret in every document: counts by pattern, a digest of those, and all spans."""
    found = secrets.scan_secrets(read_table(spark, tables_dir, "documents"))
    patterns = secrets.KINDS[:3]
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in patterns]
    return found.select("doc_id", *counts,
                        F.sha2(listed(of_kind(*patterns)), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def word_tokenizer() -> str:
    """The tokenizer file that packing uses, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens, with a checksum of their ids."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth, by graph search."""
    return neighbours.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def best_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector, components in 64ths."""
    return topk.highest_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def shared_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct opening of ``turns``, with a digest of the conversations that end there."""
    found = stored(prefix_trie.sequences(turns, conversations), "sequences")
    nodes = prefix_trie.prefix_trie(found).join(prefix_trie.member_digests(found), "sequence", "left")
    return nodes.drop("sequence").withColumn(
        "ends_sha256", F.coalesce("ids_sha256", F.sha2(F.lit(""), 256))).drop("ids_sha256")


def formatted_chats(events: DataFrame) -> DataFrame:
    """What a reader of the formatted conversations gets back: digests of turns and learned text."""
    chats = chat_format.formatted(chat_format.final_messages(events)).select(
        "conv_id", chat_format.whole_text(F.col("segments")).alias("text"),
        chat_format.learned_text(F.col("segments")).alias("learned"))
    turns = F.transform(chat_format.parsed_messages(F.col("text")),
                        lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n")))
    return chats.withColumn("turns", turns).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))
