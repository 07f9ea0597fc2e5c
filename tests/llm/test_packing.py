"""Packing brings together what belongs together; all texts are made up for the test."""

from __future__ import annotations

import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from dosemart.llm.packing import pack_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _words(rng, n):
    return ["".join(rng.choices("bcdfglmnprst", k=2)) + rng.choice("aeiou") + rng.choice("klmnrst") for _ in range(n)]


def test_similar_documents_meet_from_all_partitions(spark):
    """Each of 40 topics has one document in each of 8 partitions."""
    rng = random.Random(6)
    common, topics = _words(rng, 30), [_words(rng, 15) for _ in range(40)]
    rows = [(8 * t + k, " ".join(rng.choices(topics[t], k=40) + rng.choices(common, k=20)))
            for k in range(8) for t in rng.sample(range(40), 40)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 8), "doc_id long, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pieces = pack_documents(docs, TOKENIZER, 512).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    tokens, sequences = defaultdict(int), defaultdict(list)
    for p in pieces:
        tokens[p["doc_id"], p["doc_tokens"]] += p["length"]
        sequences[p["sequence_id"]].append(p["doc_id"] // 8)
    assert len(tokens) == 320 and all(n == size for (_, size), n in tokens.items())
    assert len({p["sequence_id"] >> 40 for p in pieces}) > 1
    alike = sum(a == b for s in sequences.values() for a, b in zip(s, s[1:]))
    assert alike >= 0.6 * sum(len(s) - 1 for s in sequences.values())


def test_sequences_follow_the_training_order(spark):
    """However the mixed rows are dealt out before packing."""
    rng = random.Random(7)
    words = _words(rng, 200)
    rows = [(i, " ".join(rng.choices(words, k=30)), "abc"[i % 3]) for i in range(1500)]
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "")
    mixed = mixed.withColumn("doc_id", F.round(F.col("position") * 1e9).cast("long")).repartition(5, "text").cache()
    pieces = corpus_pipeline.pack_sequences(spark, mixed, "").orderBy("sequence_id", "offset").collect()
    ranges = mixed.count() // 256
    parts = [int(p["doc_id"] / 1e9 * ranges) for p in pieces]
    assert parts == sorted(parts) and parts[-1] >= 4
