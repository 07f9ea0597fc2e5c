"""Operators for preparing language-model training data with Spark: toxicity and
quality scores, secret scans, near-duplicate joins, vector search, sharding,
source mixing, sequence packing and web archives."""
