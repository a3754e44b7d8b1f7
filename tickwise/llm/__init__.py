"""Operators for preparing text corpora: extraction, filtering, deduplication,
mixing, tokenization, sharding, archives and vector search."""
