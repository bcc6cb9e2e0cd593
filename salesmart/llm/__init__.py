"""Preparation of text corpora for training: sharding, cleaning, deduplication and tokenization."""
