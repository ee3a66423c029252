"""Preparing text corpora and embeddings for training language models:
duplicates, personal data, language, quality, source mixing, tokens, search."""
