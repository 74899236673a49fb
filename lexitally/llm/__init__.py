"""Operators for preparing language-model training data: deduplication,
classification, tokenization, vector search and source mixing."""
