"""Preparation of training data for language models: deduplication, filtering, formatting and tokenisation."""
