"""Preparing text corpora for training language models: filters, near-duplicates, mixing and token files."""
