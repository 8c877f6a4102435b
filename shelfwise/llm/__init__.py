"""Preparing text corpora for training language models: cleaning, deduplicating, tokenising and packing."""
