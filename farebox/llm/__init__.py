"""Preparing text for training language models: filtering, deduplication, mixing, packing and search."""
