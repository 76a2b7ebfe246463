"""Operators for preparing text corpora: deduplication, filtering, privacy, search and packing."""
