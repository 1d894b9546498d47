"""Preparing text for language-model training: cleaning, deduplication, scoring, counting, search and packing."""
