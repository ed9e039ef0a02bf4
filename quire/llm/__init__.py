"""Operators that prepare text for language models: cleaning, deduplication, tokens and packing."""
