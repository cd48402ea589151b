"""Training-data preparation: scoring, deduplication, search, tokenizing and packing of text."""
