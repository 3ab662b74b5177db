"""Training-data operators: deduplication, quality, mixing, tokenising and packing of texts."""
