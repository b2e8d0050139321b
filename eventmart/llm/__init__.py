"""LLM training data preparation: archives, deduplication, search, formatting, tokenization and sharding."""
