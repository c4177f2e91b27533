"""Operators for preparing text corpora: archives, duplicates, quality, language, tokens and shards."""
