"""Corpus preparation for language-model training: filters, near duplicates, tokens and shards."""
