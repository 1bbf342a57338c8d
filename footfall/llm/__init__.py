"""Preparation of language-model training data: quality, duplicates, contamination, tokens, shards and chats."""
