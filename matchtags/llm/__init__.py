"""Preparation of language-model training text: cleaning, deduplication, scoring and mixing."""
