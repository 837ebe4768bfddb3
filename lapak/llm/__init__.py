"""Operators for preparing language-model training data: tokenizing, filtering, deduplicating, scoring and packing."""
