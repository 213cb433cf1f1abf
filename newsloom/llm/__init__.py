"""Preparing language-model training data: reading, cleaning, deduplicating, tokenizing and packing documents.

Nothing else in the library depends on this subpackage.
"""
