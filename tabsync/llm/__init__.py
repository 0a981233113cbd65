"""Corpus preprocessing for language model training: filtering, deduplication, token files and sequence packing.

Operators take documents with ``doc_id`` and ``text`` columns. Nothing else in the library imports this package.
"""
