"""Prepare text for language model training: filtering, deduplication, formatting and packing.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Both are
nullable and ids need not be unique: every row is a document. Other columns are never read,
regardless of their names.
"""
