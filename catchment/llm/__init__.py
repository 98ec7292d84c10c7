"""Operators for preparing language-model training data: scoring, filtering, de-duplicating, encoding and
packing documents, searching embeddings, filtering URLs and extracting text from web pages.

Every operator takes and returns DataFrames. The ``jobs`` module applies each of them to whole tables.
"""
