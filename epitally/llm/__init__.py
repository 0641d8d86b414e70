"""Operators for preparing text corpora: deduplication, filtering, scanning and encoding.

Each module holds one operator and the query that applies it to the ``documents``
table. Nothing outside this subpackage imports it.
"""
