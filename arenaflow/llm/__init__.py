"""Operators for preparing text corpora: tokens, duplicates, filters, archives and search.

Each module holds one operator over DataFrames; ``jobs`` applies them to stored tables.
Nothing else in the library imports this subpackage.
"""
