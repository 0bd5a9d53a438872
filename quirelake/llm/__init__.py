"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with `doc_id` (bigint) and `text` columns. Nothing else in the library depends
on this package.
"""
