"""Operators that turn a corpus of documents into training data for language models.

They take DataFrames with a bigint ``doc_id`` column and a ``text`` column. ``queries`` applies each
operator to the tables in a directory. Nothing else in the library depends on this package.
"""
