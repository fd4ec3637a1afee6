"""Operators that turn a corpus of documents into training data for language models.

Document DataFrames must have `doc_id` and `text` columns. Nothing outside this package imports it.
"""
