"""Operators that turn a table of documents into training data for a language model.

A documents table has an integer `doc_id`, a `text` column and any other columns. Each operator
returns every input row with its result columns added, replacing input columns of the same name.
Nothing outside this package depends on it.
"""
