"""Operators that turn raw web text into training data for language models.

Each module holds one operator on DataFrames of documents, pages, vectors or
conversations; ``jobs`` applies them to the tables of one folder.  The rest of
the library does not depend on this package.
"""
