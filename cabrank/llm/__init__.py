"""Operators that turn a raw text corpus into training data for language models.

Operators take DataFrames with conventional column names, such as ``doc_id`` and ``text``. They select
only the columns they need, so extra input columns cannot collide with intermediate columns.
``queries`` applies each operator to the tables in a data directory. The rest of the library does not
depend on this package.
"""
