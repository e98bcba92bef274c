"""Operators that turn a text corpus into training data for language models.

Text operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. They read
only their documented columns, so other columns can have any name. Nothing else in the library
depends on this subpackage; see its README for the methods and their limitations.
"""
