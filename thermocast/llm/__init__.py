"""Operators that prepare a text corpus for training a language model.

Each operator takes and returns DataFrames. ``jobs`` applies them to the tables in a directory with production
parameters. Nothing else in the library depends on this subpackage.
"""
