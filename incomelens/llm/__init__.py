"""Operators that prepare text, pages and vectors for training language models.

Every operator takes and returns DataFrames.  Nothing else in the library
imports this subpackage.
"""
