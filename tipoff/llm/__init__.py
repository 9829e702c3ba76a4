"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function from DataFrames to a DataFrame,
and the query that applies it to a folder of tables and digests its result.
"""
