"""Preparing text for language-model training: cleaning, deduplication, tokens.

Every operator takes DataFrames and column names and returns a DataFrame or a
column expression; ``queries`` binds them to landed tables. Nothing outside
this package imports it.
"""
