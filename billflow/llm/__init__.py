"""Operators that prepare large text collections for language-model training.

Every operator takes DataFrames and column names and returns a DataFrame with
the columns its docstring lists, so other columns of the input, whatever their
names, never clash with its own. ``jobs`` applies them to stored tables.
"""
