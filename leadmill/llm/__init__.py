"""Operators that turn crawled pages and raw documents into training data for language models.

Each operator takes and returns DataFrames. `queries` applies them to the tables in an input folder.
"""
