"""Operators that prepare text, web pages and vectors for language-model training.

Each module holds one operator: a general function over DataFrames, and a thin
query that applies it to the whole table in a folder of Parquet tables.
"""
