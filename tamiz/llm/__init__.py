"""Operators that turn a web crawl into training data for language models.

Each operator reads only its documented input columns and returns new DataFrames, so extra input
columns never collide with its own. Null text is treated as an empty string. `jobs` applies each
operator to the tables in a data directory.
"""
