"""Operators that prepare text, vectors and conversations for training language models.

Each module holds one operator: a function from DataFrame to DataFrame, and
below it the query that reads its table from a folder, applies the operator
with production parameters and returns the full result.
"""
