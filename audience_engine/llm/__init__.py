"""Operators that prepare text for training language models.

Each module holds one operator as functions over DataFrames; ``jobs`` runs
them over a folder of tables. Nothing outside this package imports it.
"""
