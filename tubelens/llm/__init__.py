"""Operators that prepare text for training language models.

Each module holds one operator with its general interface and, below it,
the query that applies it to the tables of a data folder. Nothing else in
the library imports this package.
"""
