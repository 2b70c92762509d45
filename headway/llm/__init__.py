"""Operators that turn raw text, vectors and conversations into training data.

Each module holds one operator with a general interface on DataFrames, and
one job that applies it to a stored table. Nothing else in the library
imports this package.
"""
