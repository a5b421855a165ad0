"""Operators that turn raw web text into training data for language models.

Each module holds one operator that takes DataFrames and parameters; ``jobs``
applies them to the standard tables of a folder. Nothing outside this package
imports it.
"""
