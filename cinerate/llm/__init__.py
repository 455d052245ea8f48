"""Operators that turn a document collection into training data for language models.

Each module holds one operator: it takes and returns DataFrames, names its columns by argument
and states what it does with nulls, empty texts and repeated rows. ``queries`` applies them to
a folder of tables.
"""
