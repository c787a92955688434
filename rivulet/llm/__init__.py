"""Operators for preparing language-model training data.

Each module holds one operator on DataFrames with its own general interface;
``queries`` applies them to a folder of stored tables.
"""
