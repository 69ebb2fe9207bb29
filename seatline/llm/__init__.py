"""Operators that prepare a text corpus for training language models.

Each module holds one operator as functions from DataFrames to DataFrames;
``jobs`` applies them to a folder of tables.
"""
