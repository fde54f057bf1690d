"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns DataFrames; ``jobs`` holds the
jobs that read a data folder. Nothing else in the library imports this package.
"""
