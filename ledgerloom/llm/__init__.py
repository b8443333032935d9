"""Preparation of text corpora for training language models.

Each module is one operator on DataFrames; ``queries`` applies them to the
tables of a data folder. Nothing outside this package imports it.
"""
