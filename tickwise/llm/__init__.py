"""Preparing text corpora for training language models.

Each module is one operator on plain DataFrames; ``queries`` applies them to
the tables of a data folder.
"""
