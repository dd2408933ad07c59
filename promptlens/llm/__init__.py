"""Operators for building text and embedding corpora for language models.

Each module holds one operator with a general interface on DataFrames;
``queries`` applies them to the tables of a data folder. Nothing else in the
library imports this package.
"""
