"""Operators for preparing text corpora at scale: de-duplication, filtering, tokens, search.

Each module holds one operator with a general interface and the job that applies
it to the tables of a folder. Nothing else in the library imports this package.
"""
