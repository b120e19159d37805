"""Operators for preparing language-model training data, each a Spark job over a table of documents.

Every operator reads whole texts and returns whole results: no row caps,
samples or prefixes.  ``jobs`` holds the ready-made runs over stored tables.
"""
