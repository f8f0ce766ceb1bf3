"""Preparation of text corpora for training: sharding, packing, filtering, deduplication and scoring.

Each module holds one operator with its own general interface; ``jobs`` applies
them to the tables of a data folder.  Nothing else in the library imports this package.
"""
