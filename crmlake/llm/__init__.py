"""Operators that turn a raw text corpus into language-model training data.

Each module holds one operator and the path-level job that applies it to the tables of a
folder (``documents``, ``pages``, ``conversations``, ``benchmark``, ``labels``). Nothing
else in the library imports this subpackage.
"""
