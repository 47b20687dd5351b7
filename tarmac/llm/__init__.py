"""Operators that prepare text for training language models.

Each module holds one operator.  ``queries`` applies them to the tables of a
folder.  Nothing else in the library imports this package.
"""
