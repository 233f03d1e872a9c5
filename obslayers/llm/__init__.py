"""Operators that prepare text corpora for training language models.

Each module holds one operator; :mod:`obslayers.llm.jobs` applies them to stored
tables. Nothing else in the library depends on this subpackage.
"""
