"""Operators that prepare a text corpus for language-model training.

Each module holds one operator on a table of documents; ``queries`` applies
them to the tables of an input root.  Nothing outside this subpackage uses it.
"""
