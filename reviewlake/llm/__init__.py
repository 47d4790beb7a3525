"""Operators that prepare a text corpus for language-model training.

Each module holds one operator as a function of DataFrames; ``queries`` applies them to the
``documents``, ``conversations``, ``benchmark`` and ``labels`` tables of a folder.
"""
