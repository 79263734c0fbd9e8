"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with its own interface; ``queries`` applies them to the
tables ``documents``, ``benchmark`` and ``pages`` of a folder.
"""
