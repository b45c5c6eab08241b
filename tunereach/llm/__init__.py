"""Operators that prepare text, web pages, conversations and vectors for training language models.

Each module holds one operator with its own general interface, and ``jobs``
applies them to stored tables. Nothing else in the library imports this
subpackage.
"""
