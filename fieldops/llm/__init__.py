"""Operators that prepare a text corpus for training language models.

Each module holds one operator; ``jobs`` applies them to the tables of a source folder.
"""
