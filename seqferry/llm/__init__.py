"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless an operator
states otherwise, a *word* is a run of characters other than ASCII whitespace. Texts are always processed in full.
"""
