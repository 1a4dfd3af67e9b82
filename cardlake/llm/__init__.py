"""Operators that turn a text corpus and its embeddings into training data for language models.

Documents have a long ``doc_id`` and a string ``text``; embeddings have a long ``vec_id`` and an array ``embedding``.
Nothing else in the library depends on this package.
"""
