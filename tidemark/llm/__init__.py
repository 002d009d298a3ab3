"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames of documents, pages or
vectors. ``queries`` applies them to the tables ``documents``, ``pages``,
``benchmark``, ``labels`` and ``embeddings``.
"""
