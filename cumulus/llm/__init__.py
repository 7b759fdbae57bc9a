"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames of documents (``doc_id``,
``text``, ``lang``, ``source``, ``n_chars``) or embeddings; ``reports`` applies
them to stored tables.
"""
