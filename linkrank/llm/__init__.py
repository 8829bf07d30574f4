"""Operators for preparing text corpora to train language models.

Each module holds one operator over DataFrames of documents (``doc_id``,
``text``) or embeddings; ``jobs`` applies them to a folder of Parquet tables.
"""
