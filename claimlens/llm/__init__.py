"""Operators that prepare text for training language models: quality and toxicity
scoring, exact and near de-duplication, web archives, tokenisation, benchmark
decontamination, URL filtering, secret scanning, removal of personal data, repair of
conversations and clustering of embeddings.

Each module holds one operator with its own interface; ``jobs`` applies them to
the tables ``documents``, ``pages``, ``labels``, ``benchmark`` and ``embeddings``.
"""
