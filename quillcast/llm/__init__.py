"""Operators that prepare text corpora and embeddings for model training.

Each module holds one operator as a function of DataFrames, and one job of
``(spark, data_dir)`` that applies it to the stored tables ``documents``,
``embeddings``, ``labels`` and ``benchmark``.
"""
