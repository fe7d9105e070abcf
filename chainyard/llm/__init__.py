"""Preparation of language-model training data: deduplication, privacy, quality, packing, token files.

Each module holds one operator with a general interface over DataFrames and a
job of ``(spark, data_dir)`` that applies it to the ``documents`` or
``embeddings`` table of a folder.
"""
