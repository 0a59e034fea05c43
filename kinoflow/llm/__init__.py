"""Preparation of text corpora for training language models.

Each module holds one operator, which takes DataFrames and column names, and
beside it a job ``job(spark, folder)`` that applies the operator to the
whole tables in ``folder``.  ``corpus_pipeline.py`` at the top of the
repository chains five of them from raw documents to packed sequences.
"""
