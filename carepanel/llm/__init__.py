"""Preparation of text corpora for language-model training.

Every module holds one operator that takes and returns DataFrames; :mod:`carepanel.llm.queries`
applies them to the ``documents``, ``pages``, ``benchmark`` and ``conversations`` tables of a
folder. Intermediate tables are written to the shared folder named by ``spark.checkpoint.dir``.
"""
