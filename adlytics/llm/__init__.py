"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents, keeps the work on the executors and returns a
DataFrame.  :mod:`adlytics.llm.jobs` applies each to the ``documents`` or ``embeddings`` table
of a folder.
"""
