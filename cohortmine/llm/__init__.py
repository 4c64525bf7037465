"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``,
``lang``, ``source``, ...) and the job that applies it to a data folder.
"""
