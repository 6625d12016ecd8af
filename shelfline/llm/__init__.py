"""Operators that turn a table of documents into language-model training data.

Every operator takes and returns DataFrames of ``documents`` (``doc_id``,
``text``, ``lang``, ``source``, ``n_chars``); ``queries`` holds the ready-made
jobs over a folder of tables.
"""
