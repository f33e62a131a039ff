"""Operators that prepare text for training language models: scoring, exact and
near-duplicate removal, quality rules, tokenization, decontamination, sharding.

Every operator takes a DataFrame of documents and the names of its key and text
columns, and returns a DataFrame.  :mod:`authlens.llm.queries` applies each of
them to the ``documents`` table with production settings.
"""
