"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; :mod:`feedsmith.llm.queries`
applies them to a folder of tables."""
