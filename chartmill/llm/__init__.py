"""Operators that prepare text, web pages and embeddings for language model training.

Each operator takes a DataFrame and the names of its input columns. Unless documented otherwise,
it preserves all input rows and columns and appends its output columns, replacing any existing
column of the same name. Empty input produces an empty result.
"""
