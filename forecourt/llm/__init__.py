"""Operators that prepare text corpora for training language models.

Unless documented otherwise, an operator preserves all input rows and columns. Its output
columns overwrite input columns of the same name. ``forecourt.llm.jobs`` applies each one to a directory of tables.
"""
