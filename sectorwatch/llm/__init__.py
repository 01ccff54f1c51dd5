"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, each operator reads
its input columns by name, returns one output row per input row, and overwrites any input column with
the same name as one of its output columns.
"""
