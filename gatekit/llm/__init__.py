"""Operators that prepare text corpora for training language models.

Each operator selects only the columns it needs and returns its own output columns, so extra input
columns never cause name collisions. An empty input produces an empty result.
"""
