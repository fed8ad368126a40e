"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer `doc_id` and a `text`. Unless documented otherwise, an operator
preserves all input rows and columns and adds its own columns, overwriting any with the same name.
Null text is treated as empty, and empty input gives empty output.

Positions are zero-based, and a span is a `start` and an exclusive `end`.
"""
