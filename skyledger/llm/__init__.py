"""Operators that turn a raw text corpus into training data for language models.

Input documents need `doc_id` (an integer) and `text` columns. Other columns are used only when
explicitly specified, so they may have any name.
"""
