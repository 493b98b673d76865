"""Operators that turn a raw text corpus into training data for language models.

Operators take DataFrames with ``doc_id`` and ``text`` columns. Unless documented otherwise, null
text is treated as an empty string, a null ID is a valid ID, and empty input produces empty output.
Reports ignore extra columns; filters pass them through unchanged, regardless of their names.
"""
