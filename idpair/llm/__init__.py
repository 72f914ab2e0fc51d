"""Text preprocessing for language-model training: filtering, deduplication, scoring and packing.

Operators take plain DataFrames. Documents have ``doc_id`` and ``text`` columns. All columns are
nullable and duplicate rows are allowed. Extra columns, regardless of name, are ignored by operators
that return a report and passed through unchanged by operators that return documents.
"""
