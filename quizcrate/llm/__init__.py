"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing and output.

Operators take and return DataFrames. Documents have ``doc_id`` and ``text`` columns. Annotation operators
overwrite input columns that share a name with an output column and preserve all others.
"""
