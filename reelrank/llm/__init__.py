"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

The operators take DataFrames, and ``jobs`` applies each one to a directory of tables. A documents
table has ``doc_id`` and ``text`` columns. Nothing else in the library depends on this subpackage.
"""
