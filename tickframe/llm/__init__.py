"""Corpus preprocessing for LLM training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame with ``doc_id`` and ``text`` unless documented otherwise. Reporting
operators return ``doc_id`` and their computed columns. Operators that filter or repeat documents
return exactly the input columns, regardless of their names. Nothing else in the library imports
this subpackage.
"""
