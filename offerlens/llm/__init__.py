"""Text preprocessing for language-model training: filtering, deduplication, encoding and scoring.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Every operator processes
texts of any length without truncation, treats null text as empty, and returns empty output for empty
input. Other columns are passed through or ignored; an output column overwrites any of the same name.
"""
