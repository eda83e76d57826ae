"""Prepare text corpora for language-model training: extract, label, filter, deduplicate, mix and tokenize.

Operators take a DataFrame with ``doc_id`` and ``text`` and select only the columns they need, so extra columns
never cause name collisions. Nothing else in the library depends on this package.
"""
