"""Prepare text corpora for training language models: score, filter, deduplicate, tokenise and archive them.

The operators take DataFrames with ``doc_id`` and ``text`` columns. Nothing else in the library depends on them.
"""
