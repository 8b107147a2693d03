"""Prepare text corpora for training language models: filter, deduplicate, format and tokenize.

Documents are rows with ``doc_id`` and ``text`` columns. Every operator processes the full text,
treats null text as empty, and passes other columns through unchanged. An output column overwrites
any existing column with the same name.

Nothing else in the library depends on this package.
"""
