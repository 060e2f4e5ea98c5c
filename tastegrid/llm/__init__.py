"""Preparing text corpora for language-model training: deduplication, filtering,
mixing, packing, archives and scoring.

Every operator takes a ``documents`` frame (doc_id, text, lang, source; further
columns are ignored) and works on whole texts.  Rows are told apart by their own
row number, not by ``doc_id``, so null or repeated ids lose nothing.
"""
