"""Preparing text corpora for language-model training.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and any
other columns) and returns a DataFrame; Spark partitions the work and numpy
does the arithmetic inside Arrow batches.

``doc_id`` identifies a document.  Rows without one are left out, and rows that
repeat one count as the same document: each gets that document's result.
Columns that an operator does not name are ignored, whatever they are called.
"""
