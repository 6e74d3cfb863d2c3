"""Operators that prepare text corpora for language-model training, as Spark jobs.

Documents are rows with ``doc_id`` and ``text``; other columns are ignored unless an
operator says otherwise. Nothing outside this subpackage imports it.
"""
