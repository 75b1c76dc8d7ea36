"""Corpus preprocessing for language-model training. The sales packages do not depend on it.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Operators read only
the columns they specify, so additional columns may have any name and type.

Cross-document operators first apply ``corpus.deduplicate_by_key``, which drops rows with a null ID
and keeps one row per ID. Per-document operators (``line_rules``, ``pieces``) return one output row
per input row.
"""
