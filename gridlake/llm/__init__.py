"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Every operator processes the full text
and treats null as an empty string. Reports return only their own columns and filters preserve the
input schema, so extra input columns never cause name collisions. Empty input produces an empty
result with the usual schema.
"""
