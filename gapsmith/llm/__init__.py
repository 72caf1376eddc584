"""Operators that prepare a text corpus for language model training.

They take ``documents`` with an integer ``doc_id`` and a ``text`` column. Reporting operators
ignore all other columns; operators that filter or rewrite documents pass them through.
Nothing else in the library depends on this subpackage.
"""
