"""Operators that prepare a text corpus for training language models.

Operators take *documents*: a DataFrame with an integer ``doc_id`` column and a ``text`` column.
Other columns may have any name and are only read where an operator documents it. Nothing else in
the library depends on this package.
"""
