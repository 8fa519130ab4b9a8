"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id``,
``text`` and any other columns) or a ``conversations`` table.  ``jobs`` has
the runnable jobs ``(spark, folder) -> DataFrame``.  A null text counts as
empty unless an operator says otherwise, and every row counts as a document
of its own, also where ids repeat or are null.
"""
