"""Text corpus preparation for language model training.

Operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, they return
one row per input row, treat null text as empty, never truncate text, pass a null ``doc_id``
through, and produce empty output for empty input. Extra input columns never affect the result.
An operator that adds columns overwrites any input columns with the same names.
"""
