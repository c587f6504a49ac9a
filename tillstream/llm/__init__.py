"""Text corpus preprocessing for language model training.

Operators read documents from the ``doc_id`` (integer) and ``text`` columns. Null text is treated
as empty. Row-level operators add their results to the input, overwriting columns with the same
names. Cross-document operators return a separate DataFrame and ignore other input columns.
"""
