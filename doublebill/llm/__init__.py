"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Null text is treated as empty.
Other columns are ignored regardless of their names, unless an operator documents otherwise.
"""
