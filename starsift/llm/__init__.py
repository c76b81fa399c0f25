"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, null text is treated as empty, a null ``doc_id`` is passed through, duplicate rows
are treated as separate documents, other columns are ignored regardless of name, and empty input
produces empty output. Texts are always read in full, so memory usage scales with the longest text.
"""
